"""Formatting and parsing of archive locations: 'lat,lon', or '' if unknown."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, struct, substring_index, when

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def format_location(lat: Column, lon: Column) -> Column:
    """Format coordinates as 'lat,lon', or '' if either is null."""
    return coalesce(concat(lat.cast("string"), lit(","), lon.cast("string")), lit(""))


def parse_location(loc: Column) -> Column:
    """Parse a location into a ``lat``/``lon`` struct, or null if malformed or out of range."""
    lat = substring_index(loc, ",", 1).try_cast("double")
    lon = substring_index(loc, ",", -1).try_cast("double")
    is_valid = (
        loc.rlike(rf"\A{_NUMBER_PATTERN},{_NUMBER_PATTERN}\z")
        & (F.abs(lat) <= 90)
        & (F.abs(lon) <= 180)
    )
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))
