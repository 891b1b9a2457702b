"""Exact comparison of count ratios, where doubles would break ties or merge close values."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, struct

_DECIMAL_SCALE_FACTOR = 10**18


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two 64-bit integers without overflow."""
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a struct that serves as an exact sort key for a non-negative fraction.

    The key holds the integer part and 36 decimal places, enough to distinguish any two different
    fractions with denominators below 10**18.
    """
    remainder = (numerator % denominator).cast("bigint")
    fields = [((numerator - remainder) / denominator).alias("whole")]
    for name in ("high", "low"):
        scaled = exact_product(remainder, lit(_DECIMAL_SCALE_FACTOR))
        fields.append(call_function("div", scaled, denominator).alias(name))
        remainder = (scaled % denominator).cast("bigint")
    return struct(*fields)
