"""Read and parse the live feed: one JSON message per line, most of which are posts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tonemill import schemas
from tonemill.operators.frames import compute_once
from tonemill.sources.parquet import get_batch_limit_options

POST = "post"
IGNORED = "ignored"
BROKEN = "broken"

# Top-level fields that identify a message as a service notice.
NOTICE_FIELDS = ("delete", "scrub_geo", "limit", "warning")

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_POST_FIELDS = ("post_id", "author_id", "created_at", "lang", "lat", "lon", "text")


def read_feed_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a directory's existing and new text files as ``received_at`` and ``line`` rows."""
    raw_df = spark.readStream.options(**get_batch_limit_options(spark)).text(path)
    received_at = col("_metadata.file_modification_time").alias("received_at")
    return raw_df.select(received_at, col("value").alias("line"))


def _with_parsed_message(lines: DataFrame) -> DataFrame:
    """Add ``_message``, which is null unless the whole line is exactly one JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the line is wrapped
    in an array with its checksum as a sentinel, which must be parsed as the second element.
    """
    line = col("line")
    checksum = xxhash64(line)
    wrapped_json = concat(lit("["), line, lit(","), checksum.cast("string"), lit("]"))
    is_fully_parsed = try_variant_get("_message", "$[1]", "bigint") == checksum
    parsed_df = lines.withColumn("_message", try_parse_json(wrapped_json))
    return compute_once(parsed_df, "_message", when(is_fully_parsed, _get_field("[0]")))


def _get_field(path: str) -> Column:
    return try_variant_get("_message", f"${path}", "variant")


def _is_integer(path: str) -> Column:
    return schema_of_variant(_get_field(path)) == "BIGINT"


def has_field(path: str) -> Column:
    """Check whether a field such as '.limit' exists, even if null. Use with ``decode_feed``."""
    return _get_field(path).isNotNull()


def has_value(path: str) -> Column:
    """Check whether a field exists and is not null. Use with ``decode_feed``."""
    return has_field(path) & ~is_variant_null(_get_field(path))


def get_integer_field(path: str) -> Column:
    """Return the field if it is a 64-bit JSON integer, otherwise null. Use with ``decode_feed``."""
    return when(_is_integer(path), _get_field(path).try_cast("bigint"))


def decode_feed(lines: DataFrame, **details: Column) -> DataFrame:
    """Parse each ``line`` and add its ``kind``, the post fields and any ``details`` columns.

    A 'post' has integer post and user IDs and a valid creation timestamp. Blank lines and
    service notices are 'ignored'. Everything else is 'broken'.
    """
    message_struct = col("_typed")
    created_at = message_struct["created_at"]
    struct_expr = try_variant_get("_message", "$", schemas.FEED_MESSAGE_SCHEMA)
    parsed_df = compute_once(
        _with_parsed_message(lines), "_typed", struct_expr
    ).withColumns(
        {
            "post_id": message_struct["id"],
            "author_id": message_struct["user"]["id"],
            "created_at": when(
                created_at.rlike(_ISO_TIMESTAMP_PATTERN),
                created_at.try_cast("timestamp"),
            ),
            "lang": message_struct["lang"],
            "lat": message_struct["geo"]["lat"],
            "lon": message_struct["geo"]["lon"],
            "text": message_struct["text"],
        }
    )
    is_post = (
        col("created_at").isNotNull() & _is_integer(".id") & _is_integer(".user.id")
    )
    is_blank = col("line").isNull() | ~col("line").rlike(r"\S")
    is_notice = reduce(or_, [has_field(f".{name}") for name in NOTICE_FIELDS])
    kind = when(is_post, POST).when(is_blank | is_notice, IGNORED).otherwise(BROKEN)
    return parsed_df.withColumns({"kind": kind, **details}).drop("_message", "_typed")


def feed_posts(decoded: DataFrame) -> DataFrame:
    """Return the valid posts from the decoded feed."""
    return decoded.filter(col("kind") == POST).drop("kind", "line")


def broken_lines(decoded: DataFrame) -> DataFrame:
    """Return the malformed lines from the decoded feed in their raw form."""
    return decoded.filter(col("kind") == BROKEN).drop("kind", *_POST_FIELDS)
