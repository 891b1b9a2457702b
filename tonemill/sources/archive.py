"""The Parquet archive of scored posts, which scoring jobs append to and opinion mining reads.

Every job uses the partition layout ``batch=<name>/day=<date>/``. Batches are committed atomically,
and reads can prune files by day. Externally written files may be anywhere in the archive directory.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    timestamp_micros,
    unix_micros,
)

from tonemill import schemas
from tonemill.functions.places import format_location
from tonemill.functions.times import utc_day
from tonemill.operators.lookups import join_lookup
from tonemill.sources.files import (
    DAY_PARTITION_PREFIX,
    Location,
    get_batch_dir,
    publishing,
    read_batches,
    write_partitioned_by_day,
)
from tonemill.sources.scratch import materialize

# Post columns required to build a full archive record.
ARCHIVED_POST_COLUMNS = ("post_id", "text", "created_at", "lat", "lon")

# Spark's partition directory name for null values.
_NULL_DAY_PARTITION = f"{DAY_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"
# Per-day range filters are only applied when a batch has at most this many distinct days.
_MAX_BOUNDED_DAYS = 32


def _build_day_file_filter(days: Collection[date]) -> Column:
    """Match files that may contain the given days. Spark only needs the file listing for this."""
    partition_day = regexp_extract(
        "_metadata.file_path", rf"/{DAY_PARTITION_PREFIX}(\d{{4}}-\d\d-\d\d)/[^/]*$", 1
    )
    return partition_day.isin("", *map(date.isoformat, days))


def read_archive(
    spark: SparkSession, path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read an archive, optionally filtered by UTC day. Missing ``dtm`` and ``loc`` are null."""
    archive_df = read_batches(spark, path, schemas.ARCHIVE_SCHEMA)
    if days is None:
        return archive_df
    return archive_df.filter(
        _build_day_file_filter(days) & utc_day(col("dtm")).isin(*days)
    )


def append_records(df: DataFrame, path: str, batch_name: str | None = None) -> None:
    """Append records to an archive as one batch, skipping the write if the batch already exists."""
    batch_dir = get_batch_dir(df.sparkSession, path, batch_name)
    if batch_dir.exists():
        return
    has_timestamp = "dtm" in df.columns
    with publishing(batch_dir) as staging_dir:
        if has_timestamp:
            write_partitioned_by_day(df, utc_day(col("dtm")), staging_dir, "post_id")
        if not staging_dir.names(DAY_PARTITION_PREFIX):
            # Write a file even for an empty batch to preserve its schema.
            (df.limit(0) if has_timestamp else df).write.parquet(
                (staging_dir / _NULL_DAY_PARTITION).path
            )


def to_short_records(scored: DataFrame, *extra: str) -> DataFrame:
    """Build archive records without timestamp or location, as stored by author captures."""
    label = col("prediction").cast("double").alias("label")
    return scored.select(*extra, "post_id", label, "text")


def full_records(scored: DataFrame, *extra: str) -> DataFrame:
    """Build archive records with the post's creation time (``dtm``) and location (``loc``)."""
    return scored.select(
        "post_id",
        col("prediction").cast("double").alias("label"),
        "text",
        col("created_at").alias("dtm"),
        format_location(col("lat"), col("lon")).alias("loc"),
        *extra,
    )


def filter_unarchived_posts(posts_df: DataFrame, path: str) -> DataFrame:
    """Return posts with no match in the archive on (``post_id``, ``created_at``, ``text``).

    The first scan reads only IDs and timestamps, limited to the input's days and min/max ranges.
    Text is then read only from files that contain a matching ID and timestamp.
    """
    spark = posts_df.sparkSession
    if not Location(spark, path).exists():
        return posts_df
    posts_df = materialize(posts_df)
    keys_df = posts_df.select("post_id", col("created_at").alias("dtm")).dropna()
    micros = unix_micros("dtm")
    bounds = F.min("post_id"), F.max("post_id"), F.min(micros), F.max(micros)
    daily_bounds = keys_df.groupBy(utc_day(col("dtm"))).agg(*bounds).collect()
    daily_filters = [
        col("post_id").between(min_id, max_id)
        & col("dtm").between(*(timestamp_micros(lit(ts)) for ts in time_bounds))
        for _, min_id, max_id, *time_bounds in daily_bounds
    ]
    range_filter = (
        reduce(or_, daily_filters, lit(False))
        if len(daily_bounds) <= _MAX_BOUNDED_DAYS
        else lit(True)
    )

    archive_df = read_archive(spark, path, [day for day, *_ in daily_bounds]).filter(
        range_filter
    )
    archive_keys_df = archive_df.select(*keys_df.columns, "_metadata.file_path")
    files_df = (
        join_lookup(archive_keys_df, keys_df.distinct(), keys_df.columns)
        .select("file_path")
        .distinct()
    )
    file_paths = [unquote(file) for (file,) in files_df.collect()]
    if not file_paths:
        return posts_df
    candidates_df = (
        spark.read.schema(schemas.ARCHIVE_SCHEMA)
        .parquet(*file_paths)
        .filter(range_filter)
    )
    matched_df = join_lookup(candidates_df, keys_df.distinct(), keys_df.columns).select(
        *keys_df.columns, "text"
    )
    join_keys = ["post_id", "created_at", "text"]
    return posts_df.join(matched_df.toDF(*join_keys).distinct(), join_keys, "left_anti")
