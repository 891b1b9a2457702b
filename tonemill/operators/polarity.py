"""Aggregate polarity by time, location, tag and author."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    last,
    max_by,
    row_number,
    unix_seconds,
    when,
    zeroifnull,
)

from tonemill.functions import text
from tonemill.functions.labels import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    count_by_label,
    decode_label,
    net_polarity,
    sum_counts,
)
from tonemill.functions.places import parse_location
from tonemill.functions.times import HOUR, period_start
from tonemill.operators.frames import explode_items, with_range_partitions
from tonemill.sources.scratch import materialize


def filter_known_labels(archive: DataFrame) -> DataFrame:
    """Decode the stored ``label`` and drop rows where it is unknown."""
    return archive.withColumn("label", decode_label(col("label"))).dropna(
        subset=["label"]
    )


def _aggregate_polarity(df: DataFrame, *by: Column | str) -> DataFrame:
    counts = df.groupBy(*by).agg(*count_by_label(col("label")))
    return counts.withColumn("net", net_polarity())


def hourly_polarity(df: DataFrame) -> DataFrame:
    """Compute ``label`` counts and net polarity per ``topic`` and hour of ``dtm``."""
    hour = period_start(col("dtm"), HOUR).alias("hour_start")
    return _aggregate_polarity(df.filter(col("dtm").isNotNull()), "topic", hour)


def negative_spikes(
    hourly: DataFrame, lookback_hours: int = 24, factor: int = 3, min_posts: int = 5
) -> DataFrame:
    """Flag hours whose negative count exceeds ``factor`` times the trailing hourly mean."""
    # Each topic has one row per hour regardless of post volume, which limits window skew.
    lookback = (
        Window.partitionBy("topic")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-lookback_hours * HOUR, -1)
    )
    n = col("n_negative")
    return (
        hourly.filter(n > 0)
        .select(
            "topic",
            "hour_start",
            n,
            zeroifnull(F.sum(n).over(lookback)).alias("n_before"),
        )
        .withColumn(
            "is_spike",
            (n >= min_posts) & (n * lookback_hours > factor * col("n_before")),
        )
    )


def polarity_by_place(df: DataFrame) -> DataFrame:
    """Compute ``label`` counts and net polarity per one-degree grid cell of ``loc``."""
    geotagged = df.select("label", parse_location(col("loc")).alias("place")).dropna()
    cells = [
        floor(f"place.{axis}").cast("int").alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    ]
    return _aggregate_polarity(geotagged, *cells)


def polarity_by_tag(df: DataFrame) -> DataFrame:
    """Count rows by ``label`` for each hashtag or mention."""
    tagged = explode_items(df, text.extract_tags(col("text")), "tag", ["label"])
    return tagged.groupBy("tag").agg(*count_by_label(col("label")))


def sliding_polarity(df: DataFrame, length: int, step: int) -> DataFrame:
    """Count rows by ``prediction`` per ``topic`` and sliding window over ``created_at``.

    ``length`` and ``step`` are in seconds. Rows are pre-aggregated per step, so only the partial
    counts are replicated across overlapping windows.
    """
    if length % step:
        raise ValueError("A window's length must be a multiple of its step")
    step_counts = df.groupBy(
        "topic", period_start(col("created_at"), step).alias("step")
    ).agg(*count_by_label(col("prediction")))
    window = F.window("step", f"{length} seconds", f"{step} seconds")
    windowed = step_counts.withColumn("window_start", window["start"])
    return windowed.groupBy("topic", "window_start").agg(*sum_counts())


def flag_mixed_posts(sentences: DataFrame) -> DataFrame:
    """Add ``is_mixed``, true when the sentence's post has both negative and positive sentences."""
    post_window = Window.partitionBy("post_id")
    has_negative, has_positive = (
        bool_or(col("prediction") == label).over(post_window)
        for label in (NEGATIVE, POSITIVE)
    )
    return sentences.withColumn("is_mixed", has_negative & has_positive)


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def build_author_profiles(posts: DataFrame) -> DataFrame:
    """Compute each author's ``prediction`` counts, latest prediction and negative/positive swings.

    To limit skew, range partitioning spreads a high-volume author's posts over several partitions.
    The final per-author aggregation reads only one summary per partition, which includes its first
    and last non-neutral predictions.
    """
    sort_keys = ["author_id", "created_at", "post_id"]
    partitioned = with_range_partitions(
        materialize(posts.select(*sort_keys, "prediction")), sort_keys
    )
    window = Window.partitionBy("author_id", "slice").orderBy("created_at", "post_id")
    polarity = when(col("prediction") != NEUTRAL, col("prediction"))
    prev_polarity = col("before")
    position = col("position")
    partition_summaries = (
        partitioned.withColumns(
            {
                "before": _previous_non_null(polarity, window),
                "position": row_number().over(window),
            }
        )
        .groupBy("author_id", "slice")
        .agg(
            *count_by_label(col("prediction")),
            max_by("prediction", position).alias("last_prediction"),
            count_if(polarity != prev_polarity).alias("n_swings"),
            F.max(when(prev_polarity.isNull(), polarity)).alias("first_mood"),
            max_by(polarity, when(polarity.isNotNull(), position)).alias("last_mood"),
        )
    )
    author_window = Window.partitionBy("author_id").orderBy("slice")
    return (
        partition_summaries.withColumn(
            "before", _previous_non_null(col("last_mood"), author_window)
        )
        .groupBy("author_id")
        .agg(
            *sum_counts(),
            max_by("last_prediction", "slice").alias("last_prediction"),
            (F.sum("n_swings") + count_if(col("first_mood") != prev_polarity)).alias(
                "n_swings"
            ),
        )
    )
