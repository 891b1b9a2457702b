"""Sessionize each author's posts, starting a new session when inactivity exceeds a gap.

A partial session is one row of ``author_id``, ``first_at``, ``last_at`` and counts by prediction.
Partial sessions can be merged in any order, so a late post can extend a session or bridge two.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
)

from tonemill.functions.labels import count_by_label, sum_counts
from tonemill.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    utc_day,
)

DEFAULT_GAP_SECONDS = 5 * MINUTE


def build_partial_sessions(
    scored: DataFrame, gap: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Aggregate posts into one partial session per author and period of ``gap`` seconds.

    Posts in the same period always share a session. Pre-aggregating them bounds the rows sorted per
    author by time span rather than post volume, and allows a map-side combine before the shuffle.
    """
    event_time = col("created_at")
    period = greatest(
        period_start(event_time, gap), period_start(event_time, DAY)
    ).alias("period")
    return (
        scored.groupBy("author_id", period)
        .agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            *count_by_label(col("prediction")),
        )
        .drop("period")
    )


def _merge_sessions(rows: DataFrame, gap: int, scope: Column) -> DataFrame:
    window = Window.partitionBy("author_id", "scope").orderBy("first_at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(unix_micros("last_at")).over(preceding_window)
    return (
        rows.withColumn("scope", scope)
        .withColumn(
            "after_pause", unix_micros("first_at") - prev_end > gap * MICROS_PER_SECOND
        )
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("author_id", "scope", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_counts(),
        )
        .drop("scope", "session")
    )


def merge_within_days(rows: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Merge partial sessions into sessions, splitting at midnight UTC."""
    return _merge_sessions(rows, gap, utc_day(col("first_at")))


def merge_across_days(rows: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Merge sessions split at midnight UTC. Only sessions near a day boundary are shuffled."""
    since_midnight = pmod(unix_seconds("first_at"), lit(DAY))
    until_midnight = DAY - pmod(unix_seconds("last_at"), lit(DAY))
    near_midnight = least(since_midnight, until_midnight) <= gap
    return rows.filter(~near_midnight).unionByName(
        _merge_sessions(rows.filter(near_midnight), gap, lit(0))
    )
