"""Hourly completeness metrics for the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tonemill.functions.times import HOUR, MICROS_PER_SECOND, period_start
from tonemill.sources import feed

_COUNT_COLUMNS = (
    "n_lines",
    "n_posts",
    "n_quarantined",
    "n_late",
    "n_warnings",
    "n_missed",
)
_MAX_MISSED_POSTS = 2**31 - 1


def count_by_hour(lines: DataFrame, late_seconds: int = 30) -> DataFrame:
    """Count lines, posts, malformed lines, late posts, warnings and missed posts per arrival hour.

    Hours are in UTC. The feed reports undelivered posts in ``limit.missed``; out-of-range values
    are ignored.
    """
    decoded = feed.decode_feed(
        lines,
        warns=feed.has_value(".warning"),
        missed=feed.get_integer_field(".limit.missed"),
    )
    is_post = col("kind") == feed.POST
    is_notice = col("kind") == feed.IGNORED
    delay = unix_micros("received_at") - unix_micros("created_at")
    missed = when(
        is_notice & col("missed").between(0, _MAX_MISSED_POSTS), col("missed")
    )
    return decoded.groupBy(
        period_start(col("received_at"), HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_lines"),
        count_if(is_post).alias("n_posts"),
        count_if(col("kind") == feed.BROKEN).alias("n_quarantined"),
        count_if(is_post & (delay > late_seconds * MICROS_PER_SECOND)).alias("n_late"),
        count_if(is_notice & col("warns")).alias("n_warnings"),
        zeroifnull(F.sum(missed)).alias("n_missed"),
    )


def add_up(hours: DataFrame) -> DataFrame:
    """Sum ``count_by_hour`` results per hour and add ``coverage``, the fraction of posts received."""
    totals = hours.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    n_expected = col("n_posts") + col("n_missed")
    return totals.withColumn("coverage", try_divide("n_posts", n_expected))
