"""Streaming jobs that incrementally maintain aggregate tables.

Late rows are never dropped, which rules out a watermark, so the output table holds the state.
Each micro-batch is pre-aggregated and merged into only the affected day partitions. Sessions have
as many rows per day as there are authors, so they are appended and periodically compacted instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.labels import sum_counts
from tonemill.functions.times import HOUR, MINUTE, utc_day
from tonemill.models.classifier import Classifier
from tonemill.operators import feed_health, sessions
from tonemill.operators.polarity import sliding_polarity
from tonemill.operators.posts import filter_by_language
from tonemill.operators.topics import Topics, explode_topics
from tonemill.sources.versions import UpdateId, IncrementalAggregateTable
from tonemill.streaming.runs import RETAINED_VERSIONS, StreamConfig


def track_topic_windows(
    posts: DataFrame,
    topics: Topics,
    model_path: str,
    table_path: str,
    run: StreamConfig,
    length: int = HOUR,
    step: int = 15 * MINUTE,
) -> StreamingQuery:
    """Count predictions per topic and sliding window for posts that match the tracked keywords.

    The window ``length`` and slide ``step`` are in seconds.
    """
    model = Classifier.load(posts.sparkSession, model_path)
    table = IncrementalAggregateTable(posts.sparkSession, table_path, RETAINED_VERSIONS)

    def sum_window_counts(windows_df: DataFrame) -> DataFrame:
        return windows_df.groupBy("topic", "window_start").agg(*sum_counts())

    def process_batch(batch_df: DataFrame, update_id: UpdateId) -> None:
        scored_df = model.score(
            topics.tracked_posts(batch_df), keep=["topics", "created_at"]
        )
        windows_df = sliding_polarity(explode_topics(scored_df), length, step)
        table.merge_days(
            update_id, windows_df, sum_window_counts, utc_day(col("window_start"))
        )

    return run.start(
        filter_by_language(posts).select("created_at", "lang", "text"), process_batch
    )


def read_topic_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest output of ``track_topic_windows``."""
    return IncrementalAggregateTable(spark, table_path).read()


def track_sessions(
    posts: DataFrame,
    model_path: str,
    table_path: str,
    run: StreamConfig,
    gap: int = sessions.DEFAULT_GAP_SECONDS,
) -> StreamingQuery:
    """Sessionize English posts by author and count the predictions in each session."""
    model = Classifier.load(posts.sparkSession, model_path)
    table = IncrementalAggregateTable(posts.sparkSession, table_path, RETAINED_VERSIONS)
    combine = partial(sessions.merge_within_days, gap=gap)

    def process_batch(batch_df: DataFrame, update_id: UpdateId) -> None:
        scored_df = model.score(batch_df, keep=["author_id", "created_at"])
        table.append(
            update_id,
            combine(sessions.build_partial_sessions(scored_df, gap)),
            combine,
            gap=gap,
        )

    return run.start(
        filter_by_language(posts).select("author_id", "created_at", "text"),
        process_batch,
    )


def read_sessions(
    spark: SparkSession, table_path: str, gap: int = sessions.DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Read the latest output of ``track_sessions``, including open sessions."""
    daily_sessions_df = IncrementalAggregateTable(spark, table_path).read(
        partial(sessions.merge_within_days, gap=gap)
    )
    return sessions.merge_across_days(daily_sessions_df, gap)


def track_feed_health(
    lines: DataFrame, table_path: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain hourly counts of the raw feed's delivered, malformed, late and withheld messages."""
    table = IncrementalAggregateTable(lines.sparkSession, table_path, RETAINED_VERSIONS)

    def process_batch(batch_df: DataFrame, update_id: UpdateId) -> None:
        hourly_counts_df = feed_health.count_by_hour(batch_df)
        table.merge_days(
            update_id, hourly_counts_df, feed_health.add_up, utc_day(col("hour_start"))
        )

    return run.start(lines.select("received_at", "line"), process_batch)


def read_feed_health(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest output of ``track_feed_health``."""
    return IncrementalAggregateTable(spark, table_path).read()
