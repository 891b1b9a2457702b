"""Streaming ingestion that prepares posts for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tonemill.models.features import Featurizer
from tonemill.operators.posts import filter_by_language, filter_nonempty_text
from tonemill.sources.feed import broken_lines, decode_feed, feed_posts
from tonemill.streaming.runs import (
    BatchSink,
    StreamConfig,
    make_parquet_sink,
    make_transform_sink,
)


def make_feed_sink(posts_sink: BatchSink, quarantine_path: str) -> BatchSink:
    """Create a raw feed sink that sends posts to ``posts_sink`` and quarantines malformed lines."""
    return make_transform_sink(
        decode_feed,
        make_transform_sink(feed_posts, posts_sink),
        make_parquet_sink(quarantine_path, broken_lines),
    )


def store_feed(
    lines: DataFrame, posts_path: str, quarantine_path: str, run: StreamConfig
) -> StreamingQuery:
    """Decode a stream of raw feed lines into a Parquet table of posts."""
    return run.start(
        lines, make_feed_sink(make_parquet_sink(posts_path), quarantine_path)
    )


def store_features(
    posts: DataFrame, featurizer: Featurizer, path: str, run: StreamConfig
) -> StreamingQuery:
    """Append the distinct ``terms`` of English posts and their ``counts`` to a Parquet table."""
    english_df = filter_nonempty_text(filter_by_language(posts))
    term_counts_df = english_df.withColumn(
        "tally", featurizer.sparse_counts(col("text"))
    )
    terms = col("tally.items").alias("terms")
    features_df = term_counts_df.select(
        "post_id", "created_at", "lat", "lon", terms, "tally.counts"
    )
    return run.writer(features_df).format("parquet").start(path)
