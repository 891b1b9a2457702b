"""Streaming jobs that process all available input and return the stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill import schemas
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.plans.inputs import Inputs
from tonemill.sources.archive import ARCHIVED_POST_COLUMNS, full_records, read_archive
from tonemill.sources.files import read_batches
from tonemill.streaming import aggregates, ingest, opinions, scoring, training
from tonemill.streaming.runs import (
    make_parquet_sink,
    make_archive_sink,
    make_transform_sink,
)


def scan_post_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the posts unchanged into a Parquet table."""
    inputs = Inputs(spark, folder, output)
    table_path = inputs.output("posts")
    inputs.run_to_end().start(
        inputs.stream("posts"), make_parquet_sink(table_path)
    ).awaitTermination()
    return read_batches(spark, table_path, schemas.POSTS)


def scan_feed_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the raw feed into typed posts, ignoring notices and quarantining malformed lines."""
    inputs = Inputs(spark, folder, output)
    table_path = inputs.output("posts")
    quarantine_path = inputs.output("quarantine")
    lines = inputs.stream("feed_lines")
    ingest.store_feed(
        lines, table_path, quarantine_path, inputs.run_to_end()
    ).awaitTermination()
    return read_batches(spark, table_path, f"line_id bigint, {schemas.POSTS}")


def stream_feed_health(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the feed's posts, late posts, malformed lines, warnings and missed posts per hour."""
    inputs = Inputs(spark, folder, output)
    table_path = inputs.output("health")
    lines = inputs.stream("feed_lines")
    aggregates.track_feed_health(
        lines, table_path, inputs.run_to_end()
    ).awaitTermination()
    return aggregates.read_feed_health(spark, table_path)


def stream_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store term counts, timestamps and coordinates of English posts for downstream models."""
    inputs = Inputs(spark, folder, output)
    table_path = inputs.output("features")
    posts = inputs.stream("posts")
    ingest.store_features(
        posts, inputs.featurizer(), table_path, inputs.run_to_end()
    ).awaitTermination()
    return spark.read.parquet(table_path)


def stream_score(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each streamed post's prediction, probabilities, timestamp and coordinates."""
    inputs = Inputs(spark, folder, output)
    table_path = inputs.output("scores")
    score = partial(inputs.model.score, keep=["post_id", "created_at", "lat", "lon"])
    output = make_transform_sink(score, make_parquet_sink(table_path))
    inputs.run_to_end().start(inputs.stream("posts"), output).awaitTermination()
    return read_batches(spark, table_path)


def sink_scored_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score streamed posts and append them to a new archive, regardless of language or topic."""
    inputs = Inputs(spark, folder, output)
    archive_path = inputs.output("archive")
    output = make_transform_sink(
        partial(inputs.model.score, keep=ARCHIVED_POST_COLUMNS),
        make_archive_sink(archive_path, full_records),
    )
    inputs.run_to_end().start(inputs.stream("posts"), output).awaitTermination()
    return read_archive(spark, archive_path)


def stream_fanout(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the scored keyword stream to both an archive and a report, and return the report."""
    inputs = Inputs(spark, folder, output)
    archive_path = inputs.output("archive")
    report_path = inputs.output("report")
    posts = inputs.stream("posts")
    model_path = inputs.saved_model()
    run = inputs.run_to_end()
    query = scoring.score_keyword_stream(
        posts, inputs.topics, model_path, archive_path, run, report_path
    )
    query.awaitTermination()
    return read_batches(spark, report_path)


def stream_author_capture(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score posts received in a capture window, tagging each with its earliest matching capture."""
    inputs = Inputs(spark, folder, output)
    archive_path = inputs.output("archive")
    posts = inputs.stream("posts")
    model_path = inputs.saved_model()
    run = inputs.run_to_end()
    scoring.score_captured_stream(
        posts, inputs.captures, model_path, archive_path, run
    ).awaitTermination()
    return read_batches(spark, archive_path)


def stream_score_once(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score and archive the keyword stream, deduplicating redelivered posts."""
    inputs = Inputs(spark, folder, output)
    archive_path = inputs.output("archive")
    posts = inputs.stream("posts")
    model_path = inputs.saved_model()
    run = inputs.run_to_end()
    scoring.score_each_post_once(
        posts, inputs.topics, model_path, archive_path, run
    ).awaitTermination()
    return read_archive(spark, archive_path).select("post_id", "dtm", "text", "label")


def stream_sliding_polarity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count posts by polarity and topic over one-hour windows that slide every 15 minutes."""
    inputs = Inputs(spark, folder, output)
    table_path = inputs.output("windows")
    posts = inputs.stream("posts")
    model_path = inputs.saved_model()
    run = inputs.run_to_end()
    aggregates.track_topic_windows(
        posts, inputs.topics, model_path, table_path, run
    ).awaitTermination()
    return aggregates.read_topic_windows(spark, table_path)


def stream_author_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize English posts by author and return the polarity counts per session."""
    inputs = Inputs(spark, folder, output)
    table_path = inputs.output("sessions")
    posts = inputs.stream("posts")
    model_path = inputs.saved_model()
    run = inputs.run_to_end()
    aggregates.track_sessions(posts, model_path, table_path, run).awaitTermination()
    return aggregates.read_sessions(spark, table_path)


def stream_opinion_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the keyword stream's top 20 phrases with their polarity."""
    inputs = Inputs(spark, folder, output)
    model_path = inputs.saved_model()
    report_path = inputs.output("opinions")
    opinions.track_opinions(
        inputs.stream("posts"),
        inputs.topics,
        inputs.lemmatizer,
        model_path,
        report_path,
        inputs.run_to_end(),
    ).awaitTermination()
    return opinions.read_opinions(spark, report_path)


def stream_train(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on a stream of labeled posts and return the weights of terms seen in each class."""
    inputs = Inputs(spark, folder, output)
    store_path = inputs.output("models")
    rejected_path = inputs.output("rejected")
    training.learn_from_stream(
        inputs.stream("train_posts"),
        inputs.featurizer(),
        store_path,
        rejected_path,
        inputs.run_to_end(),
    ).awaitTermination()
    return NaiveBayes.load(spark, store_path).parameters().filter(col("n") > 0)
