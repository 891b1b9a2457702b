"""Streaming queries that score and archive posts. Late-arriving posts are scored like any other.

Scoring runs inside each micro-batch, where a model of any size can be joined. The language filter
is applied to the streaming DataFrame, because only there can it be pushed down to the scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tonemill.models.classifier import Classifier
from tonemill.models.store import ModelStore
from tonemill.operators.captures import Captures
from tonemill.operators.frames import first_row_by
from tonemill.operators.posts import filter_by_language
from tonemill.operators.topics import Topics
from tonemill.sources.archive import (
    ARCHIVED_POST_COLUMNS,
    full_records,
    filter_unarchived_posts,
    to_short_records,
)
from tonemill.sources.reports import prediction_report
from tonemill.streaming.ingest import make_feed_sink
from tonemill.streaming.runs import (
    BatchSink,
    StreamConfig,
    make_parquet_sink,
    make_archive_sink,
    make_transform_sink,
)


def make_keyword_scoring_sink(
    topics: Topics, model: Classifier, *sinks: BatchSink
) -> BatchSink:
    """Return a sink that scores posts matching tracked keywords and forwards them to ``sinks``."""
    return make_transform_sink(
        lambda posts: model.score(
            topics.tracked_posts(posts), keep=ARCHIVED_POST_COLUMNS
        ),
        *sinks
    )


def make_scored_post_sinks(
    archive_path: str, report_path: str | None
) -> list[BatchSink]:
    """Return the archive sink for scored posts, plus a report sink if ``report_path`` is set."""
    sinks = [make_archive_sink(archive_path, full_records)]
    if report_path:
        sinks.append(make_parquet_sink(report_path, prediction_report))
    return sinks


def score_keyword_stream(
    posts: DataFrame,
    topics: Topics,
    model_path: str,
    archive_path: str,
    run: StreamConfig,
    report_path: str | None = None,
) -> StreamingQuery:
    """Score English posts matching tracked keywords and archive them with timestamp and location."""
    model = Classifier.load(posts.sparkSession, model_path)
    sinks = make_scored_post_sinks(archive_path, report_path)
    return run.start(
        filter_by_language(posts), make_keyword_scoring_sink(topics, model, *sinks)
    )


def score_feed(
    lines: DataFrame,
    topics: Topics,
    model_path: str,
    archive_path: str,
    quarantine_path: str,
    run: StreamConfig,
    report_path: str | None = None,
) -> StreamingQuery:
    """Like ``score_keyword_stream``, but parse raw feed lines and quarantine malformed ones."""
    model = Classifier.load(lines.sparkSession, model_path)
    scoring_sink = make_keyword_scoring_sink(
        topics, model, *make_scored_post_sinks(archive_path, report_path)
    )
    return run.start(lines, make_feed_sink(scoring_sink, quarantine_path))


def score_with_latest_model(
    posts: DataFrame,
    topics: Topics,
    model_store: ModelStore,
    archive_path: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Score the keyword stream with the store's latest model, and record its ``model_version``.

    A newly published version applies from the next micro-batch, even if the stream was stopped.
    """
    model_store.latest()  # Fail fast on an empty store instead of at the first micro-batch.

    def score_batch(batch_df: DataFrame) -> DataFrame:
        version, model = model_store.latest()
        scored_df = model.score(
            topics.tracked_posts(batch_df), keep=[*ARCHIVED_POST_COLUMNS, "received_at"]
        )
        return full_records(scored_df, "received_at").withColumn(
            "model_version", lit(version)
        )

    return run.start(
        filter_by_language(posts), make_archive_sink(archive_path, score_batch)
    )


def score_captured_stream(
    posts: DataFrame,
    captures: Captures,
    model_path: str,
    archive_path: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Score posts received during capture windows, and archive each with its ``capture_id``."""
    model = Classifier.load(posts.sparkSession, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        captured_df = captures.during(batch_df, "received_at").with_first_capture(
            batch_df, "received_at"
        )
        return to_short_records(model.score(captured_df), "capture_id")

    projected_df = posts.select("post_id", "author_id", "received_at", "text")
    return run.start(projected_df, make_archive_sink(archive_path, score_batch))


def score_each_post_once(
    posts: DataFrame,
    topics: Topics,
    model_path: str,
    archive_path: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Like ``score_keyword_stream``, but deduplicate redelivered posts so each is archived once.

    Duplicates can arrive arbitrarily far apart, so no watermark could bound a state store. Posts are
    deduplicated against the archive instead, whichever jobs wrote to it; see ``filter_unarchived_posts``.
    """
    model = Classifier.load(posts.sparkSession, model_path)
    dedup_keys = ["post_id", "created_at", "text"]

    def score_new_posts(batch_df: DataFrame) -> DataFrame:
        tracked_df = topics.tracked_posts(batch_df).select(
            *ARCHIVED_POST_COLUMNS, "received_at"
        )
        deduplicated_df = first_row_by(tracked_df, dedup_keys, ["received_at"]).drop(
            "received_at"
        )
        return full_records(
            model.score(filter_unarchived_posts(deduplicated_df, archive_path))
        )

    return run.start(
        filter_by_language(posts), make_archive_sink(archive_path, score_new_posts)
    )
