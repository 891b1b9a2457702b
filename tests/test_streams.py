"""Test that streaming results match batch results regardless of arrival order or restarts."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    to_sorted_rows,
    settings,
)
from tonemill import schemas
from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.models.store import ModelStore
from tonemill.operators.examples import rejected_examples
from tonemill.operators.lookups import INLINE_ENTRIES
from tonemill.plans import jobs_sql, streams_sql
from tonemill.plans.inputs import Inputs
from tonemill.sources.archive import read_archive
from tonemill.sources.feed import broken_lines, decode_feed
from tonemill.sources.files import read_batches
from tonemill.sources.parquet import read_parquet_stream
from tonemill.sources.tables import SCHEMAS
from tonemill.sources.versions import UpdateId
from tonemill.streaming import aggregates, ingest, opinions, scoring, training
from tonemill.streaming.runs import StreamConfig


@pytest.fixture(scope="module")
def inputs(spark, tables) -> Inputs:
    return Inputs(spark, tables)


@pytest.fixture(scope="module")
def saved(inputs) -> str:
    return inputs.saved_model()


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run(tmp_path) -> StreamConfig:
    return StreamConfig(str(tmp_path / "checkpoint"), every=None)


@pytest.fixture
def deliver_roughly(inputs, inbox, run):
    """Stream a table in random order as three micro-batches, simulating a crash after the second.

    The crash falls between the sink write and the checkpoint commit, so Spark replays the batch.
    """

    def run_with_replay(table_name: str, job: Callable, *args) -> None:
        source_table = pq.read_table(inputs.path(table_name))
        row_indices = random.Random(2).sample(
            range(len(source_table)), len(source_table)
        )
        stream = read_parquet_stream(
            inputs.spark, str(inbox), SCHEMAS[table_name], files_per_batch=1
        )
        for batch_id in (0, 1):
            pq.write_table(
                source_table.take(row_indices[batch_id::3]),
                inbox / f"{batch_id}.parquet",
            )
        job(stream, *args).awaitTermination()
        for commit_file in ("1", ".1.crc"):
            Path(run.checkpoint, "commits", commit_file).unlink()
        pq.write_table(source_table.take(row_indices[2::3]), inbox / "2.parquet")
        job(stream, *args).awaitTermination()

    return run_with_replay


def test_keyword_stream(spark, inputs, saved, deliver_roughly, run, out):
    report_path = f"{out}-report"
    deliver_roughly(
        "posts",
        scoring.score_keyword_stream,
        inputs.topics,
        saved,
        out,
        run,
        report_path,
    )
    assert_matches_sql(
        read_archive(spark, out), jobs_sql.JOB_SCORE_STREAM, inputs.folder
    )
    assert_matches_sql(
        read_batches(spark, report_path), streams_sql.STREAM_FANOUT, inputs.folder
    )


def test_feed_ingestion(spark, inputs, deliver_roughly, run, out):
    deliver_roughly("feed_lines", ingest.store_feed, out, f"{out}-broken", run)
    posts_df = read_batches(spark, out, f"line_id bigint, {schemas.POSTS}")
    assert_matches_sql(posts_df, streams_sql.SCAN_FEED_STREAM, inputs.folder)
    malformed_rows = to_sorted_rows(
        broken_lines(decode_feed(inputs.read("feed_lines")))
    )
    assert (
        malformed_rows
        and to_sorted_rows(read_batches(spark, f"{out}-broken")) == malformed_rows
    )


def test_feature_extraction(spark, inputs, deliver_roughly, run, out):
    deliver_roughly("posts", ingest.store_features, inputs.featurizer(), out, run)
    assert_matches_sql(
        spark.read.parquet(out), streams_sql.STREAM_FEATURES, inputs.folder
    )


def test_author_captures(spark, inputs, saved, deliver_roughly, run, out):
    deliver_roughly(
        "posts", scoring.score_captured_stream, inputs.captures, saved, out, run
    )
    assert_matches_sql(
        read_batches(spark, out), streams_sql.STREAM_AUTHOR_CAPTURE, inputs.folder
    )


def test_deduplicates_posts_across_checkpoints(
    spark, inputs, saved, deliver_roughly, run, out
):
    deliver_roughly(
        "posts", scoring.score_each_post_once, inputs.topics, saved, out, run
    )
    new_config = inputs.run_to_end()
    scoring.score_each_post_once(
        inputs.stream("posts"), inputs.topics, saved, out, new_config
    ).awaitTermination()
    archive_df = read_archive(spark, out).select("post_id", "dtm", "text", "label")
    assert_matches_sql(archive_df, streams_sql.STREAM_SCORE_ONCE, inputs.folder)


def test_topic_windows(spark, inputs, saved, deliver_roughly, run, out):
    deliver_roughly(
        "posts", aggregates.track_topic_windows, inputs.topics, saved, out, run
    )
    windows_df = aggregates.read_topic_windows(spark, out)
    assert_matches_sql(windows_df, streams_sql.STREAM_SLIDING_POLARITY, inputs.folder)


def test_sessions(spark, inputs, saved, deliver_roughly, run, out):
    deliver_roughly("posts", aggregates.track_sessions, saved, out, run)
    sessions_df = aggregates.read_sessions(spark, out)
    assert_matches_sql(sessions_df, streams_sql.STREAM_AUTHOR_SESSIONS, inputs.folder)


def test_feed_health(spark, inputs, deliver_roughly, run, out):
    deliver_roughly("feed_lines", aggregates.track_feed_health, out, run)
    hourly_health_df = aggregates.read_feed_health(spark, out)
    assert_matches_sql(hourly_health_df, streams_sql.STREAM_FEED_HEALTH, inputs.folder)


@pytest.mark.parametrize(
    "limits", [(1000, 5), (5, 1000)], ids=["lists grow", "lists shrink"]
)
def test_opinion_stream_resumes_when_word_lists_cross_inline_limit(
    spark, inputs, saved, deliver_roughly, run, out, limits
):
    next_limit = iter(limits).__next__

    def run_query(stream):
        with settings(spark, {INLINE_ENTRIES: next_limit()}):
            new_inputs = Inputs(spark, inputs.folder)
            query = opinions.track_opinions(
                stream, new_inputs.topics, new_inputs.lemmatizer, saved, out, run
            )
            query.awaitTermination()
        return query

    deliver_roughly("posts", run_query)
    top_phrases_df = opinions.read_opinions(spark, out)
    assert_matches_sql(
        top_phrases_df, streams_sql.STREAM_OPINION_SUMMARY, inputs.folder
    )
    assert len(list(Path(out).glob("version=*"))) == 3


def test_incremental_training(spark, inputs, deliver_roughly, run, out):
    quarantine_path = f"{out}-rejected"
    deliver_roughly(
        "train_posts",
        training.learn_from_stream,
        inputs.featurizer(),
        out,
        quarantine_path,
        run,
    )
    example_counts = [
        NaiveBayes.load(spark, f"{out}/version={n}").totals.n_examples
        for n in (1, 2, 3)
    ]
    assert example_counts == sorted(set(example_counts))
    weights_df = NaiveBayes.load(spark, out).parameters().filter(col("n") > 0)
    assert_matches_sql(weights_df, streams_sql.STREAM_TRAIN, inputs.folder)
    assert_rows(
        read_batches(spark, quarantine_path),
        to_sorted_rows(rejected_examples(inputs.read("train_posts"))),
    )


def post(inbox: Path, post_id: int) -> None:
    row = (post_id, 1, at(0), at(0), "en", None, None, "zorb good")
    pq.write_table(to_arrow_table([row], schemas.POSTS), inbox / f"_{post_id}")
    (inbox / f"_{post_id}").rename(inbox / f"{post_id}.parquet")


def test_both_sinks_recover_after_failure_between_writes(
    spark, inputs, model, inbox, run, out
):
    def raise_outage(batch_df, update_id):
        raise OSError("made-up outage")

    post(inbox, 1)
    stream = read_parquet_stream(spark, str(inbox), schemas.POSTS)
    archive_sink, report_sink = scoring.make_scored_post_sinks(out, f"{out}-report")
    failing_sink = scoring.make_keyword_scoring_sink(
        inputs.topics, model, archive_sink, raise_outage
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run.start(stream, failing_sink).awaitTermination()
    assert read_archive(spark, out).count() == 1

    healthy_sink = scoring.make_keyword_scoring_sink(
        inputs.topics, model, archive_sink, report_sink
    )
    run.start(stream, healthy_sink).awaitTermination()
    assert to_sorted_rows(read_archive(spark, out)) == [
        (1, 1.0, "zorb good", at(0), "")
    ]
    assert to_sorted_rows(read_batches(spark, f"{out}-report")) == [
        (1, "zorb good", "positive", 0.18, 0.65, 0.16)
    ]


def test_running_stream_loads_new_model_version(
    spark, inputs, table, model, inbox, run, out
):
    store = ModelStore(spark, f"{out}-models")
    store.publish(model, UpdateId("first"))
    stream = read_parquet_stream(spark, str(inbox), schemas.POSTS)
    stream_config = StreamConfig(run.checkpoint, every="100 milliseconds")
    query = scoring.score_with_latest_model(
        stream, inputs.topics, store, out, stream_config
    )
    try:
        post(inbox, 1)
        query.processAllAvailable()
        negative_model = NaiveBayes.fit(
            table([(0, "good")], "label int, text string"), Featurizer()
        )
        ModelStore(spark, f"{out}-models").publish(negative_model, UpdateId("second"))
        post(inbox, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    archive_df = read_batches(spark, out).select("post_id", "model_version", "label")
    assert to_sorted_rows(archive_df) == [(1, 1, 1.0), (2, 2, 0.0)]


def test_two_streams_can_share_an_archive(spark, inputs, model_path, inbox, out):
    post(inbox, 1)
    stream = read_parquet_stream(spark, str(inbox), schemas.POSTS)
    for stream_config in (inputs.run_to_end(), inputs.run_to_end()):
        scoring.score_keyword_stream(
            stream, inputs.topics, model_path, out, stream_config
        ).awaitTermination()
    assert read_archive(spark, out).count() == 2
