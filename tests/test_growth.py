"""Test that job I/O scales with input size, not with the size of the history, model or lookup lists."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from tests.support import assert_matches_sql, assert_rows, at, to_sorted_rows, settings
from tonemill import schemas
from tonemill.models.adaptation import adapt
from tonemill.models.classifier import Classifier, ModelFolderError, ScoreRule
from tonemill.models.features import DEFAULT_BUCKETS, Featurizer
from tonemill.models.logistic import ConvergenceWarning, fit_logistic
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.models.store import ModelStore
from tonemill.models.weights import TableSize
from tonemill.operators.captures import Captures
from tonemill.operators.lookups import BROADCAST_BYTES_KEY, INLINE_ENTRIES
from tonemill.plans import scoring, text, text_sql, training, training_sql
from tonemill.plans.inputs import Inputs
from tonemill.sources import scratch
from tonemill.sources.archive import (
    append_records,
    filter_unarchived_posts,
    read_archive,
)
from tonemill.sources.parquet import read_parquet_stream
from tonemill.sources.versions import UpdateId, IncrementalAggregateTable
from tonemill.streaming import aggregates
from tonemill.streaming.opinions import TopPhraseTracker
from tonemill.streaming.runs import StreamConfig

EXAMPLES_SCHEMA = "label int, text string"


@pytest.fixture
def written(spark, monkeypatch) -> list[list[str]]:
    """Record the column names of each DataFrame written to Parquet during the test."""
    written_columns = []
    original_write = type(spark.range(0).write).parquet

    def spy_write(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", spy_write)
    return written_columns


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2_000}):
        return df._jdf.queryExecution().executedPlan().toString()


def count_stored_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("part-*"))


def test_full_hashed_model_scores_without_shuffle_on_small_heap(spark, table, written):
    weights = spark.range(DEFAULT_BUCKETS).selectExpr(
        "int(id) AS feature", "array(0D, id + 1D, 0D) AS weights", "1 AS seen"
    )
    size = TableSize(DEFAULT_BUCKETS, 7 * DEFAULT_BUCKETS)
    model = Classifier(
        Featurizer(buckets=DEFAULT_BUCKETS), weights, size, ScoreRule([0.0] * 3)
    )
    with settings(spark, {BROADCAST_BYTES_KEY: (2 << 30) // 16}):
        scored = model.score(table([("any words",)], "text string"))
    assert "Exchange" not in get_physical_plan(scored) and written == []
    assert to_sorted_rows(scored.select("prediction")) == [(1,)]


def test_vocabulary_join_writes_only_required_columns(spark, tables, written):
    with settings(spark, {BROADCAST_BYTES_KEY: 400_000}):
        scoring.score_posts(spark, tables)
    assert written[-1] == ["post_id", "_scores", "has_rare", "_row"]


def test_adapting_non_broadcast_model_writes_unlabeled_rows_once(
    spark, table, model, written
):
    unlabeled = table(
        [("good slow unheard",), ("unheard",), ("unheard",)], "text string"
    )
    expected = to_sorted_rows(adapt(model, unlabeled, passes=2).counts)
    written.clear()
    with settings(spark, {BROADCAST_BYTES_KEY: 0}):
        non_broadcast_model = NaiveBayes(
            model.featurizer, model.table, model.weights.size, model.totals
        )
        assert_rows(adapt(non_broadcast_model, unlabeled, passes=2).counts, expected)
    assert written == [["digest", "copies", "features"], *[model.counts.columns] * 2]


@pytest.mark.parametrize("limit", [0, 1 << 30])
def test_rejects_streaming_input_regardless_of_size_limits(
    spark, tables, model_path, limit
):
    with settings(
        spark, {BROADCAST_BYTES_KEY: limit, INLINE_ENTRIES: min(limit, 1_000)}
    ):
        inputs = Inputs(spark, tables)
        for transform in (
            Classifier.load(spark, model_path).score,
            inputs.topics.mentioning,
        ):
            with pytest.raises(ValueError, match="batch by batch"):
                transform(inputs.stream("posts"))


def test_stop_words_and_topics_over_inline_limit_match_sql(spark, tables, monkeypatch):
    monkeypatch.setattr("tonemill.functions.text._LONGEST_SQL_LIST", 1)
    with settings(spark, {INLINE_ENTRIES: 1}):
        assert_matches_sql(
            text.extract_terms(spark, tables), text_sql.EXTRACT_TERMS, tables
        )
        per_topic = training.train_per_topic(spark, tables)
        assert_matches_sql(per_topic, training_sql.TRAIN_PER_TOPIC, tables)


def test_non_broadcast_model_scores_after_its_version_is_deleted(
    spark, table, model, tmp_path
):
    writer = ModelStore(spark, str(tmp_path), keep=1)
    writer.publish(model, UpdateId("writer", 0))
    with settings(spark, {BROADCAST_BYTES_KEY: 0}):
        loaded = Classifier.load(spark, str(tmp_path))
        reader = ModelStore(spark, str(tmp_path))
        with scratch.scratch_scope(spark):
            _, loaded_in_scope = reader.latest()
        writer.publish(model, UpdateId("writer", 1))
        assert not (tmp_path / "version=1").exists()
        for classifier in (loaded, loaded_in_scope):
            scored = classifier.score(table([("good",)], "text string"))
            assert to_sorted_rows(scored.select("prediction")) == [(1,)]


def test_incremental_learning_writes_only_new_counts(spark, table, tmp_path):
    store = ModelStore(spark, str(tmp_path), keep=1)
    history = spark.range(20_000).selectExpr("0 AS label", "md5(string(id)) AS text")
    store.learn(history, UpdateId("s", 0), start=Featurizer())
    for batch_id in range(1, 7):
        store.learn(
            table([(1, f"new{batch_id}")], EXAMPLES_SCHEMA), UpdateId("s", batch_id)
        )
        assert count_stored_rows(tmp_path / f"version={batch_id + 1}") <= batch_id + 1
    assert len(list(tmp_path.glob("version=*"))) == 3
    totals = NaiveBayes.load(spark, str(tmp_path)).totals
    assert (totals.examples, totals.n_features) == ([20_000, 6, 0], 20_006)

    next(tmp_path.glob("version=1/part-*")).unlink()
    with pytest.raises(ModelFolderError, match="version=1 is not a complete"):
        NaiveBayes.load(spark, str(tmp_path))


def test_late_post_merges_two_sessions_and_writes_one_row(
    spark, table, model_path, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "out"
    history = [(n, n // 2, at(600 * (n % 2))) for n in range(4_000)]
    for batch in (history, [(-1, 7, at(300))]):
        posts = [(*post, at(days=1), "en", None, None, "good") for post in batch]
        table(posts, schemas.POSTS).write.mode("append").parquet(input_dir)
        stream = read_parquet_stream(spark, input_dir, schemas.POSTS)
        config = StreamConfig(f"{output_dir}-run", None)
        aggregates.track_sessions(
            stream, model_path, str(output_dir), config
        ).awaitTermination()
    assert count_stored_rows(output_dir / "version=2") == 1
    sessions = aggregates.read_sessions(spark, str(output_dir))
    assert sessions.count() == 3_999
    assert to_sorted_rows(sessions.filter("author_id = 7")) == [
        (7, at(0), at(600), 0, 3, 0)
    ]


def test_top_phrase_tracker_is_exact_with_few_full_scans(
    spark, table, tmp_path, monkeypatch
):
    original_read = IncrementalAggregateTable.read
    full_scan_batch_ids = []

    def spy_read(aggregate_table, combine=None):
        full_scan_batch_ids.extend([batch_id] if combine else [])
        return original_read(aggregate_table, combine)

    monkeypatch.setattr(IncrementalAggregateTable, "read", spy_read)
    tracker = TopPhraseTracker(spark, str(tmp_path), limit=1, order=2, watched=2)
    steps = [
        ({"a a": 10, "b b": 3, "c c": 2, "word": 99}, ("a a", 10)),
        ({"c c": 4, "a a": 1}, ("a a", 11)),
        ({"c c": 4, "b b": 9}, ("b b", 12)),
        ({"c c": 3}, ("c c", 13)),
    ]
    for batch_id, (batch, expected_top) in enumerate(steps):
        counts = [(phrase, len(phrase.split()), n) for phrase, n in batch.items()]
        tracker.add(
            UpdateId("s", batch_id),
            table(counts, "phrase string, n_words int, n bigint"),
        )
        assert to_sorted_rows(tracker.read().select("phrase", "n")) == [expected_top]
    assert full_scan_batch_ids == [0, 3]


def test_archive_deduplication_prunes_unrelated_partitions(spark, table, tmp_path):
    archive = str(tmp_path / "an archive")
    for name, post_id, day in (("old", 1, 0), ("same", 2, 1), ("other", 3, 1)):
        append_records(
            table([(post_id, 0.0, name, at(days=day), "")], schemas.ARCHIVE_SCHEMA),
            archive,
            name,
        )
    table([(4, 0.0, "flat", at(days=1), "")], schemas.ARCHIVE_SCHEMA).write.mode(
        "append"
    ).parquet(archive)
    # Deliberately corrupt a file in another day's partition: it must never be opened.
    next(Path(archive).glob("batch=old/day=*/part-*")).write_bytes(b"corrupted")

    one_day = read_archive(spark, archive, [date(2024, 3, 5)])
    assert to_sorted_rows(one_day.select("post_id")) == [(2,), (3,), (4,)]
    posts = [
        (2, at(days=1), "same"),
        (2, at(days=1), "edited"),
        (4, at(days=1), "flat"),
    ]
    unarchived = filter_unarchived_posts(
        table(posts, "post_id long, created_at timestamp, text string"), archive
    )
    assert to_sorted_rows(unarchived) == [posts[1]]
    assert not any("batch=other" in file for file in unarchived.inputFiles())


def test_single_capture_pushes_down_author_and_time_filters(spark, table, tables):
    captures = Captures(table([(1, 42, at(0))], schemas.CAPTURES_SCHEMA))
    plan = get_physical_plan(captures.caught(Inputs(spark, tables).read("posts")))
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert "EqualTo(author_id,42)" in pushed_filters
    assert (
        "GreaterThanOrEqual(created_at," in pushed_filters
        and "LessThan(created_at," in pushed_filters
    )


def test_logistic_regression_converges_or_warns(spark, tables, recwarn):
    examples = Inputs(spark, tables).train_examples

    def fit_weights(max_steps: int) -> list[tuple]:
        model = fit_logistic(examples, Featurizer(buckets=256), max_steps=max_steps)
        return to_sorted_rows(
            model.table.select("feature", F.round(get("weights", 0), 3))
        )

    assert fit_weights(500) == fit_weights(5_000)
    assert not [
        warning for warning in recwarn if warning.category is ConvergenceWarning
    ]
    with pytest.warns(ConvergenceWarning):
        fit_weights(2)
