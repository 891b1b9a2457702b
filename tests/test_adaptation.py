"""Test that adaptation matches scoring and refitting, with shuffle cost independent of model size."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, to_sorted_rows, settings, get_shuffle_write_total
from tonemill.functions.labels import COUNT_COLUMNS, PROBABILITY_COLUMNS
from tonemill.models.adaptation import adapt
from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import NaiveBayes, add_counts, occurrences
from tonemill.operators.lookups import BROADCAST_BYTES_KEY


def test_model_over_broadcast_limit_has_similar_shuffle_cost(spark):
    words_expr = (
        "transform(sequence(1, 20), at -> concat('w', pmod(xxhash64(id, at), 30000)))"
    )
    texts = spark.range(0, 6_000, 1, 4).selectExpr(
        "int(id % 3) AS label", f"array_join({words_expr}, ' ') AS text"
    )

    def measure_shuffle_bytes(broadcast_bytes: int) -> int:
        with settings(
            spark,
            {
                BROADCAST_BYTES_KEY: broadcast_bytes,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            model = NaiveBayes.fit(texts, Featurizer(order=1))
            bytes_before = get_shuffle_write_total(spark, "Bytes")
            assert adapt(model, texts, passes=1).totals.n_examples == pytest.approx(
                12_000
            )
            return get_shuffle_write_total(spark, "Bytes") - bytes_before

    assert 0 < measure_shuffle_bytes(0) < 1.2 * measure_shuffle_bytes(1 << 30)


@pytest.mark.parametrize("buckets", [None, 16])
def test_adapt_matches_repeated_scoring_and_refitting(table, buckets, monkeypatch):
    monkeypatch.setattr("tonemill.models.adaptation._BLOCK_BYTES", 8)
    featurizer = Featurizer(("the",), buckets=buckets)
    examples = table(
        [(0, "bad slow"), (0, "bad"), (2, "box good")], "label int, text string"
    )
    vocabulary = ["bad", "slow", "box", "good", "bad slow", "box good"]
    texts = [None, "", "the", "unheard", "bad slow bad box", *["box good new"] * 3]
    unlabeled = table([(text,) for text in texts], "text string")
    expected = model = NaiveBayes.fit(examples, featurizer, smoothing=0.5)
    for _ in range(2):
        soft_labels = expected.score(unlabeled).withColumnsRenamed(
            dict(zip(PROBABILITY_COLUMNS, COUNT_COLUMNS))
        )
        counts = add_counts(
            model.counts, occurrences(featurizer.apply(soft_labels), COUNT_COLUMNS)
        )
        if not buckets:
            counts = counts.filter(
                col("feature").isNull() | col("feature").isin(vocabulary)
            )
        expected = NaiveBayes.from_counts(counts, featurizer, 0.5)
    assert_rows(
        adapt(model, unlabeled, passes=2).counts, to_sorted_rows(expected.counts)
    )


def test_null_texts_leave_counts_unchanged(table, model):
    adapted = adapt(model, table([(None,)], "text string"), passes=2)
    assert to_sorted_rows(adapted.counts) == to_sorted_rows(model.counts)
