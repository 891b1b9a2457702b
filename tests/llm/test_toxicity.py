"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    sentence,
    with_clashing_columns,
)
from tests.support import to_sorted_rows
from tonemill.llm import queries
from tonemill.llm.optimizer import minimize
from tonemill.llm.tokens import WORDS, Tokens
from tonemill.llm.toxicity import ToxicityModel, score_toxicity

INSULTS = ["grob", "snarkle", "ülmz"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_document(
    rng: random.Random, n_sentences: int, is_toxic: bool
) -> tuple[str, list[str]]:
    """Return a random text and its offending sentences without their trailing punctuation."""
    sentences = [sentence(rng) for _ in range(n_sentences)]
    offending = [f"{sentence(rng)[:-1]} {rng.choice(INSULTS)} bade"] * is_toxic
    sentences[n_sentences // 2 : n_sentences // 2] = [f"{text}!" for text in offending]
    return " ".join(sentences), offending


@pytest.fixture(scope="module")
def labelled(table):
    """Return documents and labels, including many toxic near-duplicates with harmless boilerplate."""
    rng = random.Random(11)
    toxic_flags = [doc_id % 6 == 0 for doc_id in range(400)]
    texts = [
        generate_document(rng, rng.randint(1, 30), is_toxic)[0]
        for is_toxic in toxic_flags
    ]
    boilerplate = " ".join(f"unique{n}" for n in range(3_000))
    texts += [f"{boilerplate}. grob {n}" for n in range(200)]
    labels = [
        (doc_id, int(is_toxic))
        for doc_id, is_toxic in enumerate(toxic_flags + [True] * 200)
    ]
    return table(list(enumerate(texts)), DOCS_SCHEMA), table(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def fitted(labelled) -> ToxicityModel:
    return ToxicityModel.fit(*labelled)


def test_model_fit_on_document_labels_locates_toxic_sentences_in_unseen_texts(
    table, fitted
):
    rng = random.Random(12)
    cases = dict(
        generate_document(rng, n, is_toxic)
        for n in (1, 5, 50, 3_000)
        for is_toxic in [True, False] * 5
    )
    cases["İİ 🙂 calm.\n\n  “ÜLMZ”  ?! calm"] = ["“ÜLMZ”"]
    scored = score_toxicity(
        table(list(enumerate(cases)), DOCS_SCHEMA), fitted
    ).collect()
    assert {
        r.text: [r.text[s.start : s.end] for s in r.offending] for r in scored
    } == cases
    assert all(row.is_toxic == bool(cases[row.text]) for row in scored)


def test_combines_sentence_scores_with_noisy_or(table):
    model = ToxicityModel(
        Tokens([b"grob ugh"], WORDS).hashes, np.array([2.0, 1.0]), -3.0, -4.0
    )

    def noisy_or(*logits: float) -> float:
        non_toxic_probs = [
            (1 + math.exp(-3)) / (1 + math.exp(logit)) for logit in logits
        ]
        return 1 - math.prod(non_toxic_probs) / (1 + math.exp(-4))

    docs = table(
        list(enumerate([None, "...", "calm", "Grob grob. Ugh\ncalm", "grob ugh"])),
        DOCS_SCHEMA,
    )
    actual = to_sorted_rows(score_toxicity(docs, model).select("doc_id", "toxicity"))
    expected = [noisy_or(), noisy_or(), noisy_or(-3), noisy_or(-1, -2, -3), noisy_or(0)]
    assert [score for _, score in actual] == pytest.approx(expected)


def test_capped_training_sample_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    single_partition_model, multi_partition_model = (
        ToxicityModel.fit(
            docs.repartition(n), labels, max_examples=150, max_cells=3_000
        )
        for n in (1, 6)
    )
    assert (
        single_partition_model.features.tolist()
        == multi_partition_model.features.tolist()
        != []
    )
    assert single_partition_model.weights == pytest.approx(
        multi_partition_model.weights
    )


def test_held_out_accuracy_on_sample_tables(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored = queries.toxicity_scores(spark, folder).filter("held_out")
    joined = scored.join(queries.read_table(spark, folder, "labels"), "doc_id")
    confusion = {
        tuple(key): count
        for *key, count in to_sorted_rows(joined.groupBy("toxic", "predicted").count())
    }
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.85
    assert confusion[0, 0] / (confusion[0, 0] + confusion.get((0, 1), 0)) > 0.985


def test_held_out_labels_do_not_affect_any_score(spark, sample, tmp_path):
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = queries.read_table(spark, sample, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_documents(spark, sample).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == to_sorted_rows(queries.toxicity_scores(spark, sample))


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd, odd_folder):
    actual = to_sorted_rows(queries.toxicity_scores(spark, odd_folder))
    assert len(actual) == len(odd)
    for doc_id, held_out, score, predicted, _ in actual:
        assert held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        )
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_single_class_or_null_labels_give_constant_predictions(odd_docs, label):
    model = ToxicityModel.fit(
        odd_docs, odd_docs.withColumn("toxic", lit(label).cast("int"))
    )
    assert to_sorted_rows(
        score_toxicity(odd_docs, model).select("is_toxic").distinct()
    ) == [(label == 1,)]


def test_handles_empty_input_and_column_name_collisions(
    table, no_docs, odd_docs, fitted
):
    assert (
        to_sorted_rows(
            score_toxicity(
                no_docs, ToxicityModel.fit(no_docs, table([], LABELS_SCHEMA))
            )
        )
        == []
    )
    scored = score_toxicity(
        with_clashing_columns(odd_docs, "toxicity", "offending"), fitted
    )
    assert scored.filter("is_toxic").count() == 0
    assert_columns_preserved(scored)


def test_optimizer_respects_bounds_and_warns_when_not_converged():
    centre = np.array([3.0, -2.0, 0.5])
    scale = np.array([1.0, 10.0, 100.0])

    def quadratic_objective(point):
        return scale @ (point - centre) ** 2, 2 * scale * (point - centre)

    assert minimize(quadratic_objective, np.ones(3), lowest=0.0) == pytest.approx(
        [3, 0, 0.5], abs=1e-3
    )
    with pytest.warns(UserWarning, match="not converged"):
        minimize(quadratic_objective, np.ones(3), max_steps=1)
