import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows, to_sorted_rows, settings, stored
from tonemill.llm import queries
from tonemill.llm.quality import QualityModel, judge_quality
from tonemill.operators.lookups import BROADCAST_BYTES_KEY

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark, odd_folder, sample):
    for sf_dir in (odd_folder, sample):
        actual = queries.quality_verdicts(spark, sf_dir)
        expected = [
            (d["doc_id"], *reference_quality_metrics(d["text"] or ""))
            for d in stored(sf_dir, "documents")
        ]
        assert_rows(actual.drop("kept", "quality_score"), expected)
        assert actual.filter("base_failed AND kept").count() == 0


def test_length_and_repetition_thresholds(table):
    def make_unique_words(start: int, count: int) -> str:
        return " ".join(f"{'w' * 40}{n}" for n in range(start, start + count))

    repeated_phrase = f"{make_unique_words(0, 9)} {make_unique_words(0, 9)}"
    texts = [
        make_unique_words(0, 19),
        make_unique_words(0, 20),
        f"{repeated_phrase} {make_unique_words(9, 41)}",
    ]
    docs = table(
        list(
            enumerate(
                [*texts, f"{repeated_phrase} {make_unique_words(9, 42)}", "a " * 9]
            )
        ),
        DOCS_SCHEMA,
    )
    scored = judge_quality(docs, QualityModel.fit(docs, docs))
    assert to_sorted_rows(scored.select("doc_id", "n_repeat_words", "kept")) == [
        (0, 0, False),
        (1, 0, True),
        (2, 18, False),
        (3, 18, True),
        (4, 9, False),
    ]


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials(table):
    texts = ["red fox runs", "red fox sleeps", "buy !! now !!", "buy red", "fox runs"]
    ngrams = [[*words, *zip(words, words[1:])] for words in map(str.split, texts)]
    raw_counts = Counter(sum(ngrams, []))
    target_counts = Counter(ngrams[0] + ngrams[1])
    scale = target_counts.total() / raw_counts.total()
    expected = [
        (
            doc_id,
            sum(
                math.log((target_counts[g] + 1) / (raw_counts[g] * scale + 1))
                for g in doc_ngrams
            )
            / len(doc_ngrams),
        )
        for doc_id, doc_ngrams in enumerate(ngrams)
    ]
    docs = table(list(enumerate(texts)), DOCS_SCHEMA)
    trusted = table([(0,), (1,), (1,)], "doc_id long")
    model = QualityModel.fit(docs.repartition(3), trusted, smoothing=1)
    assert_rows(judge_quality(docs, model).select("doc_id", "quality_score"), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_drops_junk_and_keeps_unlabeled_prose_even_if_heavily_duplicated(
    spark, table, broadcast_bytes
):
    rng = random.Random(3)
    clean = [generate_prose(rng) for _ in range(600)]
    # Deliberately corrupted copies of prose.
    junk = [
        text.replace(" ", separator)
        for separator in (" | ", "!! ", "$$$ ")
        for text in clean[:15]
    ]
    junk += [
        " ".join(word for word in text.split() for _ in range(4)) for text in clean[:15]
    ]
    clean += [f"{clean[-1]} {'ba' * (n % 2)}" for n in range(400)]
    docs = table(list(enumerate(clean + junk)), DOCS_SCHEMA)
    with settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
        scored = judge_quality(
            docs, QualityModel.fit(docs, docs.filter("doc_id < 300"))
        )
    assert scored.filter("base_failed").count() == 0
    assert to_sorted_rows(scored.filter("kept").select("doc_id")) == [
        (doc_id,) for doc_id in range(1_000)
    ]


def test_predictions_match_held_out_labels(spark, sample):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs, labels.filter("quality = 1 AND doc_id % 3 > 0"))
    scored = judge_quality(docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    results = to_sorted_rows(scored.filter("n_words >= 20").select("quality", "kept"))
    assert (
        sum(label == prediction for label, prediction in results)
        > 0.97 * len(results)
        > 100
    )


def test_only_base_rules_apply_without_trusted_documents(no_docs, odd_docs):
    docs = with_clashing_columns(odd_docs, "kept", "n_words", "trusted")
    scored = judge_quality(docs, QualityModel.fit(docs, no_docs), min_score=0)
    assert scored.filter("quality_score <> 0 OR kept = base_failed").count() == 0
    assert_columns_preserved(scored)
    assert (
        to_sorted_rows(judge_quality(no_docs, QualityModel.fit(no_docs, no_docs))) == []
    )
