"""Test that phrases in long documents are counted exactly, without shuffling one row per phrase."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import to_sorted_rows, settings, get_shuffle_write_total
from tonemill.operators.phrases import count_document_phrases


def test_rare_phrases_are_not_shuffled_individually(spark):
    words_expr = "transform(sequence(1, 1000), at -> concat('w', id, '_', at)) AS words"
    counts = count_document_phrases(
        spark.range(0, 400, 1, 2).selectExpr(words_expr), 3, shortest=2
    )
    n_phrases = 400 * (999 + 998)
    records_before = get_shuffle_write_total(spark, "Records")
    assert to_sorted_rows(counts.agg(count("*"), F.sum("n"), F.sum("n_docs"))) == [
        (n_phrases,) * 3
    ]
    assert (
        0 < get_shuffle_write_total(spark, "Records") - records_before < n_phrases / 10
    )


@pytest.mark.parametrize(("order", "shortest"), [(1, 1), (3, 2), (5, 1)])
def test_counts_are_independent_of_batch_boundaries(
    spark, table, monkeypatch, order, shortest
):
    monkeypatch.setattr("tonemill.operators.phrase_tallies._BATCH_WORDS", 30)
    random_choices = random.Random(0).choices
    documents = [
        random_choices(["a", "b", "é", "ab", None], k=length) for length in range(60)
    ]
    documents += [None, [], [None], ["a"] * 100, None, *documents[20:25]]
    phrase_freq, doc_freq = Counter(), Counter()
    for words in filter(None, documents):
        lengths = range(shortest, order + 1)
        ngrams = [
            words[i : i + size]
            for size in lengths
            for i in range(len(words) - size + 1)
        ]
        phrases = [" ".join(ngram) for ngram in ngrams if None not in ngram]
        phrase_freq.update(phrases)
        doc_freq.update(set(phrases))

    input_df = table([(words,) for words in documents], "words array<string>")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = to_sorted_rows(count_document_phrases(input_df, order, shortest))
    assert actual == sorted(
        (phrase, len(phrase.split()), phrase_freq[phrase], doc_freq[phrase])
        for phrase in phrase_freq
    )


@pytest.mark.parametrize("documents", [[], [(None,), ([],), ([None],), (["alone"],)]])
def test_documents_without_phrases_return_no_rows(table, documents):
    assert (
        to_sorted_rows(
            count_document_phrases(table(documents, "words array<string>"), 3, 2)
        )
        == []
    )
