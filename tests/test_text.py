import random
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, repeat, transform

from tests import plain
from tonemill.functions import arrays, text
from tonemill.models.features import Featurizer

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
WORD_LISTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "é", "😀"]), max_size=9), min_size=20
)


def apply(table, column_fn, values, data_type="string"):
    df = table([(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def generate_random_texts(count: int) -> list[str]:
    """Generate random strings rich in characters that exercise the text regexes."""
    fragments = [
        *"ab1-_.@/+:'#!? \t\r\néİΣK\xa0😀",
        ".com",
        ".",
        ".",
        "http://",
        "x" * 31,
        "AB",
    ]
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 24))) for _ in range(count)]


def test_tokenizes_typical_posts(table):
    cases = {
        "see https://example.org/a/1 now": ["see", "now"],
        "mail jo@example.org today": ["mail", "today"],
        "so slow... never again": ["slow", "never"],
        "HTTPS://EXAMPLE.ORG/p?id=7 broke": ["broke"],
        "nice.work team": ["team"],
        "The screen is NOT good": ["screen", "not", "good"],
        "@sam_k can't log-in #fail": ["samk", "can't", "login", "fail"],
        "good,bad it's": ["goodbad"],
        "café crème": ["caf", "cr"],
        "(#)": [],
    }
    featurizer = Featurizer(("the", "is", "so", "again", "me", "it's", "\\"))
    assert apply(table, featurizer.tokens, cases) == list(cases.values())


@pytest.mark.parametrize("step", ["clean", "tokens"])
def test_cleaning_matches_reference_implementation(table, step):
    texts = generate_random_texts(20000)
    assert apply(table, getattr(text, step), texts) == list(
        map(getattr(plain, step), texts)
    )


def test_sentence_splitting_matches_reference_implementation(table):
    texts = generate_random_texts(5000)
    actual = apply(
        table,
        lambda value: transform(text.sentences(value), lambda s: text.trim(s)),
        texts,
    )
    assert actual == list(map(plain.sentences, texts))


def test_clean_returns_null_for_null_empty_or_dots_only_text(table):
    assert apply(table, text.clean, [None, "", " .. "]) == [None, None, None]


def test_last_start_limits_ngram_start_positions(table):
    [actual] = apply(
        table,
        lambda v: arrays.ngrams(v, 3, last_start=3),
        [[*"pqrstu"]],
        "array<string>",
    )
    assert actual == [
        *"pqrstu",
        "p q",
        "p q r",
        "q r",
        "q r s",
        "r s",
        "r s t",
        "s t",
        "s t u",
    ]


@HYPOTHESIS_SETTINGS
@given(word_lists=WORD_LISTS, min_n=st.integers(1, 3), extra_n=st.integers(0, 2))
def test_generates_all_ngrams_ordered_by_start_and_length(
    table, word_lists, min_n, extra_n
):
    max_n = min_n + extra_n
    actual = apply(
        table,
        lambda value: arrays.ngrams(value, max_n, min_n),
        word_lists,
        "array<string>",
    )
    for words, ngrams in zip(word_lists, actual, strict=True):
        multiword_ngrams = [
            " ".join(words[start : start + length])
            for start in range(len(words))
            for length in range(max(min_n, 2), max_n + 1)
            if start + length <= len(words)
        ]
        assert ngrams == (words if min_n == 1 else []) + multiword_ngrams


@HYPOTHESIS_SETTINGS
@given(word_lists=WORD_LISTS)
def test_tally_counts_in_code_point_order(table, word_lists):
    for words, actual in zip(
        word_lists, apply(table, arrays.tally, word_lists, "array<string>"), strict=True
    ):
        assert list(zip(actual["items"], actual["counts"])) == sorted(
            Counter(words).items()
        )


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_dictionary_lookup_returns_value_or_null(table, size):
    entries = {f"ké{n}": n for n in range(size)}
    keys = [*entries, "", "other", None]
    assert apply(table, arrays.dictionary(entries, "int"), keys) == list(
        map(entries.get, keys)
    )


def test_folder_names_are_safe_and_distinct(table):
    names = apply(
        table, text.folder_name, ["plain", "Plain", "a/b", "a b", "", "é" * 500]
    )
    assert names[0] == "plain"
    assert len({name.lower() for name in names}) == len(names)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 128 for name in names
    )


def test_large_text_is_processed_in_linear_time_without_truncation(spark):
    text_col = concat(
        repeat(lit("a-b.c1 word@ x.y "), col("id").cast("int")), lit("end")
    )
    large_text_df = spark.range(100_000, 100_001).select(text_col.alias("text"))
    start_time = time.monotonic()
    counts = dict(Featurizer().term_frequencies(large_text_df, []).collect())
    assert (counts["word xy"], counts["xy end"]) == (100_000, 1)
    assert time.monotonic() - start_time < 60
