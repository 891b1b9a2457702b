import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    with_clashing_columns,
)
from tests.support import assert_rows, to_sorted_rows, stored
from tonemill.llm import packing, queries
from tonemill.llm.token_ids import WordCache, tokenizer_file

ITEMS_SCHEMA = "item long, length long"


@pytest.fixture(scope="module")
def encoder() -> packing.TextEncoder:
    return packing.TextEncoder.read(tokenizer_file("word_bpe_49k.json"), by_word=True)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_valid_sequences(packed, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in to_sorted_rows(
        packed.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in bin_loads if load + size <= capacity]
        bin_loads.append(
            size
            + (bin_loads.pop(bin_loads.index(max(candidates))) if candidates else 0)
        )
    return sorted(bin_loads)


def test_query_chunks_match_tokenizer_and_packing_is_near_optimal(
    spark, odd_folder, sample, library
):
    for sf_dir in (odd_folder, sample):
        expected = []
        for doc in stored(sf_dir, "documents"):
            ids = np.array([*library(doc["text"]), 1], "<u4")
            for chunk_index, start in enumerate(range(0, len(ids), 4096)):
                chunk = ids[start : start + 4096]
                expected.append(
                    (doc["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
                )
        packed = queries.best_fit_sequences(spark, sf_dir)
        assert_rows(packed.drop("sequence_id", "offset"), expected)
        min_sequences = math.ceil(sum(row[3] for row in expected) / 4096)
        assert count_valid_sequences(packed, 4096) <= min_sequences + 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aZé s't.,1\n\t\v\x1c\u00a0\u0301Σ日", max_size=30), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    actual = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == list(
        map(library, texts)
    )


def test_word_cache_skips_long_words_and_respects_size_limit():
    cache, encode_calls = WordCache(max_bytes=10), []

    def encode(words: list[bytes]) -> list[bytes]:
        encode_calls.append(words)
        return [word.upper() for word in words]

    long_word = b"x" * 40
    for first_word in (b"b", b"c", b"c"):
        joined = cache.join(pa.array([[first_word, b"a", long_word, b"a"], []]), encode)
        assert joined.to_pylist() == [
            (first_word + b"a" + long_word + b"a").upper(),
            b"",
        ]
    assert encode_calls == [
        [b"b", b"a", long_word],
        [b"c", long_word],
        [b"c", long_word],
    ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        packing.TextEncoder.read(tokenizer_file("byte_bpe_50k.json"), by_word=True)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_best_fit_matches_reference_implementation(sizes):
    bins, _ = packing.best_fit(np.array(sizes), 20)
    assert sorted(
        load for load in np.bincount(bins, sizes) if load
    ) == reference_best_fit(sizes, 20)


def test_hierarchical_packing_is_close_to_global_best_fit_and_partition_independent(
    table,
):
    rng = random.Random(10)
    sizes = sorted(min(int(rng.lognormvariate(5, 1)) + 1, 1_000) for _ in range(3_000))
    items = table(list(enumerate(sizes)), ITEMS_SCHEMA)
    first, second = (
        packing.pack(items.repartition(n), 1_000, ["item"], group_rows=200, fan_in=4)
        for n in (1, 5)
    )
    assert to_sorted_rows(first) == to_sorted_rows(second)
    assert to_sorted_rows(first.select("item", "length")) == list(enumerate(sizes))
    assert count_valid_sequences(first, 1_000) <= 1.01 * len(
        reference_best_fit(sizes, 1_000)
    )


@pytest.mark.parametrize(("size", "sequences"), [(1, 3), (60, 300), (100, 300)])
def test_hierarchical_packing_merges_underfilled_sequences_when_they_fit(
    table, size, sequences
):
    packed = packing.pack(
        table([(7, size)] * 300, ITEMS_SCHEMA), 100, group_rows=25, fan_in=4
    )
    assert packed.count() == 300
    assert count_valid_sequences(packed, 100) == sequences


def test_assembled_sequences_contain_every_chunk_at_its_offset(table, encoder, library):
    docs = table([(1, "a b c"), (2, "a b c d"), (3, None), (4, "e")], DOCS_SCHEMA)
    clashing_docs = with_clashing_columns(
        docs, "piece", "ids", "length", "offset", "group"
    )
    packed = packing.pack(
        packing.tokenize_and_chunk(clashing_docs, encoder, 4, end_id=1), 4, ["doc_id"]
    )
    assert_columns_preserved(packed)
    actual = to_sorted_rows(packing.assemble_sequences(packed))
    assert [
        (np.frombuffer(ids, "<u4").tolist(), lengths) for _, ids, lengths in actual
    ] == [
        ([*library("a b c"), 1], [4]),
        (library("a b c d"), [4]),
        ([*library("e"), 1, 1, 1], [2, 1, 1]),
    ]


def test_handles_empty_input_and_edge_case_lengths(table, no_docs, encoder):
    assert (
        to_sorted_rows(
            packing.pack(packing.tokenize_and_chunk(no_docs, encoder, 4, 1), 4)
        )
        == []
    )
    assert (
        count_valid_sequences(
            packing.pack(table([(1, None), (2, 0), (3, 4)], ITEMS_SCHEMA), 4), 4
        )
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="between 0 and 4"):
        packing.pack(table([(1, 5)], ITEMS_SCHEMA), 4)
