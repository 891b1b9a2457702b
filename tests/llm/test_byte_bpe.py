import random
import sys
from hashlib import sha256

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import assert_columns_preserved, with_clashing_columns
from tests.support import assert_rows, to_sorted_rows, stored
from tonemill.llm import byte_bpe, queries
from tonemill.llm.byte_bpe import Vocabulary
from tonemill.llm.splitting import SPLIT_PATTERN
from tonemill.llm.token_ids import tokenizer_file

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_reference_encoder(vocabulary.ranks)


def test_round_trip_query_matches_tiktoken(spark, odd_folder, sample, library):
    for sf_dir in (odd_folder, sample):
        expected = []
        for doc in stored(sf_dir, "documents"):
            text = doc["text"] or ""
            digests = (
                sha256(data).hexdigest() for data in (library(text), text.encode())
            )
            expected.append((doc["doc_id"], len(library(text)) // 4, *digests))
        assert_rows(queries.byte_bpe_round_trip(spark, sf_dir), expected)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab theing'sl01.!\n\té日🙂\u00a0<|>", max_size=60), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    raw = [text.encode() for text in texts]
    ids = vocabulary.encode(raw).to_pylist()
    assert ids == [library(text) for text in texts]
    assert vocabulary.decode(ids) == raw


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points():
    # Any byte merges with a preceding letter, digit or punctuation mark, so the token ids
    # reveal every split boundary.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = BYTE_RANKS | {
        pair: rank for rank, pair in enumerate(pairs, len(BYTE_RANKS))
    }
    pair_vocabulary = Vocabulary(ranks)
    reference_encoder = make_reference_encoder(ranks)
    all_code_points = "".join(map(chr, range(sys.maxunicode + 1)))
    characters = regex.sub(r"[\p{Cn}\p{Cs}\p{Co}]+", "\uffff", all_code_points)
    for start in range(0, len(characters), 20_000):
        text = "".join(
            f"a{char}1{char}!{char}" for char in characters[start : start + 20_000]
        )
        is_equal = pair_vocabulary.encode([text.encode()]).to_pylist() == [
            reference_encoder(text)
        ]
        assert is_equal, f"from U+{ord(characters[start]):04X} on"


@pytest.mark.parametrize("length", [2, 3, 16, 17, 255, 256, 257, 20_000])
def test_merges_match_tiktoken_across_piece_lengths(vocabulary, library, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", " ", "=-", "thein")
    ]
    actual = vocabulary.encode([text.encode() for text in texts]).to_pylist()
    assert actual == [library(text) for text in texts]


def test_leftmost_lowest_rank_pair_merges_first():
    small_vocabulary = Vocabulary(
        BYTE_RANKS | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 259}
    )
    actual = small_vocabulary.encode(
        [b"aaa", b"abc", b"aab", b"xyz", b"xyzz"]
    ).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        [257, 97],
        [97, 256],
        [257, 98],
        [259],
        [120, 121, 122, 122],
    ]


def test_invalid_utf8_and_unknown_ids_decode_to_replacement_characters(spark, table):
    byte_vocabulary = Vocabulary(BYTE_RANKS)
    # Deliberately invalid UTF-8, and an out-of-vocabulary token id.
    corrupted = spark.sql("SELECT cast(x'61ff' AS string) AS text")
    decoded = byte_bpe.decode(
        byte_bpe.encode(corrupted, byte_vocabulary), byte_vocabulary
    )
    assert to_sorted_rows(decoded.select("decoded")) == [("a�".encode(),)]
    ids = table([(None,), (b"\xff" * 4,)], "ids binary")
    assert to_sorted_rows(byte_bpe.decode(ids, byte_vocabulary).select("decoded")) == [
        (b"",),
        ("�".encode(),),
    ]


def test_handles_empty_input_and_column_name_collisions(no_docs, odd_docs):
    byte_vocabulary = Vocabulary(BYTE_RANKS)
    assert (
        to_sorted_rows(
            byte_bpe.decode(byte_bpe.encode(no_docs, byte_vocabulary), byte_vocabulary)
        )
        == []
    )
    encoded = byte_bpe.encode(
        with_clashing_columns(odd_docs, "ids", "decoded"), byte_vocabulary
    )
    decoded = byte_bpe.decode(encoded, byte_vocabulary)
    assert_columns_preserved(decoded)
    assert decoded.filter("string(decoded) <> ifnull(text, '')").count() == 0


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})
