import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.support import to_sorted_rows
from tonemill.llm import pii, queries
from tonemill.llm.__main__ import main
from tonemill.llm.batches import chunks
from tonemill.llm.frames import bounded_sample
from tonemill.llm.quality import QualityModel, judge_quality
from tonemill.llm.saving import load_model, save_model
from tonemill.llm.tokens import NON_SPACE, WORDS, WORDS_AND_MARKS, Tokens
from tonemill.llm.toxicity import score_toxicity

SPLIT_PATTERNS = {
    NON_SPACE: r"[^ \n]+",
    WORDS: r"\w+",
    WORDS_AND_MARKS: r"\w+|[^\w \n]+",
}
TEXT_FRAGMENTS = [*"aB1 \n.\x00é«”日", "a" * 7, "a" * 30]


@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_tokens_match_regex_and_hashes_use_all_bytes(texts):
    for char_classes, pattern in SPLIT_PATTERNS.items():
        tokens = Tokens([text.encode() for text in texts], char_classes)
        words = [
            tokens.data[start:end].tobytes().decode()
            for start, end in zip(tokens.start, tokens.end)
        ]
        expected = [
            (i, w) for i, text in enumerate(texts) for w in re.findall(pattern, text)
        ]
        assert list(zip(tokens.owner, words)) == expected
        assert (
            len(set(words))
            == len(set(tokens.hashes))
            == len(set(zip(words, tokens.hashes)))
        )


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array([b"ab", b"c", b"", b"d" * 20, b"e"])
    assert list(chunks(texts, 3)) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert list(chunks(texts[:0])) == []


def test_bounded_sample_is_full_size_and_deterministic_with_hot_key(spark):
    values = spark.range(30_000).select(expr("if(id % 3 = 0, 0, id)").alias("value"))
    first, second = (
        to_sorted_rows(bounded_sample(values.repartition(n), ["value"], 200))
        for n in (1, 5)
    )
    assert first == second and len(set(first)) == 200


def test_restored_models_give_same_results(spark, data_dir, tmp_path):
    sf_dir = str(data_dir / "sf0.001")
    docs = queries.read_documents(spark, sf_dir)
    for transform, model in (
        (judge_quality, queries.fit_quality(docs, sf_dir)),
        (score_toxicity, queries.fit_toxicity(docs, sf_dir)),
        (pii.find_personal_data, pii.fit_unannotated(docs, n_examples=300)),
    ):
        path = str(tmp_path / transform.__name__)
        save_model(spark, model, path)
        restored = load_model(spark, type(model), path)
        assert sorted(transform(docs, restored).collect()) == sorted(
            transform(docs, model).collect()
        )
    with pytest.raises(ValueError, match="No QualityModel"):
        load_model(spark, QualityModel, path)


def test_cli_writes_query_result(spark, odd, odd_folder, tmp_path):
    main(
        ["rendezvous_shards", "--tables", odd_folder, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(odd)
