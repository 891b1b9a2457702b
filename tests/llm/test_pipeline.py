"""Corpus pipeline tests. All data, including the insults, junk text and addresses, is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows, to_sorted_rows
from tonemill.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, None, "web", None if text is None else len(text)


@pytest.fixture(scope="module")
def groups() -> dict[str, list[tuple]]:
    rng = random.Random(13)
    clean = [row(doc_id, generate_prose(rng, 12)) for doc_id in [*range(200), None]]
    clean.append(row(200, generate_prose(rng, 20_000)))
    return {
        "clean": clean,
        "toxic": [
            row(doc_id, f"{generate_prose(rng)} You grob. {generate_prose(rng)}")
            for doc_id in range(300, 340)
        ],
        "junk": [
            row(doc_id, generate_prose(rng, 12).replace(" ", " | "))
            for doc_id in range(400, 430)
        ],
        "short": [
            row(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 500)
        ],
        "copies": [
            clean[7],
            row(600, clean[8][1]),
            row(601, f"{clean[-1][1]} The end."),
        ],
        "personal": [
            row(700, f"{generate_prose(rng)} Write to someone@example.org today.")
        ],
    }


@pytest.fixture(scope="module")
def folder(table, groups, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    table(sum(groups.values(), []), DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [
        (doc_id, int(name != "junk"), int(name == "toxic"))
        for name in ("clean", "toxic", "junk")
        for doc_id, *_ in groups[name][::2]
    ]
    table(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, groups, folder):
    stages, expected_groups = dict(corpus_pipeline.STAGES), dict(groups)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    docs = with_clashing_columns(
        docs, "kept", "toxicity", "fingerprint", "doc", "spans"
    )
    expected_dtypes = docs.dtypes

    def run_and_check_stage(name: str) -> None:
        nonlocal docs
        docs = materialize(stages[name](spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        assert_rows(docs.select(*columns), sum(expected_groups.values(), []))

    del expected_groups["toxic"]
    run_and_check_stage("toxicity")
    del expected_groups["junk"], expected_groups["short"]
    run_and_check_stage("quality")
    del expected_groups["copies"]
    run_and_check_stage("near_duplicates")
    expected_groups["personal"] = [
        row(
            700,
            expected_groups["personal"][0][1].replace("someone@example.org", "[EMAIL]"),
        )
    ]
    run_and_check_stage("personal_data")
    assert_columns_preserved(docs)

    packed = stages["packing"](spark, docs, folder)
    assert to_sorted_rows(
        packed.filter("piece = 0").select("doc_id")
    ) == to_sorted_rows(docs.select("doc_id"))
    assert to_sorted_rows(corpus_pipeline.run(spark, folder)) == to_sorted_rows(packed)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input_and_null_rows(spark, table, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert to_sorted_rows(stage(spark, table([], DOCUMENTS_SCHEMA), folder)) == []
    blank_docs = table([(None,) * 5, (None,) * 5, row(1, "")], DOCUMENTS_SCHEMA)
    expected_count = {"quality": 0, "near_duplicates": 1}.get(name, 3)
    assert len(to_sorted_rows(stage(spark, blank_docs, folder))) == expected_count
