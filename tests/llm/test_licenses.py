import math
import random
import re

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import assert_rows, to_sorted_rows, stored
from tonemill.llm import queries
from tonemill.llm.license_notices import DECLARATIONS, NOTICES, Template
from tonemill.llm.licenses import LicenseIndex, scan_licenses

PHRASE_TO_LICENSE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_scan(text: str) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in PHRASE_TO_LICENSE.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_declarations_match_brute_force_scan(spark, table, odd, sample, tmp_path):
    rng = random.Random(8)
    fragments = [
        "under the",
        "MIT",
        "license",
        "Apache_License",
        "version",
        "2",
        "CC",
        "by",
        "nc",
        "é",
    ]
    texts = [rng.choice(" -\n").join(rng.choices(fragments, k=400)) for _ in range(40)]
    texts += ["cc by nc", "by nc", "the mit license", "CC BY NCé", "cc by nc " * 20_000]
    texts += [
        "UNDER THE MİT LİCENSE",
        "under the mit licenſe",
        "cc🙂by nc",
        "cc\u00a0by\x7fnc",
    ]
    table([*odd, *enumerate(texts)], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for sf_dir in (str(tmp_path), sample):
        actual = queries.license_labels(spark, sf_dir)
        expected = [
            (d["doc_id"], *reference_license_scan(d["text"] or ""))
            for d in stored(sf_dir, "documents")
        ]
        assert_rows(actual.drop("labels", "score"), expected)
        for base_labels, labels, score in to_sorted_rows(
            actual.select("base_labels", "labels", "score").distinct()
        ):
            assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
            assert 0.6 <= score <= 1 if labels else score == 0


def test_detects_every_notice_without_python_udf_or_shuffle(table):
    templates = DECLARATIONS + NOTICES
    docs = table(
        [
            (doc_id, f"See below. {t.text} The end.")
            for doc_id, t in enumerate(templates)
        ],
        DOCS_SCHEMA,
    )
    scanned = scan_licenses(docs, LicenseIndex.fit(docs))
    expected = [
        (doc_id, [template.label], 1.0) for doc_id, template in enumerate(templates)
    ]
    assert_rows(scanned.select("doc_id", "licenses", "score"), expected)
    assert not re.search("Python|Exchange", get_physical_plan(scanned))


def test_key_phrases_are_required_and_other_words_only_affect_score(table):
    template = Template("own", "kindly {share alike} with every {polite reader}")
    idf = {
        "kindly": 1,
        "share": 2,
        "alike": 3,
        "with": 1,
        "every": 5,
        "polite": 4,
        "reader": 4,
    }
    index = LicenseIndex([template], idf, slack=1, min_score=0.7)
    cases = {
        "x kindly share alike with every polite reader": [(2, 0, "own", 1.0)],
        "share alike with every very polite reader": [(0, 0, "own", 0.95)],
        "kindly share alike with polite reader": [(1, 0, "own", 0.75)],
        "share alike a b polite reader": [],
        "kindly share alike with every very very polite reader": [],
        "kindly share alike with every reader polite": [],
        "kindly alike share with every polite reader": [],
    }
    scanned = scan_licenses(table(list(enumerate(cases)), DOCS_SCHEMA), index).collect()
    assert {
        row.text: [tuple(notice) for notice in row.notices] for row in scanned
    } == cases


def test_idf_is_computed_over_all_documents(table):
    docs = table([(1, "mit mit"), (2, "MIT license"), (3, None)], DOCS_SCHEMA)
    idf = LicenseIndex.fit(docs, DECLARATIONS).idf
    expected = [1 + math.log(4 / n) for n in (3, 2, 1)]
    assert [idf["mit"], idf["license"], idf["apache"]] == pytest.approx(expected)


def test_handles_empty_input_and_column_name_collisions(no_docs, odd_docs):
    index = LicenseIndex.fit(no_docs)
    assert to_sorted_rows(scan_licenses(no_docs, index)) == []
    docs = with_clashing_columns(odd_docs, "notices", "score", "word", "start")
    scanned = scan_licenses(docs, LicenseIndex.fit(docs))
    assert to_sorted_rows(scanned.select("licenses", "score").distinct()) == [([], 0.0)]
    assert_columns_preserved(scanned)


def test_rejects_template_without_key_phrase(no_docs):
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex.fit(no_docs, [Template("own", "nothing is mandatory")])
