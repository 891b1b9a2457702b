"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "three short words",
    "ÀÉÎ İstanbul K ß ΣΊΣΥΦΟΣ naïve e\u0301 \u0301x",
    "no\u00a0break\u2003wide\u0085next \x1c\x00 nul",
    "日本語のテキスト。🙂👩‍👩‍👧 “quoted” — dash",
    "it's they'll I'M 'd 1234567 3.14 a.'s x,,y .,. \n\n  \n end  ",
    "x" * 5_000,
    "same line\nsame line\n \n \nsame line\r\n#*$%&|<>",
]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]


def sentence(rng: random.Random, n_words: int = 8) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words)).capitalize() + "."


def generate_prose(rng: random.Random, n_sentences: int = 6) -> str:
    return " ".join(sentence(rng) for _ in range(n_sentences))


def make_edge_case_documents() -> list[tuple]:
    """Build normal and edge-case documents.

    Includes a text larger than 1 MB, duplicate rows, duplicate keys and null keys.
    """
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng) for _ in range(30)),
        generate_prose(rng, 27_000),
    ]
    docs = list(enumerate(texts))
    return [
        *docs,
        docs[20],
        docs[20],
        (21, generate_prose(rng)),
        (None, generate_prose(rng)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and internal columns."""
    internal_cols = "_row _result _place _run _shift _words _pieces _changed id key fit first a.b".split()
    return df.withColumns(
        {name: lit("mine") for name in [*internal_cols, *output_cols]}
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert the default ``with_clashing_columns`` columns are intact and all names are unique."""
    assert len(set(result.columns)) == len(result.columns)
    extra_cols = with_clashing_columns(result.select()).columns
    distinct_rows = (
        result.select(*(f"`{name}`" for name in extra_cols)).distinct().collect()
    )
    assert [tuple(row) for row in distinct_rows] == [("mine",) * len(extra_cols)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
