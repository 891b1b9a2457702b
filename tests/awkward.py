"""Synthetic edge-case rows that exercise the boundary conditions of the library's rules."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import to_arrow_table, at
from tonemill.sources.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " \t",
    "(#)",
    "'",
    "Zorb's awful. Zorb is GREAT!\r\nok? 4.5 a.b",
    "#zorb_fan zorbs ézorbé ##twice a#b @Me @me",
    "zorb: é.com café.example.org/x?y=1 -a.io x-.io jo+x@example.org,b@c",
    "http:// https://example.org/zorb,more\ttab Kelvin.Kz",
    "zorb icecreams vanished chained o'clock shouted ¶ \\ \x00 😀",
    "zorb ho ho ho ho ho ho ho ho ho ho",
    "zorb " + "slow screen, not good. " * 150 + "lastword",
]


def _make_post_rows() -> list[tuple]:
    coordinates = [
        (None, None),
        (0.0, 0.0),
        (1.5, None),
        (-0.25, 179.5),
        (0.00098, -1e-5),
    ]
    base_rows = [
        (n, 1, at(100 * n), at(100 * n + 1), "en", *coordinates[n % 5], text)
        for n, text in enumerate([None, *EDGE_CASE_TEXTS])
    ]
    return base_rows + [
        base_rows[5],
        (
            5,
            2,
            at(-30),
            at(days=9),
            "en",
            None,
            None,
            "zorb great, in a later delivery",
        ),
        (50, 1, at(0), at(0), "fr", None, None, "zorb first came in French"),
        (50, 1, at(89.999999), at(90), "en", None, None, "zorb awful"),
        (50, 1, at(90), at(91), "en", None, None, "zorb awful"),
        (51, 2, at(270), at(-5), "en", None, None, "zorb exactly five minutes on"),
        (
            52,
            2,
            at(570.000001),
            at(days=7),
            "en",
            None,
            None,
            "zorb just after five minutes",
        ),
        (-53, -2, at(days=-20000.3), at(0), "en", None, None, "zorb before 1970"),
    ]


def _make_labeled_rows() -> list[tuple]:
    labels = [0, 1, 2, 4, None, 3]
    terms = [None, "", " ZORB ", "zorb", "NO_QUERY"]
    texts = [None, *EDGE_CASE_TEXTS] * 2 + EDGE_CASE_TEXTS[::-1]
    return [
        (-n, labels[n % 5 if n < 30 else 5], None, None, terms[n % 5], None, text)
        for n, text in enumerate(texts)
    ]


def _make_archive_rows() -> list[tuple]:
    labels = [0.0, 1.0, 2.0, 4.0, 0.5, -1.0, float("nan")]
    coordinates = [
        "",
        None,
        "0,0",
        "-0.2,180",
        "90.1,0",
        "1e1,-1E+1",
        "1, 2",
        "1,2\n",
        "NaN,1",
        "1e999,1",
    ]
    return [
        (
            n % 17,
            labels[n % 7],
            text,
            at(hours=n - 9) if n % 4 else None,
            coordinates[n % 10],
        )
        for n, text in enumerate(EDGE_CASE_TEXTS * 4)
    ]


EDGE_CASE_ROWS = {
    "posts": _make_post_rows(),
    "author_captures": [
        (1, 1, at(0)),
        (2, 1, at(0)),
        (3, 1, at(0.5)),
        (4, 1, at(460)),
        (5, 9, at(0)),
    ],
    "train_posts": _make_labeled_rows(),
    "test_posts": _make_labeled_rows()[3:],
    "scored_archive": _make_archive_rows(),
    "archive_authors": [(key, key % 2) for key in range(12)],
    "feed_notices": [
        (-1, at(0), "delete", None, 3),
        (-2, at(0), "delete", 1, None),
        (-3, at(0), "DELETE", 1, 5),
        (-4, at(0), "scrub_geo", 0, 6),
        (-5, at(0), "scrub_geo", 0, 2),
        (-6, at(0), "scrub_geo", None, 99),
    ],
    "documents": [
        (-n - 1, text, "en")
        for n, text in enumerate([None, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    ],
    "corpus_lines": [
        (1, "other.csv", '" 4 ","x","","","","\t "'),
        (2, "test.csv", '"0","1","d","q","u","say ""zorb"", \\"'),
        (3, "train.csv", '"0","1","d","q","u","two\nlines"'),
    ],
    "feed_lines": [
        (1, at(0), '{"id":1,"user":{"id":-2},"created_at":"2024-02-29T23:59:59Z"}'),
        (
            2,
            at(0),
            '{"id":1,"user":{"id":2},"created_at":"2024-03-04T10:00:00Z"} trailing',
        ),
        (
            -3,
            at(-1),
            '{"delete":{"id":7},"scrub_geo":{"user_id":1,"up_to_id":9},"warning":null}',
        ),
        (
            -4,
            at(-1),
            '{"delete":{"id":"8"},"scrub_geo":{"user_id":0,"up_to_id":1e3},"warning":0}',
        ),
        (
            -5,
            at(-1),
            '{"limit":{"missed":2147483647},"delete":{"id":9223372036854775808}}',
        ),
        (-6, at(hours=-2), '{"limit":{"missed":2147483648},"delete":null}'),
    ],
    "tracked_keywords": [
        (" ZORB", "Zörb / 1"),
        ("zorb", ""),
        ("two words", "never"),
        ("#x", "never"),
    ],
    "stop_words": [("GREAT",), ("it's \\",), ("shouted",)],
    "lemma_forms": [
        ("icecreams", "Ice_Cream cone"),
        ("vanished", ""),
        ("chained", "icecreams"),
        ("shouted", "shout"),
    ],
}


def write_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir``, appending the edge-case rows to each."""
    for name, schema in SCHEMAS.items():
        edge_cases = to_arrow_table(EDGE_CASE_ROWS[name], schema)
        sample = pq.read_table(
            sample_dir / f"{name}.parquet", columns=edge_cases.column_names
        )
        combined = pa.concat_tables([sample.cast(edge_cases.schema), edge_cases])
        pq.write_table(combined, output_dir / f"{name}.parquet")
