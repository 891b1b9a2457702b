import random
import re

import pytest

from tests.llm.corpus import assert_columns_preserved, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows, to_sorted_rows, settings
from tonemill.llm import queries, queries_sql
from tonemill.llm.url_rules import RULES_SCHEMA, apply_url_rules
from tonemill.operators.lookups import BROADCAST_BYTES_KEY

PAGES_SCHEMA = "page_id long, url string"

# All URLs are made up for the tests.
CASES = {
    "https://Shop.EXAMPLE.org/es/x?y#z": (
        "shop.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://example.org./es/": ("example.org.", "/es/", None, "allow"),
    "://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/", "block"),
    "x://É.com/fr/é\n#": ("É.com", "/fr/é\n", "com/fr/", "allow"),
    "x:///de/": ("", "/de/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"a://{'b.' * 20_000}com/de/": (f"{'b.' * 20_000}com", "/de/", "com/de/", "block"),
}


def test_handles_edge_case_urls(spark, table, tmp_path):
    pages = [*enumerate(CASES), *enumerate(CASES), *((None, url) for url in CASES)]
    table(pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    actual = queries.url_verdicts(spark, str(tmp_path))
    assert_rows(actual, [(page_id, *CASES[url]) for page_id, url in pages])
    assert_matches_sql(actual, queries_sql.URL_VERDICTS, tmp_path)


def test_url_verdicts_match_sql_on_sample_pages(spark, sample):
    assert_matches_sql(
        queries.url_verdicts(spark, sample), queries_sql.URL_VERDICTS, sample
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 24, 0])
def test_nested_rules_match_brute_force_across_range_partitions(
    spark, table, broadcast_bytes
):
    rng = random.Random(4)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        path = "/" + "".join(rng.choices("x/é.", k=max_path_length))
        return host, path[: rng.randint(0, max_path_length)]

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = ["s://" + "".join(generate_host_and_path(4, 7)) for _ in range(2_000)] + [
        "s://a.b/x"
    ] * 1_000

    def match_longest_rule(url: str) -> tuple:
        host, path = re.fullmatch("s://([^/]*)(.*)", url).groups()
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "block")

    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 23, BROADCAST_BYTES_KEY: broadcast_bytes},
    ):
        actual = apply_url_rules(
            table(list(enumerate(urls)), PAGES_SCHEMA),
            table(rules, RULES_SCHEMA),
            "block",
        )
        expected = [
            (page_id, *match_longest_rule(url)) for page_id, url in enumerate(urls)
        ]
        assert_rows(actual.select("page_id", "rule", "verdict"), expected)


def test_handles_edge_case_rules_empty_input_and_column_name_collisions(table):
    pages = table([(1, "s://a.net"), (2, "s:///"), (3, "s://b.io/")], PAGES_SCHEMA)
    rules = [
        ("NET", None, "block"),
        ("net", "", "allow"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    rules = table([*rules, ("io", "/", None), ("io", "/?b", "block")], RULES_SCHEMA)
    actual = apply_url_rules(
        with_clashing_columns(pages, "host", "Verdict", "rule"), rules
    )
    assert to_sorted_rows(actual.select("page_id", "rule", "verdict")) == [
        (1, "net", "block"),
        (2, None, "allow"),
        (3, None, "allow"),
    ]
    assert_columns_preserved(actual)
    assert (
        apply_url_rules(pages, table([], RULES_SCHEMA))
        .filter("verdict = 'allow'")
        .count()
        == 3
    )
    assert to_sorted_rows(apply_url_rules(table([], PAGES_SCHEMA), rules)) == []
