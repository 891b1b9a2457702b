"""Match URLs against any number of allow and block rules using a sort-merge range join.

The rule ``example.org/es/`` has the key ``org.example?/es/`` and covers the interval of all keys
with that prefix. A URL has one lookup key for each of its parent domains that could have a rule.
Keys are range-partitioned and sorted, and a sweep over each partition keeps a stack of the rules
whose intervals are open. Intervals are nested or disjoint, so the top of the stack is the longest
prefix match.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    ifnull,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
    when,
)

from tonemill.llm.batches import map_batches, with_kernel_columns
from tonemill.llm.frames import bounded_sample
from tonemill.operators.frames import union_all
from tonemill.operators.lookups import join_lookup
from tonemill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20
_BOUNDARY_BYTES = 512


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``.

    The host includes any port or user name. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(ifnull(url, lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _build_key(labels: Column, *suffix_cols: str) -> Column:
    """Build a binary key delimited by ``?``, which no host or path contains."""
    return (
        concat_ws("?", array_join(labels, "."), *suffix_cols)
        .cast("binary")
        .alias("key")
    )


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Return each distinct valid rule's ``key``, ``depth`` in host labels and ranking struct ``fit``."""
    valid_rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        ifnull("path", lit("")).alias("path"),
        "verdict",
    ).filter(
        col("host").rlike(r"\A[^/?#]+\z")
        & ~col("path").contains("?")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    rule = concat("host", "path")
    priority = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated.select(
        _build_key(_reversed_host_labels(), "path"),
        size(_reversed_host_labels()).alias("depth"),
        priority.alias("fit"),
    )


def _build_lookup_keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build the lookup keys for each (host, path) pair. Keys end with the full host to stay unique."""
    return (
        urls.withColumn("depth", explode(lit(depths).cast("array<int>")))
        .filter(col("depth") <= size(_reversed_host_labels()))
        .select(
            _build_key(
                F.slice(_reversed_host_labels(), 1, col("depth")), "path", "host"
            ),
            "host",
            "path",
        )
    )


def _range_partition_and_sort(entries: DataFrame) -> DataFrame:
    """Range-partition and sort probes and rules, replicating each rule to every range it overlaps."""
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = bounded_sample(entries, ["key"], n_partitions * _SAMPLES_PER_RANGE)
    keys = sample.select(substring("key", 1, _BOUNDARY_BYTES)).collect()
    boundaries = sorted(bytes(key) for (key,) in keys)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    def find_partition_ids(keys: list[bytes]) -> list[list[int]]:
        return [
            [bisect_right(boundaries, key + suffix) for key in keys]
            for suffix in (b"", b"\xff")
        ]

    is_probe = col("fit").isNull()
    last_partition = when(is_probe, col("first")).otherwise(col("last"))
    return (
        with_kernel_columns(entries, "key", find_partition_ids, "first int, last int")
        .withColumn("range", explode(sequence("first", last_partition)))
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", is_probe)
        .select("key", "host", "path", "fit")
    )


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the longest prefix match for each probe in a sorted partition, dropping unmatched probes."""
    stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        row_indices, matched_rules = [], []
        entries = zip(batch["key"].to_pylist(), batch["fit"].to_pylist(), strict=True)
        for row_idx, (key, rule) in enumerate(entries):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule:
                stack.append((key, rule))
            elif stack:
                row_indices.append(row_idx)
                matched_rules.append(stack[-1][1])
        matched_probes = batch.select(["host", "path"]).take(
            pa.array(row_indices, pa.int64())
        )
        yield matched_probes.append_column(
            "fit", pa.array(matched_rules, batch["fit"].type)
        )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each page's ``host`` and ``path``, its best matching ``rule``, and its ``verdict``.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the page's; a null rule path is treated as empty. The longest rule takes precedence,
    then the longer host, and block overrides allow for the same rule. Rules without a host or a
    valid verdict are ignored. If no rule matches, as with a null or empty URL, ``rule`` is null and
    the verdict is ``default``.

    All rows are preserved, regardless of URL length. Each distinct (host, path) pair is evaluated
    once, and a hot host is spread across partitions to avoid skew. Either table may be empty.
    Existing columns with the output names are overwritten.
    """
    parsed = pages.withColumns(host_and_path(col(url))).drop("rule", "verdict")
    distinct_urls = materialize(parsed.select("host", "path").distinct())
    intervals = materialize(_build_rule_entries(rules))
    depths = [depth for (depth,) in intervals.select("depth").distinct().collect()]

    entries = _range_partition_and_sort(
        union_all(_build_lookup_keys(distinct_urls, depths), intervals.drop("depth"))
    )
    matches = map_batches(
        entries, _match_innermost_rules, entries.drop("key").schema.toDDL()
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    verdicts = materialize(
        best_matches.select("host", "path", "fit.rule", "fit.verdict")
    )
    joined = join_lookup(parsed, verdicts, ["host", "path"], "left")
    return joined.withColumn("verdict", ifnull("verdict", lit(default)))
