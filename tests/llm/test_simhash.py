import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows, to_sorted_rows, settings, stored
from tonemill.llm import queries, simhash
from tonemill.llm.bit_slices import find_near_pairs
from tonemill.llm.components import connected_components
from tonemill.operators.lookups import BROADCAST_BYTES_KEY


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int = 4) -> list[frozenset]:
    """Return each fingerprint's connected component as a set of indices."""
    values = np.array(fingerprints, np.uint64)
    components = [frozenset([i]) for i in range(len(values))]
    for left, right in np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= radius
    ):
        if right not in components[left]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return components


def generate_clustered_fingerprints(rng: random.Random, count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    values = [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        value = (
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
        values += [value] * (value not in values)
    return values


def test_simhash_components_match_brute_force(spark, odd_folder, sample):
    for folder in (odd_folder, sample):
        docs = stored(folder, "documents")
        doc_ids = [doc["doc_id"] for doc in docs]
        fingerprints = [reference_fingerprint(doc["text"] or "") for doc in docs]
        expected = [
            (
                doc_id,
                f"{fingerprint:016x}",
                min({doc_ids[i] for i in component} - {None}, default=None),
            )
            for doc_id, fingerprint, component in zip(
                doc_ids, fingerprints, reference_components(fingerprints)
            )
        ]
        assert_rows(queries.simhash_components(spark, folder), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 15])
def test_find_near_pairs_returns_exactly_the_pairs_within_radius(radius):
    values = np.array(
        generate_clustered_fingerprints(random.Random(radius), 1_500) * 2, np.uint64
    )
    starts, ends = np.random.default_rng(radius).integers(
        0, len(values) + 1, (2, len(values))
    )
    indices = np.arange(len(values))
    expected_mask = np.bitwise_count(values[:, None] ^ values) <= radius
    expected_mask &= (starts[:, None] <= indices) & (indices < ends[:, None])
    actual = np.concatenate(list(find_near_pairs(values, starts, ends, radius)), axis=1)
    assert sorted(actual.T.tolist()) == np.argwhere(expected_mask).tolist()


@pytest.mark.parametrize("count", [10, 10**8, 10**10, 10**13])
def test_near_pairs_share_a_bucket_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = simhash.table_masks(count, 4)
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_tiling_skewed_buckets_preserves_components(spark, table):
    values = generate_clustered_fingerprints(random.Random(6), 500)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes = table([(value,) for value in signed], "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        rows = to_sorted_rows(
            connected_components(simhash.link_fingerprints(nodes, tile_size=8))
        )
    actual = {
        frozenset(node for node, label in rows if label == component_id)
        for _, component_id in rows
    }
    expected = {
        frozenset(signed[i] for i in component)
        for component in reference_components(values)
    }
    assert actual == {component for component in expected if len(component) > 1}


def test_path_and_star_graphs_each_form_one_component(table):
    edges = [(n, n + 1) for n in range(300)] + [(1_000, n) for n in range(1_001, 2_000)]
    actual = connected_components(
        table([*edges, (5, 5), (7, 6)], "left long, right long")
    )
    assert sorted(
        n for _, n in to_sorted_rows(actual.groupBy("component").count())
    ) == [301, 1_000]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_drop_near_duplicates_keeps_one_row_per_group(spark, table, broadcast_bytes):
    rng = random.Random(7)
    long_text = generate_prose(rng, 600)
    second_text = generate_prose(rng)
    third_text = generate_prose(rng)
    docs = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
        (3, second_text),
        (3, second_text),
    ]
    docs += [
        (8, second_text),
        (None, third_text),
        (None, third_text),
        (10, None),
        (9, " "),
    ]
    with settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
        deduplicated = simhash.drop_near_duplicates(
            with_clashing_columns(table(docs, DOCS_SCHEMA), "fingerprint")
        )
    expected = [
        (3, f"{long_text} more"),
        (3, second_text),
        (None, third_text),
        (9, " "),
    ]
    assert_rows(
        deduplicated.select("doc_id", "text", "fingerprint"),
        [(*row, "mine") for row in expected],
    )
    assert_columns_preserved(deduplicated)


def test_handles_empty_input(no_docs):
    assert to_sorted_rows(simhash.near_duplicate_groups(no_docs)) == []
    assert simhash.drop_near_duplicates(no_docs).columns == ["doc_id", "text"]
