import math

import numpy as np
import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows, to_sorted_rows
from tonemill.llm import queries, queries_sql, top_k
from tonemill.llm.top_k import PivotIndex

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_vectors: list[tuple], indexed: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector) for vec_id, vector in indexed if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return results


def test_top_inner_products_match_sql_including_edge_cases(
    spark, table, sample, tmp_path
):
    vectors = list(enumerate(np.random.default_rng(1).normal(size=(30, 3)).tolist()))
    vectors += [
        (40, None),
        (60, [1.0, None, 1.0]),
        (80, [math.nan, 0, 0]),
        (61, [math.inf, 0, 0]),
    ]
    vectors += [
        (100, [0.0, -0.0, 0.0]),
        (-20, [-1e-9, 1 / 64, 9.0]),
        (None, [5.0] * 3),
        vectors[3],
    ]
    embeddings = table(vectors, "vec_id long, embedding array<float>")
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    for folder in (sample, str(tmp_path)):
        actual = queries.top_inner_products(spark, folder)
        assert_matches_sql(actual, queries_sql.TOP_INNER_PRODUCTS, folder)


@pytest.mark.parametrize("directory_entries", [1 << 16, 3])
def test_matches_brute_force_with_many_pages_ties_and_skewed_norms(
    table, monkeypatch, directory_entries
):
    monkeypatch.setattr(top_k, "_DIRECTORY_ENTRIES", directory_entries)
    rng = np.random.default_rng(2)
    matrix = rng.integers(-3, 4, (900, 4)) * rng.choice([1, 1, 1, 9], (900, 1))
    matrix[::3] = [2, 2, -1, 0]
    indexed = list(enumerate(matrix.tolist()))
    query_vectors = [*indexed[::10], (-1, [0, 0, 0, 0])]
    index = PivotIndex.build(
        table(indexed, VECTORS_SCHEMA), n_pivots=9, sample_size=200, page_rows=50
    )
    assert {n for _, n in to_sorted_rows(index.pages.groupBy("page").count())} == {50}
    actual = index.top_k(table(query_vectors, VECTORS_SCHEMA), 7, block_rows=16)
    assert_rows(actual, brute_force_top_k(query_vectors, indexed, 7))


def test_prunes_most_pages_for_clustered_vectors(table, monkeypatch):
    rng = np.random.default_rng(3)
    matrix = 1_000 * np.eye(12, dtype=int)[np.arange(1_200) % 12]
    matrix += rng.integers(-9, 9, matrix.shape)
    indexed = list(enumerate(matrix.tolist()))
    original_search = PivotIndex._search
    visit_counts = []

    def spy_search(index, visits, *args):
        visit_counts.append(visits.count())
        return original_search(index, visits, *args)

    monkeypatch.setattr(PivotIndex, "_search", spy_search)
    index = PivotIndex.build(table(indexed, VECTORS_SCHEMA), n_pivots=12, page_rows=50)
    assert_rows(
        index.top_k(table(indexed[:60], VECTORS_SCHEMA), 5),
        brute_force_top_k(indexed[:60], indexed, 5),
    )
    assert sum(visit_counts) <= 0.1 * 60 * index.n_pages


def test_handles_ragged_vectors_large_values_duplicates_and_few_candidates(table):
    large_value = 2**30 + 1
    indexed = [
        (1, [large_value, large_value]),
        (2, [large_value, large_value - 1]),
        (3, []),
        (4, [-1]),
        (4, [-1]),
        (5, [0, 1]),
    ]
    query_vectors = [*indexed, (9, [1, 2, 3])]
    invalid_rows = [(None, [1]), (6, None), (7, [None])]
    index = PivotIndex.build(
        with_clashing_columns(table(indexed + invalid_rows, VECTORS_SCHEMA), "page")
    )
    actual = index.top_k(
        with_clashing_columns(
            table(query_vectors + invalid_rows, VECTORS_SCHEMA), "bar"
        ),
        20,
    )
    assert_rows(actual, brute_force_top_k(query_vectors, indexed, 20))


def test_clamps_overflowing_scores_to_long_range(table):
    vectors = table([(1, [2**62]), (2, [2**62]), (3, [-(2**62)])], VECTORS_SCHEMA)
    actual = PivotIndex.build(vectors).top_k(vectors.filter("vec_id = 1"), 2)
    assert to_sorted_rows(actual) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63) + 1)]


def test_empty_input_or_single_vector_returns_no_rows(table):
    empty_df = table([], VECTORS_SCHEMA)
    single_row_df = table([(1, [1, 2])], VECTORS_SCHEMA)
    index = PivotIndex.build(single_row_df)
    assert to_sorted_rows(PivotIndex.build(empty_df).top_k(single_row_df, 3)) == []
    assert (
        to_sorted_rows(index.top_k(empty_df, 3))
        == to_sorted_rows(index.top_k(single_row_df, 3))
        == []
    )
