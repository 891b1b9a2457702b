"""Exact top-k maximum inner product search (MIPS) using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. The table is sorted by
this key and partitioned into pages, so each page holds a few annuli around pivots. The triangle
inequality gives an upper bound on the score of any vector in an annulus. A query first probes its
home page (the page for its own key) to get a score threshold, then probes only the pages whose
bounds reach that threshold. Within a page, it scans annuli in descending order of their bounds and
stops at the first bound below the threshold.

Pruning depends on the data: most pages are skipped for clustered vectors, and almost none for
uniformly distributed high-dimensional vectors. The result is exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    ifnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tonemill.llm.batches import (
    expand_ranges,
    map_batches,
    positions_in_runs,
    run_starts,
)
from tonemill.llm.frames import bounded_sample, with_positions, with_row_ids
from tonemill.operators.frames import top_rows_by
from tonemill.operators.lookups import join_lookup, measure
from tonemill.sources.scratch import materialize

_LOWEST, _HIGHEST = -(2**63) + 1, 2**63 - 1
_ANNULUS_ROWS = 256
# Above this page count, adjacent pages share an entry in the broadcast directory.
_DIRECTORY_ENTRIES = 1 << 16
# Maximum number of bounds or candidates that a task processes at once.
_CELLS_AT_ONCE = 1 << 19
_REFINEMENTS = 5


def quantize(vector: Column, scale: float) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


class _Annuli(NamedTuple):
    """Groups of vectors between an inner and outer radius of a pivot, with their maximum norms."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def gaps(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the minimum distance from each query to each annulus (triangle inequality)."""
        pivot_dist = _distances(queries, pivots)[:, self.pivot]
        return np.maximum(
            np.maximum(pivot_dist - self.outer, self.inner - pivot_dist), 0
        )

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and annulus, with a margin for rounding error."""
        query_norm = np.linalg.norm(queries, axis=1)[:, None]
        distance_bound = (
            query_norm**2 + self.norm**2 - self.gaps(queries, pivots) ** 2
        ) / 2
        pivot_bound = (queries @ pivots.T)[:, self.pivot] + query_norm * self.outer
        margin = 1e-6 * (query_norm + self.norm + self.outer) ** 2
        return np.maximum(np.minimum(distance_bound, pivot_bound) + margin, _LOWEST)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``dim`` components.

    Truncation does not affect scores, as the extra components would only be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    rows, columns = expand_ranges(np.zeros_like(lengths), lengths)
    in_bounds = columns < dim
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[rows[in_bounds], columns[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    sq_dist = (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(sq_dist, 0))


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Initialize pivots by farthest-point sampling, then refine them with k-means iterations."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    seeds, min_dist = [], np.full(len(sample), np.inf)
    while len(seeds) < n_pivots and min_dist.max() > 0:
        seeds.append(sample[min_dist.argmax()].astype(float))
        min_dist = np.minimum(min_dist, np.linalg.norm(sample - seeds[-1], axis=1))
    pivots = np.array(seeds)
    for _ in range(_REFINEMENTS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, falling back to Python ints if floats could lose precision."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, _LOWEST, _HIGHEST).astype(np.int64)


class _TopKCandidates:
    """Each query's running top ``k``, score threshold (``bar``) and tie-breaker (``bar_id``)."""

    def __init__(self, k: int, bar: np.ndarray, bar_id: np.ndarray):
        self.k = k
        self.bar = bar.copy()
        self.bar_id = bar_id.copy()
        self._found = [np.empty((3, 0), np.int64)]
        self._n_new = 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows, columns = np.nonzero(scores >= self.bar[query_idx, None])
        query = query_idx[rows]
        score = scores[rows, columns]
        candidate_id = ids[columns]
        meets_threshold = (score > self.bar[query]) | (
            candidate_id <= self.bar_id[query]
        )
        self._found.append(np.stack([query, score, candidate_id])[:, meets_threshold])
        self._n_new += len(rows)
        if self._n_new > _CELLS_AT_ONCE:
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune to the top ``k``, update the thresholds and return the query, score and id rows."""
        candidates = np.concatenate(self._found, axis=1)
        candidates = candidates[
            :, np.lexsort((candidates[2], -candidates[1], candidates[0]))
        ]
        rank = positions_in_runs(candidates[0])
        query, kth_score, kth_id = candidates[:, rank == self.k - 1]
        self.bar[query], self.bar_id[query] = kth_score, kth_id
        self._found, self._n_new = [candidates[:, rank < self.k]], 0
        return self._found[0]


def _search_page(
    probes: pa.Table, page: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Scan each query's annuli in rounds of doubling size until bounds fall below its threshold."""
    page = page.sort_by("position")
    ids, pivot, distance, norm = (
        page[c].to_numpy() for c in ("id", "pivot", "distance", "norm")
    )
    vectors, queries = (
        _to_matrix(table["vector"], pivots.shape[1]) for table in (page, probes)
    )
    query_ids = probes["id"].to_numpy()

    starts = run_starts(pivot, positions_in_runs(pivot) // _ANNULUS_ROWS)
    ends = np.append(starts[1:], len(page))
    max_norms = np.maximum.reduceat(norm, starts)
    annuli = _Annuli(pivot[starts], distance[starts], distance[ends - 1], max_norms)
    bounds = annuli.bounds(queries, pivots)
    bound_ranks = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
    rounds = np.log2(bound_ranks + 1).astype(int)

    candidates = _TopKCandidates(
        k, probes["bar"].to_numpy(), probes["bar_id"].to_numpy()
    )
    for round_idx in range(rounds.max() + 1):
        should_scan = (rounds == round_idx) & (bounds >= candidates.bar[:, None])
        if not should_scan.any():
            break
        for annulus in np.flatnonzero(should_scan.any(axis=0)):
            active = np.flatnonzero(should_scan[:, annulus])
            rows = slice(starts[annulus], ends[annulus])
            scores = _inner_products(queries[active], vectors[rows])
            scores[query_ids[active, None] == ids[rows]] = _LOWEST - 1
            candidates.offer(active, ids[rows], scores)
        candidates.settle()
    query, score, candidate_id = candidates.settle()
    query_columns = {"query": probes["query"].take(query), "query_id": query_ids[query]}
    return pa.table(query_columns | {"id": candidate_id, "score": score})


def _select_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    projected_df = df.select(col(key).cast("long"), col(vector_col).cast("array<long>"))
    return projected_df.toDF("id", "vector").filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


@dataclass(frozen=True)
class PivotIndex:
    """Integer vectors partitioned into ``pages``, with pivots and a directory for query routing."""

    pages: DataFrame
    pivots: np.ndarray
    directory: pa.Table

    @staticmethod
    def build(
        df: DataFrame,
        key: str = "vec_id",
        vector_col: str = "vector",
        n_pivots: int = 64,
        sample_size: int = 4096,
        page_rows: int = 8192,
    ) -> PivotIndex:
        """Index every row that has an integer key and an integer vector without nulls.

        Pivots are fitted on at most ``sample_size`` rows, which only affects performance. A page
        holds at most ``page_rows`` rows, even with many duplicate vectors, and fewer if tasks would
        otherwise be idle. Shorter vectors, including empty ones, are zero-padded. The input may be
        empty, and its other columns are ignored.
        """
        vectors_df = materialize(_select_valid_vectors(df, key, vector_col))
        n_rows, dim = vectors_df.agg(count("*"), F.max(F.size("vector"))).first()
        sample = bounded_sample(vectors_df, ["id", "vector"], sample_size).toArrow()
        pivots = _choose_pivots(_to_matrix(sample["vector"], dim or 1), n_pivots)

        def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = _to_matrix(batch["vector"], pivots.shape[1])
                dist = _distances(matrix, pivots)
                keys = [
                    dist.argmin(axis=1),
                    dist.min(axis=1),
                    np.linalg.norm(matrix, axis=1),
                ]
                names = [*batch.column_names, "pivot", "distance", "norm"]
                yield pa.record_batch([*batch.columns, *keys], names)

        schema = "id long, vector array<long>, pivot long, distance double, norm double"
        keyed_df = map_batches(vectors_df, add_keys, schema)
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        page_rows = min(page_rows, max(math.ceil(n_rows / n_partitions), _ANNULUS_ROWS))
        pages_df = with_positions(
            keyed_df, "position", ["pivot", "distance", "id"]
        ).withColumn("page", floor(col("position") / page_rows))
        pages_per_entry = max(1, math.ceil(n_rows / page_rows / _DIRECTORY_ENTRIES))
        directory_df = pages_df.groupBy(
            "pivot", floor(col("page") / pages_per_entry)
        ).agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("norm"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        return PivotIndex(pages_df, pivots, directory_df.toArrow())

    def _visits(self, queries_df: DataFrame, home_page_only: bool) -> DataFrame:
        """Return one row per query and ``page`` to probe.

        If ``home_page_only`` is set, route each query to the page for its own key. Otherwise, route
        it to every other page whose upper bound reaches its score threshold.
        """
        broadcast = queries_df.sparkSession.sparkContext.broadcast(
            (self.pivots, self.directory)
        )
        chunk_size = max(1, _CELLS_AT_ONCE // (len(self.directory) + self.n_pages))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivots, directory = broadcast.value
            annuli = _Annuli(*(directory[name].to_numpy() for name in _Annuli._fields))
            first = directory["first_page"].to_numpy()
            last = directory["last_page"].to_numpy()
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch[start : start + chunk_size]
                    matrix = _to_matrix(chunk["vector"], pivots.shape[1])
                    if home_page_only:
                        pivot_dist = _distances(matrix, pivots)[:, annuli.pivot]
                        pages = first[
                            np.lexsort((annuli.gaps(matrix, pivots), pivot_dist))[:, 0]
                        ]
                        rows = np.arange(len(chunk))
                    else:
                        thresholds = chunk["bar"].to_numpy()[:, None]
                        rows, entries = np.nonzero(
                            annuli.bounds(matrix, pivots) >= thresholds
                        )
                        range_idx, pages = expand_ranges(
                            first[entries], (last - first + 1)[entries]
                        )
                        rows = rows[range_idx]
                    offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
                    yield chunk.append_column(
                        "pages", pa.ListArray.from_arrays(offsets, pages)
                    )

        routed_df = map_batches(
            queries_df, route_queries, f"{queries_df.schema.toDDL()}, pages array<long>"
        )
        pages = col("pages") if home_page_only else array_except("pages", array("page"))
        return materialize(routed_df).withColumn("page", explode(pages)).drop("pages")

    @property
    def n_pages(self) -> int:
        return (pc.max(self.directory["last_page"]).as_py() or 0) + 1

    def _search(self, probes_df: DataFrame, k: int, block_rows: int) -> DataFrame:
        """Return the top ``k`` candidates for each probe.

        To limit skew, probes are salted and each page is replicated once per ``block_rows`` probes.
        """
        block_counts_df = probes_df.groupBy("page").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
        size = measure(block_counts_df)
        salted_probes_df = join_lookup(
            probes_df, block_counts_df, ["page"], size=size
        ).withColumn("block", pmod(xxhash64("query"), "blocks"))
        pages_df = join_lookup(
            self.pages, block_counts_df.toDF("page", "copies"), ["page"], size=size
        )
        pages_df = pages_df.withColumn(
            "block", explode(sequence(lit(0), col("copies") - 1))
        )
        pivots = self.pivots
        return (
            salted_probes_df.groupBy("page", "block")
            .cogroup(pages_df.groupBy("page", "block"))
            .applyInArrow(
                lambda probes, page: _search_page(probes, page, pivots, k),
                "query long, query_id long, id long, score long",
            )
        )

    def top_k(
        self,
        queries_df: DataFrame,
        k: int,
        key: str = "vec_id",
        vector_col: str = "vector",
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return the ``k`` highest inner products for each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Indexed rows with the same key as the query are excluded. Ties are broken by ascending key,
        and a query with fewer than ``k`` candidates returns all of them. Neither indexed rows nor
        queries are deduplicated. Queries with a null key, vector or component produce no rows, and
        an empty index gives an empty result. Scores that overflow a long are clamped to its range.
        """
        if k < 1:
            raise ValueError(f"Expected k of 1 or more, but got {k}")
        valid_df = _select_valid_vectors(queries_df, key, vector_col).filter(
            lit(len(self.directory) > 0)
        )
        numbered_df, row_id_col = with_row_ids(valid_df)
        defaults = {"bar": lit(_LOWEST), "bar_id": lit(_HIGHEST)}
        home_probes_df = self._visits(
            numbered_df.withColumnRenamed(row_id_col, "query").withColumns(defaults),
            True,
        )
        home_matches_df = materialize(self._search(home_probes_df, k, block_rows))

        order = [desc("score"), "id"]
        kth_df = top_rows_by(home_matches_df, ["query"], order, k).filter(
            col("rank") == k
        )
        thresholds_df = kth_df.select(
            "query", col("score").alias("bar"), col("id").alias("bar_id")
        )
        bounded_df = home_probes_df.drop(*defaults).join(thresholds_df, "query", "left")
        bounded_df = bounded_df.withColumns(
            {name: ifnull(name, value) for name, value in defaults.items()}
        )
        other_matches_df = self._search(self._visits(bounded_df, False), k, block_rows)
        ranked_df = top_rows_by(
            home_matches_df.unionByName(other_matches_df), ["query"], order, k
        )
        return ranked_df.select("query_id", "rank", col("id").alias("vec_id"), "score")
