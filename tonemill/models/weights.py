"""Per-row summation of feature weights, the most expensive step in scoring.

In SQL this needs a join on every term and a shuffle to regroup by row. To avoid that, a weight
table small enough to broadcast is applied map-side by an Arrow UDF. For larger tables, only the
most frequent features are broadcast, and only rows with unmatched features are joined. Hashed
features index an array, so a hashed model of the default width always fits and needs no key search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    floor,
    get,
    log2,
    octet_length,
    struct,
    transform,
    zeroifnull,
)

from tonemill.operators.frames import compute_once, explode_items
from tonemill.operators.lookups import (
    ROW_OVERHEAD_BYTES,
    get_broadcast_limit,
    join_lookup,
    require_batch,
    with_row_numbers,
)

# Each Python worker holds its own copy, so a full table gets only a fraction of the broadcast
# limit. A partial table gets less, because further features are too rare to justify the memory.
_WHOLE_SHARE, _PART_SHARE = 1 / 4, 1 / 16
# Worker memory per feature beyond its key and weights: an offset and a lookup result.
_FEATURE_OVERHEAD_BYTES = 8
_BUCKET_BYTES = 4


@dataclass(frozen=True)
class TableSize:
    """A table's feature count and total key size in bytes."""

    features: int = 0
    key_bytes: int = 0

    @staticmethod
    def aggregate() -> Column:
        """Return an aggregate expression that computes both fields from the ``feature`` column."""
        key_bytes = F.sum(octet_length(col("feature").cast("string")))
        return struct(count("feature"), zeroifnull(key_bytes))

    def __add__(self, other: TableSize) -> TableSize:
        return TableSize(
            self.features + other.features, self.key_bytes + other.key_bytes
        )

    def bytes_with(self, bytes_per_feature: int) -> int:
        return self.key_bytes + self.features * bytes_per_feature


class WeightTable:
    """A lookup table mapping each ``feature`` to a ``weights`` array of length ``width``.

    The ``seen`` column holds the feature frequency, which affects the query plan but never the
    result. If ``buckets`` is set, features are integers in ``range(buckets)``.
    """

    def __init__(
        self, table: DataFrame, width: int, size: TableSize, buckets: int | None = None
    ):
        self.table = table.filter(col("feature").isNotNull()).select(
            "feature", "weights", "seen"
        )
        self.width = width
        self.size = size
        self._buckets = buckets

    def sum_over(
        self,
        df: DataFrame,
        features: Column,
        output_col: str,
        keep: Sequence[str] | None = None,
        key_col: str | None = None,
    ) -> DataFrame:
        """Sum each row's feature weights into ``output_col``, to be read with ``unpack``.

        The ``keep`` columns (all by default) are passed through. Unknown features contribute zero.
        For a large weight table, these columns are first materialized with a row ID. Pass a unique
        ``key_col`` to skip that step when the input is cheap to reread.
        """
        require_batch(df)
        sum_udf, rare_weights_df = self._parts
        keep_cols = [
            name
            for name in (df.columns if keep is None else keep)
            if name != output_col
        ]
        # Spark cannot plan a Python UDF whose argument still contains nested lambdas.
        features_df = compute_once(df, output_col, features)
        sums = col(output_col)["sums"]
        unmatched_features = col(output_col)["left_over"]
        summed_df = features_df.withColumn(output_col, sum_udf(output_col))
        if rare_weights_df is None:
            return summed_df.select(*keep_cols, sums.alias(output_col))

        required_cols = [
            *keep_cols,
            output_col,
            (F.size(unmatched_features) > 0).alias("has_rare"),
        ]
        if key_col:
            keyed_df = summed_df.select(*required_cols, col(key_col).alias("_row"))
        else:
            keyed_df = with_row_numbers(summed_df.select(*required_cols), "has_rare")
        pending_df = keyed_df.filter("has_rare")
        exploded_df = explode_items(pending_df, unmatched_features, "feature", ["_row"])
        size = self.size.bytes_with(8 * self.width + ROW_OVERHEAD_BYTES)
        matched_df = join_lookup(exploded_df, rare_weights_df, ["feature"], size=size)
        rare_sums = array(*[F.sum(col("weights")[i]) for i in range(self.width)])
        joined_df = pending_df.join(
            matched_df.groupBy("_row").agg(rare_sums.alias("_more")), "_row", "left"
        )
        totals = transform(sums, lambda value, i: value + zeroifnull(get("_more", i)))
        complete_df = keyed_df.filter(~col("has_rare")).select(
            *keep_cols, sums.alias(output_col)
        )
        return complete_df.unionByName(
            joined_df.select(*keep_cols, totals.alias(output_col))
        )

    def unpack(self, output_col: str) -> tuple[list[Column], Column]:
        """Split the ``sum_over`` output column into ``width`` sums and the row's feature count."""
        return [col(output_col)[i] for i in range(self.width)], col(output_col)[
            self.width
        ]

    @cached_property
    def _parts(self):
        """The UDF that sums broadcast weights, and the table of non-broadcast features or None."""
        limit = get_broadcast_limit(self.table.sparkSession)
        if self._buckets:
            hashed_bytes = (
                self._buckets * _BUCKET_BYTES + self.size.features * 8 * self.width
            )
            if hashed_bytes <= limit * _WHOLE_SHARE:
                return (
                    _build_weight_sum_function(
                        self.table, self.width, True, self._buckets
                    ),
                    None,
                )
        bytes_per_feature = 8 * self.width + _FEATURE_OVERHEAD_BYTES
        if self.size.bytes_with(bytes_per_feature) <= limit * _WHOLE_SHARE:
            return (
                _build_weight_sum_function(self.table, self.width, is_whole=True),
                None,
            )
        frequency_bin = floor(log2(col("seen") + 1))
        bin_sizes = (
            self.table.groupBy(frequency_bin).agg(TableSize.aggregate()).collect()
        )
        cumulative_size, broadcast_bins = TableSize(), []
        for bin_id, size in sorted(bin_sizes, reverse=True):
            cumulative_size += TableSize(*size)
            if cumulative_size.bytes_with(bytes_per_feature) <= limit * _PART_SHARE:
                broadcast_bins.append(bin_id)
        is_frequent = frequency_bin.isin(broadcast_bins)
        sum_udf = _build_weight_sum_function(
            self.table.filter(is_frequent), self.width, is_whole=False
        )
        return sum_udf, self.table.filter(~is_frequent).drop("seen")


def _collect_weights(
    table: DataFrame, width: int, buckets: int | None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Collect the keys, each key's index into the weight matrix, and the deduplicated matrix.

    Most keys are rare and share a few distinct weight vectors. If ``buckets`` is set, the keys are
    omitted and there is one index per bucket, with -1 for empty buckets.
    """
    arrow_table = table.select("feature", "weights").toArrow()
    values = arrow_table["weights"].combine_chunks().flatten().to_numpy()
    packed = pa.Array.from_buffers(
        pa.binary(8 * width), len(arrow_table), [None, pa.py_buffer(values)]
    )
    encoded = packed.dictionary_encode()
    key_to_row = encoded.indices.to_numpy()
    weights = np.zeros((len(encoded.dictionary), width))
    weights[key_to_row] = values.reshape(-1, width)
    keys = arrow_table["feature"].combine_chunks()
    if not buckets:
        return keys, key_to_row, weights
    bucket_to_row = np.full(buckets, -1, np.int32)
    bucket_to_row[keys.to_numpy()] = key_to_row
    return pa.array([], keys.type), bucket_to_row, weights


def _build_weight_sum_function(
    table: DataFrame, width: int, is_whole: bool, buckets: int | None = None
):
    """Broadcast a weight table and return an Arrow UDF that sums weights over feature arrays.

    The caller must check that the table is small enough to broadcast.
    """
    broadcast = table.sparkSession.sparkContext.broadcast(
        _collect_weights(table, width, buckets)
    )

    # These closures reference nothing in this package, so executors do not need it installed.
    def sum_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Sum weights per row, buffering batches to amortize the cost of scanning the keys."""
        keys, _, _ = broadcast.value
        buffer, n_features = [], 0
        for batch in batches:
            buffer.append(batch)
            n_features += len(batch) + len(batch.values)
            if 4 * n_features >= len(keys):
                yield sum_batch(pa.concat_arrays(buffer))
                buffer, n_features = [], 0
        if buffer:
            yield sum_batch(pa.concat_arrays(buffer))

    def lookup_weight_indices(features: pa.Array) -> np.ndarray:
        keys, key_to_row, _ = broadcast.value
        if buckets:
            return key_to_row[features.to_numpy()]
        encoded = features.dictionary_encode()
        # Look up the keys in the batch, not the reverse, so workers need no index over the keys.
        matches = pc.index_in(keys, value_set=encoded.dictionary)
        weight_indices = np.full(len(encoded.dictionary), -1)
        weight_indices[matches.drop_null().to_numpy()] = key_to_row[
            pc.indices_nonzero(matches.is_valid())
        ]
        return weight_indices[encoded.indices.to_numpy()]

    def sum_batch(batch: pa.Array) -> pa.Array:
        _, _, weights = broadcast.value
        features = batch.flatten()
        weight_indices = lookup_weight_indices(features)
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        row_ids = np.repeat(np.arange(len(batch)), lengths)
        is_matched = weight_indices >= 0
        matched_row_ids = row_ids[is_matched]
        matched_weights = weights[weight_indices[is_matched]]
        sums = [
            np.bincount(matched_row_ids, column, len(batch))
            for column in matched_weights.T
        ]
        values = np.column_stack([*sums, lengths]).astype("float64")

        unmatched = np.flatnonzero(~is_matched & (not is_whole))
        offsets = np.arange(len(batch) + 1)
        results = [
            pa.ListArray.from_arrays(offsets * values.shape[1], values.ravel()),
            pa.ListArray.from_arrays(
                row_ids[unmatched].searchsorted(offsets), features.take(unmatched)
            ),
        ]
        return pa.StructArray.from_arrays(results, ["sums", "left_over"])

    feature_type = table.schema["feature"].dataType.simpleString()
    return arrow_udf(
        sum_weights, f"sums array<double>, left_over array<{feature_type}>"
    )
