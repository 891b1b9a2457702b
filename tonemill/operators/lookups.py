"""Skew-aware joins against lookup tables of any size.

Word frequencies are heavily skewed, so a plain shuffle join on a word would send much of the data
to a few tasks. A lookup table is broadcast if its estimated size allows it. Otherwise only its hot
keys are broadcast, and the remaining, evenly distributed keys use a shuffle join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
)

from tonemill.functions.arrays import dictionary
from tonemill.operators.sketches import approx_frequent_items
from tonemill.sources.scratch import materialize

# Session config keys: the maximum size of a broadcast table, and the maximum number of entries in
# a word list that is inlined into an expression.
BROADCAST_BYTES_KEY = "spark.tonemill.broadcastBytes"
INLINE_ENTRIES = "spark.tonemill.inlineEntries"
DEFAULT_INLINE_ENTRIES = 50_000

# Per-row overhead in a join's hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 64
# A key is hot if it appears in at least 1 in N rows. At most 2 * N keys are flagged as hot.
_HOT_KEY_ONE_IN = 5_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, defaulting to ``get_heap_budget``."""
    configured = spark.conf.get(BROADCAST_BYTES_KEY, None)
    return get_heap_budget(spark) if configured is None else int(configured)


def get_heap_budget(spark: SparkSession) -> int:
    """Return 1/16 of the smaller of the driver and executor heaps in bytes, capped at 1 GiB."""
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    sc = spark._jsc.sc()
    if not sc.isLocal():
        heap_bytes = min(heap_bytes, sc.executorMemory() << 20)
    return min(heap_bytes // 16, 1 << 30)


def collect_if_small(table: DataFrame) -> list[Row] | None:
    """Collect a word list, or return None if it is too large to inline into an expression."""
    limit = int(
        table.sparkSession.conf.get(INLINE_ENTRIES, str(DEFAULT_INLINE_ENTRIES))
    )
    rows = table.take(limit + 1)
    return rows if len(rows) <= limit else None


def measure(table: DataFrame) -> int:
    """Estimate the table's in-memory size in bytes as the build side of a join."""
    row_size = octet_length(struct(*table.columns).cast("string")) + ROW_OVERHEAD_BYTES
    return table.agg(F.sum(row_size)).first()[0] or 0


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per key; ``how`` is inner, left or left_anti.

    Both sides may be read more than once, so they should be cheap to compute. Pass the lookup
    table's ``size`` in bytes if it is known.
    """
    spark = facts.sparkSession
    join_keys = list(join_keys)
    size = measure(lookup) if size is None else size
    broadcast_limit = get_broadcast_limit(spark)
    if size <= broadcast_limit:
        return facts.join(broadcast(lookup), join_keys, how)
    # A shuffle hash join avoids sorting the facts, but only a sort-merge join can spill to disk.
    bytes_per_task = size / int(spark.conf.get("spark.sql.shuffle.partitions"))
    hinted_lookup = lookup.hint(
        "shuffle_hash" if bytes_per_task <= broadcast_limit / 4 else "merge"
    )

    # The hash only selects a row's join strategy, so a collision cannot change the result.
    hash_expr = f"xxhash64({', '.join(join_keys)})"
    hot_keys = approx_frequent_items(
        facts.selectExpr(f"{hash_expr} AS route"), "route", _HOT_KEY_ONE_IN
    ).collect()
    if not hot_keys:
        return facts.join(hinted_lookup, join_keys, how)
    is_hot = expr(f"{hash_expr} IN ({', '.join(f'{row.route}L' for row in hot_keys)})")
    hot_joined = facts.filter(is_hot).join(
        broadcast(lookup.filter(is_hot)), join_keys, how
    )
    if hot_keys[0].total <= _HOT_KEY_ONE_IN:
        return hot_joined  # With so few fact rows every key is hot, so no shuffle join is needed.
    return hot_joined.unionByName(
        facts.filter(~is_hot).join(hinted_lookup, join_keys, how)
    )


def require_batch(df: DataFrame) -> None:
    """Reject streaming input regardless of lookup size, so a growing lookup cannot break a job."""
    if df.isStreaming:
        raise ValueError(
            "Models and word lists are applied to a stream batch by batch, "
            "as in run.start(stream, through(model.score, output))"
        )


def with_row_numbers(df: DataFrame, *partition_by: str) -> DataFrame:
    """Add a unique ``_row`` ID and materialize the result so that IDs are stable across retries."""
    return materialize(
        df.withColumn("_row", monotonically_increasing_id()), *partition_by
    )


class WordMap:
    """A lookup from each unique ``word`` to its ``value``, applied element-wise to arrays.

    A small table is inlined into the expression to avoid a shuffle. A large one is joined.
    """

    def __init__(self, table: DataFrame):
        self._table = table.select("word", "value").dropna()
        entries = collect_if_small(self._table)
        value_type = dict(self._table.dtypes)["value"]
        self._look_up = (
            None if entries is None else dictionary(dict(entries), value_type)
        )

    def translate(
        self,
        df: DataFrame,
        words: Column,
        output_col: str,
        map_fn: Callable[[Column, Column], Column] = lambda word, value: value,
    ) -> DataFrame:
        """Add an array of ``map_fn(word, value)`` results; ``value`` is null for unknown words."""
        require_batch(df)
        if self._look_up:
            mapped = transform(words, lambda word: map_fn(word, self._look_up(word)))
            return df.withColumn(output_col, coalesce(mapped, array()))

        numbered = with_row_numbers(df.withColumn(output_col, words))
        elements = numbered.select("_row", posexplode(output_col).alias("at", "word"))
        entry = struct("at", map_fn(col("word"), col("value")).alias("result"))
        # Each group holds one row's array, so its size is bounded by the source text.
        arrays = (
            join_lookup(elements, self._table, ["word"], "left")
            .groupBy("_row")
            .agg(sort_array(collect_list(entry))["result"].alias(output_col))
        )
        joined = numbered.drop(output_col).join(arrays, "_row", "left").drop("_row")
        return joined.withColumn(output_col, coalesce(output_col, array()))
