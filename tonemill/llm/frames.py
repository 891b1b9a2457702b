"""Row numbering and sampling helpers that tolerate key skew and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tonemill.sources.scratch import materialize

# monotonically_increasing_id stores the partition ID above this many low-order bits.
_PARTITION_SHIFT = 33


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """Add unique row IDs and return the materialized DataFrame and the ID column name."""
    id_col = unique_column_name(df, "row")
    return materialize(df.withColumn(id_col, monotonically_increasing_id())), id_col


def with_positions(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, sorted by ``order_by``.

    A single range sort balances the partitions instead of collecting each group in one task. The
    source partition ID breaks ties, so even equal rows can be spread out. The sorted rows are
    materialized so that a retry cannot renumber them. Each partition is then offset by the row
    counts of the preceding ones. The offset table is broadcast and has at most one row per shuffle
    partition plus one per group, so the ``by`` columns must be low-cardinality and non-null.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(df, name) for name in ("place", "run", "shift")
    )
    sorted_df = materialize(
        df.withColumn(id_col, spark_partition_id())
        .repartitionByRange(*by, *order_by, id_col)
        .sortWithinPartitions(*by, *order_by)
        .withColumn(id_col, monotonically_increasing_id())
    ).withColumn(partition_col, shiftright(id_col, _PARTITION_SHIFT))
    n_rows = count("*")
    n_preceding = (
        F.sum(n_rows).over(Window.partitionBy(*by).orderBy(partition_col)) - n_rows
    )
    offsets = sorted_df.groupBy(*by, partition_col).agg(
        (n_preceding - F.min(id_col)).alias(offset_col)
    )
    joined = sorted_df.join(broadcast(offsets), [*by, partition_col])
    return joined.withColumn(output_col, col(id_col) + col(offset_col)).drop(
        id_col, partition_col, offset_col
    )


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return a deterministic hash-based sample of at most ``max_rows`` rows with distinct ``keys``.

    The input is downsampled first, so tasks emit only a small multiple of ``max_rows`` in total.
    """
    key_hash = xxhash64(*keys)
    modulus = max(1, df.count() // (2 * max_rows + 100))
    sampled = df.filter(pmod(key_hash, lit(modulus)) == 0).dropDuplicates(list(keys))
    return sampled.orderBy(key_hash).limit(max_rows)
