"""DataFrame helpers that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    explode_outer,
    inline,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = Column | str


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once.

    Spark inlines a column's expression into every filter and function that uses it. The explode
    acts as an optimization barrier that prevents this.
    """
    return rows.withColumn(name, explode(array(value)))


def explode_items(
    rows: DataFrame, items: Column, name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array's non-null elements into column ``name``, retaining the ``keep`` columns.

    Projecting the array separately lets the explode take part in downstream whole-stage codegen.
    ``explode_outer`` stops Spark from evaluating the array a second time to filter out empty ones.
    """
    arrays = rows.select(*keep, items.alias(name))
    return arrays.select(*keep, explode_outer(name).alias(name)).where(
        col(name).isNotNull()
    )


def explode_word_positions(
    rows: DataFrame, words: Column, length: int, keep: Sequence[str] = ()
) -> tuple[DataFrame, list[Column]]:
    """Return one row per word and the columns of the null-padded n-gram that starts at it."""
    words_col = col("_words")
    shifted = [
        F.slice(words_col, start + 1, size(words_col)) for start in range(length)
    ]
    names = [f"_word_{offset}" for offset in range(length)]
    positions = rows.select(*keep, words.alias("_words")).select(
        *keep, inline(arrays_zip(*shifted)).alias(*names)
    )
    return positions, [col(name) for name in names]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_rows(rows: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, with a 1-based ``rank``.

    Each task emits at most ``limit`` rows.
    """
    top_n = rows.orderBy(*order_by).limit(limit)
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*rows.columns).alias("row")
    )
    ranked = top_n.agg(sort_array(collect_list(entry)).alias("entries"))
    return ranked.select(posexplode("entries")).select(
        (col("pos") + 1).alias("rank"), "col.row.*"
    )


def top_rows_by(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[Key], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark applies a small limit within each task before the shuffle, so a group never shuffles more
    than ``limit`` rows per task, regardless of its size.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(col("rank") <= limit)


def first_row_by(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[Key]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows_by(rows, partition_by, order_by, 1).drop("rank")


def with_range_partitions(rows: DataFrame, order_by: Sequence[Key]) -> DataFrame:
    """Split rows into similarly sized range partitions and add the partition ID as ``slice``.

    Ordered computations can then run per partition and be combined using one summary row from each,
    instead of sorting a whole table or hot key in one task. Spark reads the input twice because it
    samples the partition boundaries, which may differ between actions.
    """
    return rows.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
