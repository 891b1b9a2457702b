"""Approximate aggregates from mergeable sketches: one pass, bounded memory, no long-tail shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tonemill.operators.frames import explode_word_positions

# 2**14 HyperLogLog registers give a 0.8% standard error, so a 5% tolerance is six standard errors.
_DISTINCT_PRECISION = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_NUM_MERGE_GROUPS = 64


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", spark_partition_id() % _NUM_MERGE_GROUPS)


def approx_frequent_items(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find values that occur in at least one in ``one_in`` rows, with ``estimate`` and ``total``.

    With e = total / (2 * one_in), each estimate is within e of the true count, and no value with a
    count below e appears. The result therefore has at most ``2 * one_in`` rows.
    """
    # The sketch error is below 3 * total / n_counters, which here is under e / 2. Filtering at the
    # midpoint of the two thresholds therefore satisfies both guarantees.
    n_counters = lit(12 * one_in)
    values = _with_merge_group(df.select(column).dropna())
    partial = values.groupBy("_group").agg(
        call_function("approx_top_k_accumulate", col(column), n_counters).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable empty sketch.
    merged = partial.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    items = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return merged.select(inline(items).alias(column, "estimate"), "total").filter(
        col("estimate") >= 0.75 * col("total") / one_in
    )


def approx_distinct_by_day(
    df: DataFrame, by: Sequence[str], day: Column, column: str
) -> DataFrame:
    """Count ``n_rows`` and estimate ``n_distinct`` values of ``column`` per group and ``period``.

    A period is either a date such as 2024-03-04 or 'all'. The 'all' period merges the daily
    sketches, so a value that appears on several days is counted once.
    """
    daily = df.groupBy(*by, day.cast("string").alias("period")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(column, _DISTINCT_PRECISION).alias("sketch"),
    )
    periods = daily.withColumn("period", explode(array("period", lit("all"))))
    return periods.groupBy(*by, "period").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[Column | str], value: Column, percents: Sequence[int]
) -> DataFrame:
    """Return each group's size ``n`` and quantiles like ``q50``, with rank error <= n / 1000."""
    estimates = percentile_approx(value, [percent / 100 for percent in percents], 2000)
    groups = df.groupBy(*by).agg(count("*").alias("n"), estimates.alias("_estimates"))
    columns = {
        f"q{percent}": col("_estimates")[i] for i, percent in enumerate(percents)
    }
    return groups.withColumns(columns).drop("_estimates")


def estimate_vocabulary_size(df: DataFrame, words: Column, order: int) -> DataFrame:
    """Count ``n_occurrences`` and estimate ``n_distinct`` per n-gram length up to ``order``."""
    positions, word_cols = explode_word_positions(df, words, order)
    partial_aggs, final_aggs = [], []
    for length in range(1, order + 1):
        ngram_hash = when(
            word_cols[length - 1].isNotNull(), xxhash64(*word_cols[:length])
        )
        count_col = f"count_{length}"
        sketch_col = f"sketch_{length}"
        partial_aggs.append(count(word_cols[length - 1]).alias(count_col))
        partial_aggs.append(
            hll_sketch_agg(ngram_hash, _DISTINCT_PRECISION).alias(sketch_col)
        )
        final_aggs.append(
            struct(
                lit(length).alias("n_words"),
                zeroifnull(F.sum(count_col)).alias("n_occurrences"),
                hll_sketch_estimate(hll_union_agg(sketch_col)).alias("n_distinct"),
            )
        )
    groups = _with_merge_group(positions).groupBy("_group").agg(*partial_aggs)
    return groups.agg(array(*final_aggs).alias("lengths")).select(inline("lengths"))
