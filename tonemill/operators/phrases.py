"""Count and rank phrases. Input rows must have an ordered ``words`` array.

Counts are partially aggregated before the shuffle, so even a very frequent phrase contributes only
one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    monotonically_increasing_id,
)

from tonemill.functions.arrays import join_words, ngrams
from tonemill.functions.text import count_words
from tonemill.operators.frames import (
    explode_items,
    small_table,
    top_rows,
    top_rows_by,
    with_range_partitions,
    explode_word_positions,
)
from tonemill.operators.phrase_tallies import (
    merge_partial_counts,
    count_phrases_per_batch,
)
from tonemill.sources.scratch import materialize

DEFAULT_LIMIT = 20

# The lower 33 bits of monotonically_increasing_id hold the row offset within a partition.
_ROW_OFFSET_MASK = (1 << 33) - 1


def explode_phrases(
    df: DataFrame,
    keep: Sequence[str] = (),
    order: int = 2,
    shortest: int = 1,
    last_start: int | None = None,
) -> DataFrame:
    """Explode ``words`` into one row per ``phrase`` occurrence. See ``ngrams`` for the options."""
    if last_start is not None:
        leading_ngrams = ngrams(col("words"), order, shortest, last_start)
        return explode_items(df, leading_ngrams, "phrase", keep)
    positions, words = explode_word_positions(df, col("words"), order, keep)
    return explode_phrases_at(positions, words, range(shortest, order + 1), keep)


def explode_phrases_at(
    positions: DataFrame,
    words: Sequence[Column],
    lengths: range,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand ``explode_word_positions`` output into one ``phrase`` row per position and length."""
    phrases = array(*[join_words(words[:length]) for length in lengths])
    return positions.select(*keep, explode(phrases).alias("phrase")).dropna(
        subset="phrase"
    )


def _n_words() -> Column:
    return count_words(col("phrase")).alias("n_words")


def count_phrases(
    df: DataFrame,
    by: Sequence[str] = (),
    order: int = 2,
    shortest: int = 1,
    last_start: int | None = None,
) -> DataFrame:
    """Return each ``phrase`` with its length ``n_words`` and count ``n``, overall or per group."""
    occurrences = explode_phrases(df, by, order, shortest, last_start)
    return occurrences.groupBy(*by, "phrase").agg(_n_words(), count("*").alias("n"))


def count_dated_phrases(df: DataFrame, order: int = 2) -> DataFrame:
    """Count phrases, adding the earliest and latest ``dtm`` as ``first_at`` and ``last_at``."""
    occurrences = explode_phrases(df, ["dtm"], order)
    return occurrences.groupBy("phrase").agg(
        _n_words(),
        count("*").alias("n"),
        F.min("dtm").alias("first_at"),
        F.max("dtm").alias("last_at"),
    )


def combine_dated_phrases(counts: DataFrame) -> DataFrame:
    """Merge multiple ``count_dated_phrases`` results into one row per phrase."""
    return counts.groupBy("phrase", "n_words").agg(
        F.sum("n").alias("n"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def count_document_phrases(
    documents: DataFrame, order: int, shortest: int = 1
) -> DataFrame:
    """Count phrases as in ``count_phrases``, adding the document frequency ``n_docs``.

    Each document is counted within a single task, which avoids shuffling (phrase, document) pairs.
    """
    counts = merge_partial_counts(count_phrases_per_batch(documents, order, shortest))
    return counts.select("phrase", _n_words(), "n", "n_docs")


def filter_phrases(
    counts: DataFrame, min_count: int = 1, min_words: int = 1
) -> DataFrame:
    """Keep phrases with at least ``min_count`` occurrences and ``min_words`` words."""
    return counts.filter((col("n") >= min_count) & (col("n_words") >= min_words))


def order_by_count() -> list[Column]:
    """Return ascending sort keys that put the most frequent phrase first."""
    return [-col("n"), col("phrase")]


def order_by_length() -> list[Column]:
    """Return ascending sort keys: longer (more informative) phrases first, then by frequency."""
    return [-col("n_words"), *order_by_count()]


def get_top_phrases(
    counts: DataFrame,
    limit: int = DEFAULT_LIMIT,
    by: Sequence[str] = (),
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Return top phrases with ``rank``, overall or per group. Defaults to ``order_by_length``."""
    order = order or order_by_length()
    return (
        top_rows_by(counts, by, order, limit) if by else top_rows(counts, order, limit)
    )


def rank_phrases(counts: DataFrame) -> DataFrame:
    """Add ``rank_by_count`` and ``rank_by_length`` using a single distributed sort.

    Phrases of equal length have the same relative order in both rankings. Each rank is therefore a
    position within a range partition plus an offset for the phrases ranked ahead of that range.
    """
    position = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    indexed = materialize(
        with_range_partitions(counts, order_by_count())
        .sortWithinPartitions(*order_by_count())
        .withColumn("at_by_count", position)
        .sortWithinPartitions("n_words", "at_by_count")
        .withColumn("at_by_length", position)
    )
    return indexed.join(
        broadcast(_compute_rank_offsets(indexed)), ["slice", "n_words"]
    ).select(
        *counts.columns,
        (col("before_slice") + col("at_by_count") + 1).alias("rank_by_count"),
        (col("length_shift") + col("at_by_length") + 1).alias("rank_by_length"),
    )


def _compute_rank_offsets(indexed: DataFrame) -> DataFrame:
    """Build a small lookup table of global rank offsets per partition and phrase length."""
    aggregations = count("*").alias("n"), F.min("at_by_length").alias("first")
    group_stats = indexed.groupBy("slice", "n_words").agg(*aggregations).collect()
    partition_offsets, total = {}, 0
    for row in sorted(group_stats):
        partition_offsets.setdefault(row.slice, total)
        total += row.n
    offsets, total = [], 0
    for row in sorted(group_stats, key=lambda row: (-row.n_words, row.slice)):
        offsets.append(
            (row.slice, row.n_words, partition_offsets[row.slice], total - row.first)
        )
        total += row.n
    schema = "slice int, n_words int, before_slice bigint, length_shift bigint"
    return small_table(indexed.sparkSession, offsets, schema)
