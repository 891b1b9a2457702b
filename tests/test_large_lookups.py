"""Check that lookups over the broadcast limit fall back to joins and return the same results."""

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tests.support import assert_matches_sql, assert_rows, to_sorted_rows, settings
from tonemill.operators.lookups import BROADCAST_BYTES_KEY, INLINE_ENTRIES, join_lookup
from tonemill.operators.sketches import approx_frequent_items
from tonemill.plans import (
    evaluation,
    evaluation_sql,
    opinions,
    opinions_sql,
    scoring,
    scoring_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
)

NO_BROADCAST_CONF = {BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize(
    ("query", "statement", "inline_entries"),
    [
        (scoring.score_posts, scoring_sql.SCORE_POSTS, 1000),
        (evaluation.explain_predictions, evaluation_sql.EXPLAIN_PREDICTIONS, 1000),
        (streams.stream_sliding_polarity, streams_sql.STREAM_SLIDING_POLARITY, 1000),
        (opinions.sentence_phrase_counts, opinions_sql.SENTENCE_PHRASE_COUNTS, 200),
        (selection.filter_keywords, selection_sql.FILTER_KEYWORDS, 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_lookups_without_broadcast_match_sql(
    spark, tables, query, statement, inline_entries
):
    with settings(spark, NO_BROADCAST_CONF | {INLINE_ENTRIES: inline_entries}):
        assert_matches_sql(query(spark, tables), statement, tables)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (scoring.score_posts, scoring_sql.SCORE_POSTS),
        (evaluation.cross_validate, evaluation_sql.CROSS_VALIDATE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_partially_broadcast_model_matches_sql(spark, tables, query, statement):
    with settings(spark, {BROADCAST_BYTES_KEY: 400_000}):
        assert_matches_sql(query(spark, tables), statement, tables)


def test_hashed_scores_match_with_and_without_broadcast(spark, tables):
    expected = to_sorted_rows(scoring.score_posts_hashed(spark, tables))
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows(scoring.score_posts_hashed(spark, tables), expected)


def test_join_lookup_avoids_partition_skew_on_hot_key(spark, many_partitions):
    facts_df = spark.range(0, 240_000, 1, 8).select(
        expr("if(id % 3 = 0, 0, id)").alias("key")
    )
    lookup_df = spark.range(120_000).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = join_lookup(facts_df, lookup_df, ["key"], "left")
        partition_counts = to_sorted_rows(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), count("value"))
        )
    assert sum(n for _, n, _ in partition_counts) == 240_000
    assert sum(n_matched for *_, n_matched in partition_counts) == 160_000
    assert max(n for _, n, _ in partition_counts) < 25_000


@pytest.mark.parametrize("n_facts", [0, 5000, 5001, 7000])
def test_join_lookup_preserves_rows_around_hot_key_threshold(spark, n_facts):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = join_lookup(spark.range(n_facts), spark.range(10_000), ["id"])
        assert to_sorted_rows(joined_df) == [(key,) for key in range(n_facts)]


def test_frequent_items_meet_error_bounds_on_sketch_overflow(spark):
    """In a million rows, 100 values have frequency 1/200, 100 about 1/401, and the rest are rare."""
    value_expr = (
        "CASE WHEN id % 2 = 0 THEN id % 200 WHEN id < 498000 THEN id % 200 ELSE id END"
    )
    actual = to_sorted_rows(
        approx_frequent_items(
            spark.range(1_000_000).selectExpr(f"{value_expr} AS v"), "v", 200
        )
    )
    assert [item for item, *_ in actual] == list(range(0, 200, 2))
    assert all(
        abs(estimate - 5000) <= 2500 and total == 1_000_000
        for _, estimate, total in actual
    )
