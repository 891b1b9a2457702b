import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_columns_preserved,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import assert_rows, to_sorted_rows
from tonemill.llm import queries
from tonemill.llm.sharding import (
    assign_shards,
    equal_shards,
    find_records_to_move,
    shard_for_key,
    write_shards,
)


def reference_shard(key: int | None, n_shards: int) -> int:
    """Compute the expected shard for a key using rendezvous hashing.

    Mirrors how Spark hashes multiple values: each hash is the seed for the next.
    """
    digest = 42 if key is None else xxh64_intdigest(str(key).encode(), 42)
    seed = xxh64_intdigest(digest.to_bytes(8, "little"), 42)
    return max(
        range(n_shards),
        key=lambda shard: xxh64_intdigest(shard.to_bytes(4, "little"), seed),
    )


def assert_contiguous_slots(sharded) -> None:
    assignments = to_sorted_rows(sharded.select("shard", "slot"))
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_edge_case_documents_are_assigned_to_highest_hash_shard(spark, odd, odd_folder):
    actual = queries.rendezvous_shards(spark, odd_folder)
    encoded = [(key, (text or "").encode()) for key, text in odd]
    expected = [
        (
            key,
            len(text) + 8,
            zlib.crc32(text),
            "key",
            reference_shard(key, 24),
            reference_shard(key, 25),
        )
        for key, text in encoded
    ]
    assert_rows(actual.drop("slot"), expected)
    assert_contiguous_slots(actual)
    assert "Python" not in get_physical_plan(actual)


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = shard_for_key(col("id"), {3: 1, 7: 2, 9: 5})
    sizes = dict(to_sorted_rows(spark.range(80_000).groupBy(shard).count()))
    assert sizes == pytest.approx({3: 10_000, 7: 20_000, 9: 50_000}, rel=0.03)


def test_resharding_moves_only_affected_records(spark):
    sharded = assign_shards(spark.range(20_000), equal_shards(9), key="id")

    def count_moves(weights, shard_col: str) -> dict:
        return dict(
            to_sorted_rows(
                find_records_to_move(sharded, weights, key="id")
                .groupBy(shard_col)
                .count()
            )
        )

    assert count_moves(equal_shards(9), "shard") == {}
    assert count_moves(equal_shards(10), "new_shard") == pytest.approx(
        {9: 2_000}, rel=0.1
    )
    assert count_moves(equal_shards(8), "shard").keys() == {8}
    assert count_moves({**equal_shards(9), 4: 2.0}, "new_shard").keys() == {4}


def test_slots_are_independent_of_partitioning(odd_docs, many_partitions):
    first, second = (
        to_sorted_rows(
            assign_shards(odd_docs.repartition(n), equal_shards(3), ties=["text"])
        )
        for n in (1, 7)
    )
    assert first == second


def test_hot_key_slot_assignment_is_distributed_across_tasks(
    spark, many_partitions, tmp_path
):
    records = spark.range(0, 24_000, 1, 16).select(
        expr("if(id % 2 = 0, 0, id)").alias("doc_id")
    )
    sharded = assign_shards(records, equal_shards(2))
    # Each slot assignment task wrote one of the result's input files.
    assert (
        max(spark.read.parquet(file).count() for file in sharded.inputFiles()) < 5_000
    )
    write_shards(sharded, str(tmp_path / "shards"))
    assert_contiguous_slots(spark.read.parquet(str(tmp_path / "shards")))


def test_handles_empty_input_and_column_name_collisions(no_docs, odd_docs):
    assert assign_shards(no_docs, equal_shards(2)).count() == 0
    sharded = assign_shards(
        with_clashing_columns(odd_docs, "shard", "SLOT"), equal_shards(2)
    )
    assert_columns_preserved(sharded)
    assert_contiguous_slots(sharded)


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1}, {0: math.nan}, {0: math.inf}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)
