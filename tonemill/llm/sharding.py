"""Assign records to shards by weighted rendezvous hashing, using only built-in Spark functions.

Each (key, shard) pair hashes to an exponentially distributed score, and the key goes to the shard
with the lowest score. Scores depend only on the key and the shard, so records move only to an added
shard or from a removed one, and each shard's share is proportional to its weight.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from tonemill.functions.arrays import bind
from tonemill.llm.frames import with_positions
from tonemill.sources.files import Location, publishing

Weights = Mapping[int, float]


def equal_shards(n_shards: int) -> Weights:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Weights) -> Column:
    """Return a key's shard. Keys are hashed as strings, so type widening preserves assignments."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "At least one shard is required, and weights must be positive and finite"
        )
    shards = lit(list(weights)).cast("array<int>")
    rates = lit([float(weight) for weight in weights.values()])

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, rate: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return struct((-log(uniform) / rate).alias("wait"), shard.alias("shard"))

        return array_min(zip_with(shards, rates, score_shard))["shard"]

    return bind(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    records: DataFrame, weights: Weights, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, which gives each shard a reproducible pseudorandom order. Records
    with the same key, including null, share a shard and are ordered by a hash of the ``ties``
    columns. Duplicate rows get adjacent slots. No shard or key has to fit in a single task.
    Record contents have no other effect, even if null, empty or very long. Empty input gives empty
    output, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    sharded = records.withColumn("shard", shard_for_key(col(key), weights))
    sort_keys = [xxhash64(col(key).cast("string")), *(xxhash64(name) for name in ties)]
    return with_positions(sharded, "slot", sort_keys, by=["shard"])


def find_records_to_move(
    sharded: DataFrame, weights: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return the records whose ``shard`` changes under new weights, with their ``new_shard``."""
    reassigned = sharded.withColumn("new_shard", shard_for_key(col(key), weights))
    return reassigned.filter(col("new_shard") != col("shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Atomically write ``assign_shards`` output as Parquet, partitioned by shard, in slot order."""
    with publishing(Location(sharded.sparkSession, path)) as staging_dir:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_dir.path)
