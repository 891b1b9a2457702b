"""Near-duplicate detection using 64-bit SimHash fingerprints.

Identical fingerprints are deduplicated into one node before comparison. The bits are split into
blocks, and two fingerprints within Hamming distance k differ in at most k blocks. Keying one hash
table on each combination of all but k blocks therefore puts every near-duplicate pair in a shared
bucket. Fingerprints in a bucket are compared using bit slicing, with large buckets split into
tiles, and a spanning forest is emitted instead of all matching pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tonemill.llm.batches import map_batches, run_starts, with_kernel_columns
from tonemill.llm.bit_slices import find_spanning_edges
from tonemill.llm.components import connected_components
from tonemill.llm.frames import unique_column_name, with_row_ids
from tonemill.operators.lookups import join_lookup
from tonemill.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 60_000
# Up to this average bucket size, pairwise comparison is cheaper than adding hash tables.
_TARGET_BUCKET_SIZE = 1024
_MAX_KEY_BLOCKS = 4
_TILE_PAIR_COLUMNS = ("table", "bucket", "low", "high")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bitwise majority of the XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def with_fingerprints(
    docs: DataFrame,
    shingle_words: int = 4,
    text: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the SimHash fingerprint of each full text as a long column.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is a single shingle. Null or
    blank texts have fingerprint 0. A bit that is set in exactly half the shingle hashes is 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, but got {shingle_words}")

    def compute_fingerprints(texts: list[bytes]) -> list[list[int]]:
        return [[fingerprint(doc_text, shingle_words) for doc_text in texts]]

    return with_kernel_columns(docs, text, compute_fingerprints, f"{output_col} long")


def table_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any pair within ``max_distance`` is equal under at least one.

    Masks are signed longs. Larger inputs get more and wider masks, which affects only performance,
    not which fingerprints are connected.
    """
    if not 0 <= max_distance < 16:
        raise ValueError(
            f"Expected a distance from 0 to 15 bits, but got {max_distance}"
        )
    for n_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = max_distance + n_key_blocks
        if n_fingerprints <= _TARGET_BUCKET_SIZE << 64 * n_key_blocks // n_blocks:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    unsigned_masks = [sum(subset) for subset in combinations(block_masks, n_key_blocks)]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _build_tile_pairs(nodes: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Explode fingerprints into their buckets, expanding oversized buckets into all tile pairs."""
    keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = nodes.select("fingerprint", posexplode(keys).alias("table", "bucket"))
    n_tiles = ceil(count("*") / tile_size).cast("int").alias("tiles")
    oversized_buckets = materialize(
        entries.groupBy("table", "bucket").agg(n_tiles).filter("tiles > 1")
    )
    return (
        join_lookup(entries, oversized_buckets, ["table", "bucket"], "left")
        .fillna({"tiles": 1})
        .withColumn("own", pmod(F.hash("fingerprint"), "tiles"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select(*_TILE_PAIR_COLUMNS, "own", "fingerprint")
    )


def _rebatch_by_tile_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile pair spans a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = run_starts(
            *(rows[name].to_numpy() for name in _TILE_PAIR_COLUMNS)
        ).max(initial=0)
        if last_start:
            yield rows[:last_start]
        pending = [rows[last_start:]]
    yield from pending


def _link_tile_pairs(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Find spanning edges by comparing each row with later rows in its tile or the higher tile."""
    *pair_keys, tile_ids, fingerprints = (column.to_numpy() for column in batch.columns)
    row_idx = np.arange(len(batch))

    def find_run_ends(*keys: np.ndarray) -> np.ndarray:
        bounds = np.append(run_starts(*keys), len(batch))
        return np.repeat(bounds[1:], np.diff(bounds))

    starts = np.where(
        pair_keys[-2] == pair_keys[-1], row_idx + 1, find_run_ends(*pair_keys, tile_ids)
    )
    left, right = find_spanning_edges(
        fingerprints.view(np.uint64), starts, find_run_ends(*pair_keys), max_distance
    )
    return pa.record_batch({"left": left.view(np.int64), "right": right.view(np.int64)})


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 4, tile_size: int = 8192
) -> DataFrame:
    """Return (``left``, ``right``) edges that span each group of near-duplicate fingerprints."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _link_tile_pairs(batch, max_distance)
            for batch in _rebatch_by_tile_pair(batches)
        )

    tiled = _build_tile_pairs(
        nodes, table_masks(nodes.count(), max_distance), tile_size
    )
    ordered = tiled.repartition(*_TILE_PAIR_COLUMNS).sortWithinPartitions(
        *_TILE_PAIR_COLUMNS, "own"
    )
    return map_batches(ordered, find_edges, "left long, right long")


def _with_group_representative(members: DataFrame, max_distance: int) -> DataFrame:
    """Add the group's minimum member as ``first`` to each (``fingerprint``, ``member``) row."""
    nodes = materialize(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(link_fingerprints(nodes, max_distance))
    # Most documents are singletons and can be left out of the lookup tables below.
    grouped = materialize(
        join_lookup(
            nodes, components.toDF("fingerprint", "component"), ["fingerprint"], "left"
        )
        .filter(col("component").isNotNull() | (col("n") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = materialize(
        grouped.groupBy("component").agg(F.min("first").alias("first"))
    )
    lookup = materialize(
        join_lookup(grouped.drop("first"), representatives, ["component"]).drop(
            "component"
        )
    )
    joined = join_lookup(members, lookup, ["fingerprint"], "left")
    return joined.withColumn("first", coalesce("first", "member"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its key, ``fingerprint`` and ``component_id``.

    Fingerprints (see ``with_fingerprints``) are connected if their Hamming distance is at most
    ``max_distance``, so all null or blank texts share a component. The id is the smallest key in
    the connected component. Duplicate rows are preserved. Rows with null keys are connected as
    usual, but the id is null only if all keys in the component are null. Empty input gives empty
    output, and other columns are ignored.
    """
    projected = docs.select(col(key).alias("member"), col(text).alias("text"))
    members = materialize(with_fingerprints(projected, shingle_words).drop("text"))
    return _with_group_representative(members, max_distance).select(
        col("member").alias(key), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with all columns unchanged.

    The row with the smallest key is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and identical rows are deduplicated. Empty input gives empty output.
    """
    fingerprint_col = unique_column_name(docs, "fingerprint")
    digest_col = unique_column_name(docs, "digest")
    hashed = with_fingerprints(docs, shingle_words, text, fingerprint_col).withColumn(
        digest_col, xxhash64(text)
    )
    indexed, row_id_col = with_row_ids(hashed)
    sort_key = struct(
        col(key).isNull().alias("unnamed"),
        col(key).alias("key"),
        digest_col,
        row_id_col,
    )
    members = indexed.select(
        col(fingerprint_col).alias("fingerprint"), sort_key.alias("member")
    )
    grouped = _with_group_representative(members, max_distance)
    duplicates = grouped.filter(
        col("member")[row_id_col] != col("first")[row_id_col]
    ).select(f"member.{row_id_col}")
    return join_lookup(
        indexed, materialize(duplicates), [row_id_col], "left_anti"
    ).drop(row_id_col, fingerprint_col, digest_col)
