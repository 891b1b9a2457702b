"""Two-stage phrase counting for long texts: map-side partial counts and a post-shuffle merge.

Most phrases in long texts are rare, so aggregating a whole partition saves few rows and exhausts
the task's memory. Documents are counted in small batches instead. Phrases are hashed into buckets
and shuffled as one row of arrays per bucket, which is much cheaper than one row per phrase.

The Arrow UDFs do not reference this package, so it does not need to be installed on executors.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Approximate number of words per batch of documents.
_BATCH_WORDS = 1 << 20
# Each bucket's partial counts are merged in memory. Bucket IDs must fit in a smallint.
_NUM_BUCKETS = 1 << 14
_COLUMNS = ["phrase", "n", "n_docs"]


def count_phrases_per_batch(
    documents: DataFrame, order: int, shortest: int
) -> DataFrame:
    """Return partial counts per batch and ``bucket`` as ``phrase``, ``n`` and ``n_docs`` arrays.

    Phrases match those produced by ``ngrams`` and never span a null in ``words``.
    """
    if not 1 <= shortest <= order:
        raise ValueError(
            f"Expected 1 <= shortest <= order, but got {shortest} and {order}"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = (
                batch["words"].value_lengths().fill_null(0).to_numpy().cumsum()
            )
            split_indices = np.flatnonzero(np.diff(end_offsets // _BATCH_WORDS)) + 1
            for start, end in pairwise([0, *split_indices, len(batch)]):
                yield from count_batch(batch["words"][start:end])

    def count_batch(docs: pa.Array) -> Iterator[pa.RecordBatch]:
        """Count phrases by integer ID, derived from the IDs of the prefix and the last word."""
        encoded = docs.flatten().dictionary_encode()
        vocab = encoded.dictionary
        separator = pa.scalar(" ", docs.type.value_type)
        word_hashes = np.array(
            [zlib.crc32(word.encode()) for word in vocab.to_pylist()], np.uint32
        )
        word_ids = np.append(encoded.indices.fill_null(-1).to_numpy(), -1)
        doc_ids = np.append(docs.value_parent_indices().to_numpy(), -1)
        starts = np.arange(len(encoded))
        phrase_ids = np.zeros(len(encoded), np.int64)
        for length in range(1, order + 1):
            ends = starts + length - 1
            is_valid = (word_ids[ends] >= 0) & (doc_ids[ends] == doc_ids[starts])
            keys = phrase_ids[is_valid] * len(vocab) + word_ids[ends[is_valid]]
            phrase_ids = (
                pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            starts = starts[is_valid]
            if length < shortest or not len(starts):
                continue
            phrase_doc_keys = np.sort(phrase_ids * len(docs) + doc_ids[starts])
            n_docs = np.bincount(
                phrase_doc_keys[np.diff(phrase_doc_keys, prepend=-1) > 0] // len(docs)
            )
            phrase_starts = np.empty_like(n_docs)
            phrase_starts[phrase_ids] = starts
            parts = [word_ids[phrase_starts + offset] for offset in range(length)]
            hashes = sum(
                (2 * i + 1) * word_hashes[part] for i, part in enumerate(parts)
            )
            phrases = pc.binary_join_element_wise(*map(vocab.take, parts), separator)
            yield group_by_bucket(
                hashes, phrases, pa.array(np.bincount(phrase_ids)), pa.array(n_docs)
            )

    def group_by_bucket(hashes: np.ndarray, *columns: pa.Array) -> pa.RecordBatch:
        buckets = (hashes % _NUM_BUCKETS).astype(np.int16)
        sort_order = np.argsort(buckets, kind="stable")
        unique_buckets, sizes = np.unique(buckets, return_counts=True)
        offsets = np.append(0, sizes.cumsum())
        arrays = [
            pa.ListArray.from_arrays(offsets, column.take(sort_order))
            for column in columns
        ]
        return pa.record_batch([unique_buckets, *arrays], ["bucket", *_COLUMNS])

    schema = (
        "bucket smallint, phrase array<string>, n array<bigint>, n_docs array<bigint>"
    )
    return documents.select("words").mapInArrow(count_partition, schema)


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum the ``n`` and ``n_docs`` from ``count_phrases_per_batch`` into one row per ``phrase``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge counts, buffering each batch's last bucket as it may continue in the next batch."""
        pending = []
        for batch in batches:
            split_index = pc.index(batch["bucket"], batch["bucket"][-1]).as_py()
            if split_index:
                yield from merge_batches([*pending, batch[:split_index]])
                pending = []
            pending.append(batch[split_index:])
        if pending:
            yield from merge_batches(pending)

    def merge_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        flattened = pa.table({name: pc.list_flatten(table[name]) for name in _COLUMNS})
        groups = flattened.group_by("phrase", use_threads=False)
        sums = groups.aggregate([("n", "sum"), ("n_docs", "sum")])
        return (
            sums.select(["phrase", "n_sum", "n_docs_sum"])
            .rename_columns(_COLUMNS)
            .to_batches()
        )

    sorted_counts = partial_counts.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_counts.mapInArrow(
        merge_partition, "phrase string, n bigint, n_docs bigint"
    )
