"""Byte-level BPE encoding and decoding with a pretrained rank table.

Texts are pre-tokenized into pieces, and each chunk's distinct uncached pieces are merged in
batches. Pieces are bucketed by length into padded matrices, and each iteration merges the leftmost
lowest-ranked pair of every row. Pair ranks are looked up in a hash table. Rows are compacted after
each merge, and finished rows are removed from the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonemill.llm.batches import expand_ranges, with_kernel_columns
from tonemill.llm.splitting import SPLIT_PATTERN, Splitter
from tonemill.llm.token_ids import ID_TYPE, WordCache, split_ids

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = np.iinfo(np.int32).max
# Matrix merging is quadratic in piece length, so longer pieces use an equivalent heap-based merge.
_MAX_MATRIX_WIDTH = 256
_ENCODE_CHUNK_BYTES = 1 << 20
_MEMO_BYTES = 8 << 20


class PairTable:
    """An open-addressing hash table that maps adjacent token pairs to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self._mask = (1 << (4 * len(pairs)).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1)
        self._merged = np.full(self._mask + 1, _NO_TOKEN, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            stored = self._keys[slots] == keys
            self._merged[slots[stored]] = merged[stored]
            keys = keys[~stored]
            merged = merged[~stored]
            slots = (slots[~stored] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x2545F4914F6CDD1D >> 36) & self._mask

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, in the same shape as the inputs."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys >= 0) & (slot_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._merged[slots].reshape(left.shape)


def merge_rows(tokens: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Apply all BPE merges to each row of a matrix whose first and last columns are padding."""
    result = np.full_like(tokens, _NO_TOKEN)
    row_ids = np.arange(len(tokens))
    ranks = pair_table.look_up(tokens[:, :-1], tokens[:, 1:])
    while True:
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pos)), pos]
        active = merged != _NO_TOKEN
        result[row_ids[~active], : tokens.shape[1]] = tokens[~active]
        if not active.any():
            return result
        tokens, ranks, row_ids, pos, merged = (
            a[active] for a in (tokens, ranks, row_ids, pos, merged)
        )

        prefix_mask = np.arange(ranks.shape[1]) <= pos[:, None]
        tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(pos))
        tokens[rows, pos] = merged
        ranks[rows, pos - 1] = pair_table.look_up(tokens[rows, pos - 1], merged)
        ranks[rows, pos] = pair_table.look_up(merged, tokens[rows, pos + 1])


class Vocabulary:
    """A BPE vocabulary and its pre-tokenizer. Each token's rank is also its ID."""

    def __init__(self, ranks: Mapping[bytes, int], splitter: Splitter | None = None):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.splitter = splitter or Splitter()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._memo = WordCache(_MEMO_BYTES)

    @staticmethod
    def read(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return Vocabulary(ranks, Splitter(pattern))

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.splitter)

    @cached_property
    def _pairs(self) -> PairTable:
        return PairTable(self.ranks)

    @cached_property
    def _spellings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token byte buffer with offsets and lengths by ID. The last entry is for unknown IDs."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        tokens = [by_id.get(rank, "�".encode()) for rank in range(max(by_id) + 2)]
        lengths = np.array([len(token) for token in tokens])
        return (
            np.frombuffer(b"".join(tokens), np.uint8),
            np.cumsum(lengths) - lengths,
            lengths,
        )

    def encode(self, texts: list[bytes]) -> pa.Array:
        pieces = [self.splitter.split(text.decode(errors="replace")) for text in texts]
        return self._memo.join(
            pa.array(pieces, pa.list_(pa.binary())), self._encode_pieces
        )

    def decode(self, sequences: list[bytes]) -> list[bytes]:
        data, starts, lengths = self._spellings
        clipped = (
            np.minimum(np.frombuffer(ids, ID_TYPE), len(starts) - 1)
            for ids in sequences
        )
        return [
            data[expand_ranges(starts[ids], lengths[ids])[1]].tobytes()
            for ids in clipped
        ]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        encoded: dict[bytes, bytes] = {}
        buckets: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece in self.ranks:
                encoded[piece] = self.ranks[piece].to_bytes(ID_TYPE.itemsize, "little")
            elif len(piece) > _MAX_MATRIX_WIDTH:
                encoded[piece] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for bucket in buckets.values():
            encoded.update(zip(bucket, self._merge_bucket(bucket), strict=True))
        return [encoded[piece] for piece in pieces]

    def _merge_bucket(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(piece) for piece in pieces])
        tokens = np.full((len(pieces), lengths.max() + 2), _NO_TOKEN, np.int32)
        token_mask = np.arange(lengths.max()) < lengths[:, None]
        tokens[:, 1:-1][token_mask] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        merged = merge_rows(tokens, self._pairs)
        return split_ids(merged[merged != _NO_TOKEN], (merged != _NO_TOKEN).sum(axis=1))

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece using a heap and a linked list of tokens indexed by start offset."""
        size = len(piece)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (end := ends[ends[start]]) <= size:
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        ids = [
            self.ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end
        ]
        return np.array(ids, ID_TYPE).tobytes()


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the token IDs of each full text as little-endian unsigned 32-bit integers.

    No special tokens are used. Null or empty text yields no IDs, and invalid UTF-8 is treated as
    U+FFFD. When pairs tie on rank, the leftmost merges first. Rows are encoded independently,
    regardless of length, so duplicates are preserved and empty input gives empty output. An
    existing ``ids`` column is overwritten.
    """
    bc_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_kernel_columns(
        docs,
        text_col,
        lambda texts: [bc_vocab.value.encode(texts)],
        "ids binary",
        _ENCODE_CHUNK_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode token IDs to bytes, adding or overwriting the ``decoded`` column.

    Null input decodes to empty bytes, and out-of-vocabulary IDs decode to U+FFFD.
    """
    bc_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_kernel_columns(
        df,
        ids_col,
        lambda sequences: [bc_vocab.value.decode(sequences)],
        "decoded binary",
    )
