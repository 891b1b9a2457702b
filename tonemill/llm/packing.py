"""Pack tokenized documents into training sequences using hierarchical residual best fit.

Bounded-size groups are packed in parallel. Each group finalizes its nearly full sequences and
passes underfull ones up a merge tree, where they are repacked as single items, until only one
group remains.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    posexplode_outer,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType
from tokenizers import Tokenizer

from tonemill.llm.batches import chunks, prepare_workers, with_kernel_columns
from tonemill.llm.frames import unique_column_name, with_positions, with_row_ids
from tonemill.llm.token_ids import ID_TYPE, WordCache, count_ids, split_ids
from tonemill.operators.frames import union_all
from tonemill.operators.lookups import join_lookup
from tonemill.sources.scratch import materialize

_PLACEMENT_SCHEMA = "row long, length long, sequence_id long, offset long, group long, underfull boolean"
_BYTES_PER_CALL = 1 << 12
_CHUNK_BYTES, _MEMO_BYTES = 2 << 20, 32 << 20
_PUNCTUATION_AFTER_LETTER = re.compile(r"[.,](?<=[a-zß-öø-ÿ][.,])")


class TextEncoder:
    """A ``tokenizers`` wrapper that never truncates, pads or adds special tokens.

    Set ``by_word`` if the tokenizer discards whitespace and splits on it and before punctuation.
    Words are then encoded separately and cached, which gives the same IDs several times faster.
    """

    def __init__(self, definition: str, by_word: bool = False):
        self.definition = definition
        self.by_word = by_word
        self._memo = WordCache(_MEMO_BYTES)

    @staticmethod
    def read(path: str, by_word: bool = False) -> TextEncoder:
        encoder = TextEncoder(Path(path).read_text(encoding="utf-8"), by_word)
        sample_texts = [b" Two  words,\n\tand 12 more. "]
        if by_word and encoder.encode(sample_texts) != encoder._encode_texts(
            sample_texts
        ):
            raise ValueError(
                f"{path} keeps white space, so it cannot be applied word by word"
            )
        return encoder

    def __reduce__(self):
        return TextEncoder, (self.definition, self.by_word)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._encode_texts(texts)
        decoded = (text.decode(errors="replace") for text in texts)
        spaced = [_PUNCTUATION_AFTER_LETTER.sub(r" \g<0>", text) for text in decoded]
        words = pc.ascii_split_whitespace(pa.array(spaced, pa.string()))
        return self._memo.join(words, self._encode_words).to_pylist()

    def _encode_texts(self, texts: list[bytes]) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = []
        for chunk in chunks(pa.array(words), _BYTES_PER_CALL):
            batch = [word.decode(errors="replace") for word in words[chunk]]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            encoded += split_ids(np.array(encoding.ids), counts)
        return encoded


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int,
    end_id: int,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of up to ``capacity`` IDs.

    Returns one row per piece. The columns ``piece`` (zero-based index), ``start`` (token offset in
    the document), ``length`` and ``ids`` replace the text column and any columns with those names.
    Only a document's last piece can be shorter than ``capacity``. Null or empty text yields one
    piece containing ``end_id``. Duplicates are preserved and empty input gives empty output.
    """
    bc_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos = end_id.to_bytes(ID_TYPE.itemsize, "little")
    stride = capacity * ID_TYPE.itemsize

    def encode_and_split(texts: list[bytes]) -> list[list]:
        encoded = (ids + eos for ids in bc_encoder.value.encode(texts))
        return [
            [
                [ids[i : i + stride] for i in range(0, len(ids), stride)]
                for ids in encoded
            ]
        ]

    pieces_col = unique_column_name(docs, "pieces")
    return (
        with_kernel_columns(
            docs,
            text_col,
            encode_and_split,
            f"{pieces_col} array<binary>",
            _CHUNK_BYTES,
        )
        .drop(text_col, "piece", "ids")
        .select("*", posexplode_outer(pieces_col).alias("piece", "ids"))
        .drop(pieces_col)
        .withColumns(
            {"start": col("piece").cast("long") * capacity, "length": count_ids("ids")}
        )
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign items to bins using best-fit decreasing bin packing.

    Returns each item's bin ID (the index of the bin's first item) and its offset within that bin.
    """
    bins = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        pos = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, item)
        )
        bins[item], offsets[item] = bin_id, capacity - free_space
        insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _repack(
    placements: DataFrame, capacity: int, fill_threshold: float, row_quota: int
) -> DataFrame:
    """Repack each group's sequences as single items and flag the emptiest results as ``underfull``.

    Best fit leaves at most one sequence per group half empty, and only that one can still move into
    another. Flagging stops after ``row_quota`` rows, since the remaining, fuller sequences have
    little spare capacity for other items.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        columns = {name: group[name].to_numpy() for name in group.column_names}
        seq_ids, item_idx = np.unique(columns["sequence_id"], return_inverse=True)
        bins, offsets = best_fit(
            np.bincount(item_idx, columns["length"]).astype(int), capacity
        )
        bin_idx = bins[item_idx]
        bin_sizes = np.bincount(bin_idx, columns["length"])
        n_rows = np.bincount(bin_idx)
        size_order = np.argsort(bin_sizes, kind="stable")
        underfull = bin_sizes < fill_threshold * capacity
        underfull[size_order] &= (
            np.cumsum(n_rows[size_order]) - n_rows[size_order] < row_quota
        )
        updates = {
            "sequence_id": seq_ids[bin_idx],
            "offset": columns["offset"] + offsets[item_idx],
        }
        return pa.table(columns | updates | {"underfull": underfull[bin_idx]})

    prepare_workers(placements.sparkSession)
    return materialize(
        placements.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    ties: Sequence[str] = (),
    fill_threshold: float = 0.995,
    group_rows: int = 20_000,
    fan_in: int = 16,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in it.

    Rows are sorted by length and distributed round-robin into groups of at most ``group_rows``, so
    all groups have the same length distribution regardless of input order or skew. Sequences below
    ``fill_threshold`` are repacked at the next level, which merges ``fan_in`` groups at a time.
    Only lengths are packed; the other columns are joined back at the end. Existing columns with the
    output names are overwritten.

    The ``ties`` columns break ties on length. If they uniquely identify rows, the result is
    independent of partitioning. Duplicates are preserved and empty input gives empty output. A null
    length is treated as 0, and a length that is negative or exceeds ``capacity`` raises an error.
    """
    if capacity < 1 or group_rows < 1 or fan_in < 2:
        raise ValueError(
            "Expected a positive capacity and group size, and a fan-in of 2 or more"
        )
    indexed, id_col = with_row_ids(pieces.drop("sequence_id", "offset"))
    length = zeroifnull("length").cast("long")
    length_error = raise_error(
        lit(f"A piece's length must be between 0 and {capacity}")
    )
    tiebreakers = {f"tie_{i}": name for i, name in enumerate(ties)}
    lengths = indexed.select(
        col(id_col).alias("row"),
        when(length.between(0, capacity), length)
        .otherwise(length_error)
        .alias("length"),
        *(col(name).alias(alias) for alias, name in tiebreakers.items()),
    )
    n_groups = max(1, math.ceil(indexed.count() / group_rows))
    placements = with_positions(
        lengths, "sequence_id", [desc("length"), *tiebreakers]
    ).select(
        "row",
        "length",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        (col("sequence_id") % n_groups).alias("group"),
    )
    finalized = []
    while True:
        placements = _repack(
            placements, capacity, fill_threshold, math.ceil(group_rows / fan_in)
        )
        if n_groups == 1:
            break
        finalized.append(placements.filter(~col("underfull")))
        n_groups = math.ceil(n_groups / fan_in)
        placements = placements.filter("underfull").withColumn(
            "group", col("group") % n_groups
        )
    all_placements = union_all(*finalized, placements).select(
        col("row").alias(id_col), "sequence_id", "offset"
    )
    # All-numeric rows are as cheap to shuffle as their placements. Other rows justify a size check.
    if all(isinstance(field.dataType, NumericType) for field in indexed.schema):
        return indexed.join(all_placements, id_col).drop(id_col)
    return join_lookup(indexed, all_placements, [id_col]).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and piece ``lengths`` (for attention masks)."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["length"].alias("lengths"),
    )
