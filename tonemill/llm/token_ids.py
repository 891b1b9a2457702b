"""Binary column format for token ids, and a token id cache for frequent words.

Each text's ids are packed into one binary value of little-endian unsigned 32-bit integers. Training
code can memory-map it without parsing, and Spark can shuffle and hash it without per-id overhead.
"""

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import octet_length

ID_TYPE = np.dtype("<u4")
# Longer words rarely repeat and would waste cache space.
_MAX_CACHED_WORD_LENGTH = 32
_CHUNK_WORDS = 1 << 16


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def split_ids(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Split ``ids`` into consecutive slices of lengths ``counts``, each packed as bytes."""
    packed = ids.astype(ID_TYPE).tobytes()
    ends = (np.cumsum(counts) * ID_TYPE.itemsize).tolist()
    return [packed[start:end] for start, end in pairwise([0, *ends])]


def _append_values(values: pa.ChunkedArray, new_values: pa.Array) -> pa.ChunkedArray:
    """Append ``new_values`` without copying existing chunks, except for a small last chunk."""
    *full_chunks, last = values.chunks
    tail = (
        [last, new_values]
        if len(last) >= _CHUNK_WORDS
        else [pa.concat_arrays([last, new_values])]
    )
    return pa.chunked_array(full_chunks + tail)


class WordCache:
    """Caches token ids by word, so that each worker encodes a common word only once.

    The cache stops growing at about ``max_bytes``, since words first seen later tend to be rarer.
    Words and ids are stored in two Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._words = self._ids = pa.chunked_array([[]], pa.binary())

    def join(
        self, texts: pa.ListArray, encode: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return packed ids for pre-tokenized texts, calling ``encode`` once for all misses."""
        dict_array = texts.values.cast(pa.binary()).dictionary_encode()
        # Look up cached words in the batch, not the reverse, so the cache needs no index.
        dict_indices = pc.index_in(self._words, value_set=dict_array.dictionary)
        hits = dict_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        new_words = dict_array.dictionary.take(misses)
        new_ids = pa.array(
            encode(new_words.to_pylist()) if len(new_words) else [], pa.binary()
        )

        batch_ids = pa.concat_arrays(
            [*self._ids.filter(dict_indices.is_valid()).chunks, new_ids]
        )
        ids_by_word = batch_ids.take(np.argsort(np.r_[hits, misses])).take(
            dict_array.indices
        )
        if self._words.nbytes + self._ids.nbytes < self._max_bytes:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            self._words = _append_values(self._words, new_words.filter(is_cacheable))
            self._ids = _append_values(self._ids, new_ids.filter(is_cacheable))
        return pc.binary_join(pa.ListArray.from_arrays(texts.offsets, ids_by_word), b"")
