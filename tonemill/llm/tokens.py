"""Vectorized tokenization of text batches into flat arrays of offsets and 64-bit hashes."""

import string
from functools import cached_property

import numpy as np
from xxhash import xxh64_intdigest

_SPACE, _LETTER, _MARK = range(3)
WHITE_SPACE = b" \t\n\v\f\r"
_LETTERS = (string.ascii_letters + string.digits + "_").encode() + bytes(
    range(0x80, 0x100)
)


def _classes(marks: int) -> bytes:
    return bytes(
        _SPACE if byte in WHITE_SPACE else _LETTER if byte in _LETTERS else marks
        for byte in range(256)
    )


# Tokenization modes, as byte-to-class tables. A token is a run of bytes of one non-space class.
NON_SPACE = _classes(marks=_LETTER)
WORDS = _classes(marks=_SPACE)
WORDS_AND_MARKS = _classes(marks=_MARK)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The odd integer closest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Longer spans are rare, so they are hashed individually.
_SHORT_SPAN = 32


def hash_combine(*parts: np.ndarray | int) -> np.ndarray:
    """Combine parallel integer arrays into one hash per row. Argument order matters."""
    hashes = np.ones(1, np.uint64)
    for part in parts:
        hashes = (
            hashes ^ np.asarray(part).astype(np.uint64, copy=False)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


class Tokens:
    """A tokenized batch, where token ``i`` is ``data[start[i]:end[i]]`` from text ``owner[i]``.

    ``data`` holds all texts, separated by newlines; text ``t`` starts at ``text_start[t]``.
    """

    def __init__(
        self, texts: list[bytes], class_table: bytes, ignore_case: bool = False
    ):
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = np.frombuffer(joined, np.uint8)
        self.text_start = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._hashed = joined.lower() if ignore_case else joined
        self._eight_bytes = np.ndarray(
            len(joined) - 7, "<u8", self._hashed, strides=(1,)
        )

        byte_classes = np.frombuffer(bytearray(joined.translate(class_table)), np.uint8)
        byte_classes[self._wide_marks()] = class_table[ord("!")]
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_idx = np.flatnonzero(byte_classes[boundaries] != _SPACE)
        self.start = boundaries[start_idx]
        self.end = boundaries[start_idx + 1]
        self.counts = np.diff(np.searchsorted(self.start, self.text_start))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def _wide_marks(self) -> np.ndarray:
        """Return the offsets of all bytes in Latin-1 symbols and general or CJK punctuation."""
        lead_offsets = np.flatnonzero(self.data >= 0xC2)
        first = self.data[lead_offsets]
        second = self.data[lead_offsets + 1]
        two_byte = lead_offsets[first == 0xC2]
        three_byte = lead_offsets[
            ((first == 0xE2) | (first == 0xE3)) & (second == 0x80)
        ]
        offsets = np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
        return offsets[self.data[offsets] >= 0x80]

    def leading_bytes(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each ``start`` offset as a single integer."""
        return self._eight_bytes[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)]

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash the full contents of each byte span."""
        length = end - start
        hashes = hash_combine(length, self.leading_bytes(start, length))
        pending = np.flatnonzero(length > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            remaining = length[pending] - offset
            block = self.leading_bytes(start[pending] + offset, remaining)
            hashes[pending] = hash_combine(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending.tolist():
            hashes[i] = xxh64_intdigest(self._hashed[start[i] : end[i]])
        return hashes

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.start, self.end)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` tokens that fits within one text."""
        end_text_idx = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_idx)] == end_text_idx)


class HashIndex:
    """A static index of hashes. A bitmap prefilter rejects most misses before the binary search."""

    _MASK = np.uint64((1 << 18) - 1)

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._may_hold = np.zeros(int(self._MASK) + 1, bool)
        self._may_hold[hashes & self._MASK] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's position in ``hashes`` and in the original indexed array."""
        candidates = np.flatnonzero(
            self._may_hold[(hashes & self._MASK).view(np.int64)]
        )
        positions = np.searchsorted(self._sorted[:-1], hashes[candidates])
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]
