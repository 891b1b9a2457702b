"""Pre-tokenization for byte-level BPE that splits text at the same boundaries as tiktoken.

Which characters match as letters or digits depends on the regex engine's Unicode version, and the
``regex`` module is often ahead of tiktoken. Characters assigned only in the newer version are
therefore treated as unassigned. tiktoken is used only to identify those characters.
"""

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# Byte-level BPE split pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = 0xFFFF


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le", errors="ignore")


@cache
def newer_than_tiktoken() -> np.ndarray:
    """Return the code points that are assigned in ``regex`` but unassigned in tiktoken."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # Encoding acts as a filter: it drops any text that the pattern does not match.
    encoding = tiktoken.Encoding(
        "", pat_str=r"\p{Cn}+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    assigned = regex.sub(
        r"\p{Cn}+", "", _from_code_points(np.arange(sys.maxunicode + 1))
    )
    return _to_code_points(bytes(encoding.encode_ordinary(assigned)).decode())


class Splitter:
    """Regex pre-tokenizer that treats the given code points as unassigned.

    The pattern must not contain capturing groups.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN, unknown: np.ndarray | None = None):
        self._pattern = regex.compile(pattern)
        self._unknown = newer_than_tiktoken() if unknown is None else unknown
        self._is_unknown = np.zeros(sys.maxunicode + 1, bool)
        self._is_unknown[self._unknown] = True

    def __reduce__(self):
        return Splitter, (self._pattern.pattern, self._unknown)

    def split(self, text: str) -> list[str]:
        code_points = _to_code_points(text)
        is_unknown = self._is_unknown.take(code_points)
        if not is_unknown.any():
            return self._pattern.findall(text, concurrent=False)
        masked = _from_code_points(np.where(is_unknown, _NONCHARACTER, code_points))
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]
