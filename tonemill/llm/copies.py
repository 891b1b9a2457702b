"""Downweight heavily duplicated texts so that they do not dominate model training.

A single MinHash is sufficient, since this only needs to catch most members of large duplicate
groups. Use ``simhash`` for exhaustive near-duplicate detection.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.llm.batches import with_kernel_columns
from tonemill.llm.tokens import NON_SPACE, HashIndex, Tokens, hash_combine

_SIGNATURE_WORDS = 6


def compute_signatures(texts: list[bytes]) -> np.ndarray:
    """Return each text's MinHash over six-word shingles, which near duplicates usually share."""
    words = Tokens(texts, NON_SPACE)
    starts = words.window_starts(_SIGNATURE_WORDS)
    shingles = hash_combine(
        *(words.hashes[starts + offset] for offset in range(_SIGNATURE_WORDS))
    )
    min_hashes = words.hash_spans(words.text_start[:-1], words.text_start[1:])
    np.minimum.at(min_hashes, words.owner[starts], shingles)
    return min_hashes


def with_signatures(df: DataFrame) -> DataFrame:
    """Add a MinHash ``signature`` column computed from ``text``."""
    return with_kernel_columns(
        df,
        "text",
        lambda texts: [compute_signatures(texts).view(np.int64)],
        "signature long",
    )


class DuplicateWeights:
    """Document weights, scaled by ``UNIT``, that downweight members of large duplicate groups."""

    UNIT = 1 << 14

    def __init__(self, frequent_signatures: np.ndarray, weights: np.ndarray):
        self._crowded = HashIndex(frequent_signatures)
        self._weights = np.ceil(weights * self.UNIT).astype(np.int64)

    @staticmethod
    def measure(df: DataFrame, cap_divisor: int = 10_000) -> DuplicateWeights:
        """Compute weights that cap each group's total at ``max(row count / cap_divisor, 1)`` rows.

        Only groups above the cap are collected, and there are at most ``cap_divisor`` of them.
        """
        max_group_weight = max(df.count() / cap_divisor, 1)
        group_sizes = with_signatures(df.select("text")).groupBy("signature").count()
        large_groups = group_sizes.filter(col("count") > max_group_weight).toArrow()
        signatures, counts = (column.to_numpy() for column in large_groups.columns)
        return DuplicateWeights(signatures.view(np.uint64), max_group_weight / counts)

    def of(self, texts: list[bytes]) -> np.ndarray:
        weights = np.full(len(texts), self.UNIT)
        matched, group_idx = self._crowded.find(compute_signatures(texts))
        weights[matched] = self._weights[group_idx]
        return weights
