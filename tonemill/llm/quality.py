"""Score text quality by similarity to a trusted subset of the corpus.

Two multinomials over hashed n-grams are fitted together: one on the trusted documents and one on
the full corpus. A text's score is its mean log-likelihood ratio per n-gram. Length and repetition
heuristics complement the score by catching problems that a frequency ratio cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tonemill.llm.batches import as_bytes, chunks, map_batches, with_kernel_columns
from tonemill.llm.copies import DuplicateWeights
from tonemill.llm.tokens import (
    NON_SPACE,
    WHITE_SPACE,
    WORDS_AND_MARKS,
    Tokens,
    hash_combine,
)
from tonemill.operators.lookups import join_lookup

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 8
# Sentinel for a token equal to the previous one, so consecutive repeats of any token share n-grams.
_REPEAT_HASH = hash_combine(0)[0]
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    hashes, width = words.hashes, 1
    while width < _REPEAT_WINDOW:
        hashes = hash_combine(hashes[:-width], hashes[width:])
        width = 2 * width
    keys = hash_combine(hashes[starts], words.owner[starts])
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    covered = np.zeros(len(words.owner), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return np.bincount(words.owner[covered], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: list[bytes]) -> list:
    words = Tokens(texts, NON_SPACE)
    return [
        words.counts,
        [
            len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    ]


def hashed_ngrams(
    texts: list[bytes], order: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each n-gram of 1 to ``order`` word/punctuation tokens."""
    tokens = Tokens(texts, WORDS_AND_MARKS)
    bigram_starts = tokens.window_starts(2)
    unigrams = tokens.hashes.copy()
    unigrams[
        bigram_starts[unigrams[bigram_starts] == unigrams[bigram_starts + 1]] + 1
    ] = _REPEAT_HASH
    text_indices = [tokens.owner]
    hashes = [unigrams]
    ngrams = unigrams
    for length in range(2, order + 1):
        ngrams = hash_combine(ngrams[:-1], unigrams[length - 1 :])
        starts = tokens.window_starts(length)
        text_indices.append(tokens.owner[starts])
        hashes.append(ngrams[starts])
    bucket_ids = (np.concatenate(hashes) >> 32) * np.uint64(n_buckets) >> 32
    return np.concatenate(text_indices), bucket_ids.view(np.int64)


def count_ngrams(
    texts: DataFrame, weights: DuplicateWeights, order: int, n_buckets: int
) -> DataFrame:
    """Count n-grams per ``bucket`` for ``trusted`` rows (``target``) and for all rows (``raw``).

    Each task pre-aggregates its partition and emits at most one row per bucket. Counts use integer
    weights, so the sums do not depend on the partitioning.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in batches:
            trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            for chunk in chunks(batch["text"]):
                chunk_texts = batch["text"][chunk].to_pylist()
                text_idx, bucket_ids = hashed_ngrams(chunk_texts, order, n_buckets)
                np.add.at(
                    counts,
                    2 * bucket_ids + trusted[chunk][text_idx],
                    weights.of(chunk_texts)[text_idx],
                )
        untrusted, target = counts.reshape(-1, 2).T
        nonzero = np.flatnonzero(untrusted + target)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "target": target[nonzero],
                "raw": (untrusted + target)[nonzero],
            }
        )

    partial_counts = map_batches(
        texts, count_partition, "bucket long, target long, raw long"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("target").alias("target"), F.sum("raw").alias("raw")
    )


@dataclass(frozen=True)
class QualityModel:
    """Log ratios of trusted to corpus-wide relative frequency, one per n-gram bucket."""

    log_ratios: np.ndarray
    order: int

    @staticmethod
    def fit(
        docs: DataFrame,
        trusted: DataFrame,
        order: int = 2,
        n_buckets: int = 1 << 16,
        smoothing: float = 10.0,
        key: str = "doc_id",
        text: str = "text",
    ) -> QualityModel:
        """Fit on all n-grams in ``docs``, with documents whose key is in ``trusted`` as the target.

        ``smoothing`` is added to each target count, and proportionally to each corpus count, so
        sparse buckets have a ratio near 1. Without trusted text all ratios are 1. Heavily
        duplicated texts are downweighted (see ``DuplicateWeights``) so that they do not lower their
        own score. Trusted keys are deduplicated, and null keys never match.
        """
        trusted_ids = trusted.select(
            col(key).alias("id"), lit(True).alias("trusted")
        ).distinct()
        texts = docs.select(col(key).alias("id"), as_bytes(text).alias("text"))
        labeled = join_lookup(texts, trusted_ids, ["id"], "left").fillna(
            {"trusted": False}
        )
        weights = DuplicateWeights.measure(texts)
        counts = count_ngrams(
            labeled.select("text", "trusted"), weights, order, n_buckets
        ).toArrow()
        bucket_ids = counts["bucket"].to_numpy()
        target, raw = (
            np.bincount(bucket_ids, counts[name].to_numpy() / weights.UNIT, n_buckets)
            for name in ("target", "raw")
        )
        expected = raw * (target.sum() / max(raw.sum(), 1))
        return QualityModel(
            np.log((target + smoothing) / (expected + smoothing)), order
        )

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's mean log ratio, or 0 if it has no n-grams."""
        text_idx, bucket_ids = hashed_ngrams(texts, self.order, len(self.log_ratios))
        totals = np.bincount(text_idx, self.log_ratios[bucket_ids], len(texts))
        return totals / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)


def judge_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = -0.25,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text: str = "text",
) -> DataFrame:
    """Add full-text metrics, a ``quality_score`` and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. The metrics are ``n_words``; ``word_chars``, code points in
    words; ``n_symbols``, characters in ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that
    duplicate an earlier line; and ``n_repeat_words``, words in 8-word windows that occur more than
    once in the text. ``base_failed`` flags texts that are too short or too repetitive. The rest are
    kept if they score at least ``min_score``. The threshold is inclusive and there is no sampling.

    Null or empty texts get 0 for all metrics and the score, and fail. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the same names as the output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_kernel_columns(
        docs,
        text,
        lambda texts: [*_compute_metrics(texts), broadcast_model.value.score(texts)],
        f"{_METRICS_SCHEMA}, quality_score double",
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (col("quality_score") >= min_score)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_filters})
