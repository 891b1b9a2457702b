"""Toxic document and sentence detection using multiple-instance learning.

A logistic model gives each sentence a probability, and a document is toxic if any of its sentences
is: ``1 - prod(1 - p)``, the noisy-OR. Only documents have labels. Fitting the noisy-OR to them
attributes toxicity to individual sentences, so a single toxic sentence is not diluted in a long
text. A sentence contributes only its risk above the baseline of a sentence with no model features,
so length alone never makes a document toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tonemill.llm.batches import (
    as_bytes,
    chunks,
    map_batches,
    run_starts,
    with_kernel_columns,
)
from tonemill.llm.copies import with_signatures
from tonemill.llm.frames import bounded_sample
from tonemill.llm.optimizer import minimize
from tonemill.llm.tokens import WORDS, HashIndex, Tokens, hash_combine
from tonemill.operators.frames import first_row_by
from tonemill.sources.scratch import materialize, scratch_scope

_SENTENCE_ENDS = ".!?\n"
_IS_END = bytes(chr(byte) in _SENTENCE_ENDS for byte in range(256))
# Word prefixes of these byte lengths act as stems, so the model generalizes across suffixes.
_STEM_BYTES = range(4, 8)
_RESULT_SCHEMA = (
    "toxicity double, offending array<struct<start: int, end: int, score: double>>"
)


class _Sentences:
    """Sentences with at least one word in a chunk of texts. ``owner`` maps each to its text index."""

    def __init__(self, texts: list[bytes]):
        lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
        self._words = words = Tokens(lowercased, WORDS)
        ends = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_IS_END), bool)
        )
        next_word_idx = np.searchsorted(words.start, ends)
        ends_before = np.cumsum(
            np.bincount(next_word_idx, minlength=len(words.start) + 1)
        )[:-1]
        starts = run_starts(ends_before)
        word_counts = np.diff(starts, append=len(words.start))
        self._of_word = np.repeat(np.arange(len(starts)), word_counts)
        self.owner = words.owner[starts]
        # Number of sentence terminators that precede the sentence within its text.
        self.number = (
            ends_before[starts] - np.searchsorted(ends, words.text_start)[self.owner]
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sentence indices and feature hashes for all unigrams, stems and bigrams."""
        words, sentence_idx = self._words, self._of_word
        yield sentence_idx, words.hashes
        for size in _STEM_BYTES:
            word_idx = np.flatnonzero(words.end - words.start >= size)
            yield sentence_idx[word_idx], hash_combine(
                words.leading_bytes(words.start[word_idx], size)
            )
        bigram_idx = np.flatnonzero(sentence_idx[1:] == sentence_idx[:-1])
        yield sentence_idx[bigram_idx], hash_combine(
            words.hashes[bigram_idx], words.hashes[bigram_idx + 1]
        )

    def cells(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, feature) index pairs for the features in ``index``."""
        pairs = []
        for sentence_idx, hashes in self.features():
            found, feature_idx = index.find(hashes)
            pairs.append(sentence_idx[found] << 32 | feature_idx)
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    """Compute ``-log(1 - p)``, which is additive under a noisy-OR."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-_softplus(logits))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, key: str, text: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled texts, one per key. Only the sampled keys are broadcast."""
    texts = docs.select(col(key).alias("id"), as_bytes(text).alias("text"))
    raw_labels = labels.select(
        col(key).alias("id"), col("toxic").cast("int").alias("toxic")
    )
    valid_labels = (
        raw_labels.filter(col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = materialize(valid_labels.join(texts.select("id").distinct(), "id"))
    sampled = texts.join(broadcast(bounded_sample(matched_labels, ["id"], limit)), "id")
    fingerprinted = with_signatures(sampled)
    # Deduplicate so that benign words in a repeated toxic text do not look like strong predictors.
    deduplicated = first_row_by(fingerprinted, ["signature", "toxic"], ["id", "text"])
    return materialize(
        first_row_by(deduplicated, ["id"], ["signature"]).drop("signature")
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per chunk, both overall and among toxic texts."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            sentences = _Sentences(batch["text"][chunk].to_pylist())
            sentence_idx, hashes = map(
                np.concatenate, zip(*sentences.features(), strict=True)
            )
            features, feature_idx = np.unique(hashes, return_inverse=True)
            pairs = np.sort(sentences.owner[sentence_idx] << 32 | feature_idx)
            doc_idx, feature_idx = np.divmod(pairs[run_starts(pairs)], 1 << 32)
            is_toxic = batch["toxic"][chunk].to_numpy()[doc_idx] == 1
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "n": np.bincount(feature_idx),
                    "n_toxic": np.bincount(
                        feature_idx[is_toxic], minlength=len(features)
                    ),
                }
            )


def _select_toxic_features(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxic documents, and their log-likelihood ratios."""
    toxic_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    partial_counts = map_batches(
        examples, _count_features, "feature long, n long, n_toxic long"
    )
    counts = (
        partial_counts.groupBy("feature")
        .sum("n", "n_toxic")
        .toDF("feature", "n", "n_toxic")
    )
    n, n_toxic = col("n"), col("n_toxic")
    llr = sum(
        zeroifnull(observed * log(try_divide(observed, n * prior)))
        for observed, prior in ((n_toxic, toxic_rate), (n - n_toxic, 1 - toxic_rate))
    )
    candidates = counts.filter(n_toxic > n * toxic_rate).select(
        "feature", llr.alias("evidence")
    )
    top_features = (
        candidates.filter("evidence > 0")
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
    )
    features, ratios = (column.to_numpy() for column in top_features.toArrow().columns)
    return features.view(np.uint64), ratios


def _build_feature_bags(
    examples: DataFrame, features: np.ndarray, max_cells: int
) -> pa.Table:
    """Collect examples as bags of (sentence, feature) pairs, up to ``max_cells`` pairs in total."""
    index = HashIndex(features)

    def featurize(texts: list[bytes]) -> list:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.cells(index)
        offsets = np.searchsorted(
            sentences.owner[sentence_idx], np.arange(1, len(texts))
        )
        return [
            np.split(sentences.number[sentence_idx], offsets),
            np.split(feature_idx, offsets),
        ]

    schema = "sentence array<long>, feature array<long>"
    bags = materialize(
        with_kernel_columns(examples, "text", featurize, schema).drop("text")
    )
    sizes = bags.select("id", F.size("feature").alias("cells"))
    running_total = F.sum("cells").over(Window.orderBy(xxhash64("id"), "id"))
    cumulative = sizes.filter(col("cells") <= max_cells).select(
        "id", running_total.alias("cells")
    )
    sampled = bags.join(
        broadcast(cumulative.filter(col("cells") <= max_cells)), "id", "left_semi"
    )
    return sampled.toArrow().sort_by("id")


def _fit_noisy_or(bags: pa.Table, l1_penalties: np.ndarray) -> np.ndarray:
    """Fit the leak, bias and weights by maximum likelihood with a per-feature L1 penalty."""
    is_toxic = bags["toxic"].to_numpy() == 1
    sizes = pc.list_value_length(bags["feature"]).to_numpy()
    feature_idx, sentence_numbers = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("feature", "sentence")
    )
    bag_idx = np.repeat(np.arange(len(bags)), sizes)
    starts = run_starts(bag_idx, sentence_numbers)
    sentence_idx = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(bag_idx))
    )
    sentence_to_bag = bag_idx[starts]
    # A Gaussian prior keeps the leak and the bias finite when the labels are separable.
    prior_mean = np.array([-6.0, -6.0])
    prior_precision = np.array([0.05, 2.0])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        (leak, bias), weights = parameters[:2], parameters[2:]
        logits = bias + np.bincount(
            sentence_idx, weights[feature_idx], len(sentence_to_bag)
        )
        sentence_risks = _softplus(logits)
        bag_risks = _softplus(leak) + np.bincount(
            sentence_to_bag, sentence_risks - _softplus(bias), len(bags)
        )
        bag_probs = np.maximum(-np.expm1(-bag_risks), 1e-100)
        loss = np.where(is_toxic, -np.log(bag_probs), bag_risks).sum()
        grad_risk = np.where(is_toxic, 1 - 1 / bag_probs, 1)
        grad_logit = grad_risk[sentence_to_bag] * -np.expm1(-sentence_risks)
        grad_leak = grad_risk.sum() * _sigmoid(leak)
        grad_bias = grad_logit.sum() - grad_risk[sentence_to_bag].sum() * _sigmoid(bias)
        grad_weight = np.bincount(
            feature_idx, grad_logit[sentence_idx], len(l1_penalties)
        )
        deviation = parameters[:2] - prior_mean
        penalty = l1_penalties @ weights + prior_precision * deviation @ deviation / 2
        return (
            loss + penalty,
            np.r_[
                [grad_leak, grad_bias] + prior_precision * deviation,
                grad_weight + l1_penalties,
            ],
        )

    # The likelihood is flat around zero, so features with strong evidence get larger initial weights.
    initial_parameters = np.r_[prior_mean, np.minimum(1 / l1_penalties, 1)]
    return minimize(
        objective,
        initial_parameters,
        lowest=np.r_[-np.inf, -np.inf, np.zeros(len(l1_penalties))],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: a sentence's logit is ``bias`` plus the ``weights`` of its hashed ``features``.

    ``leak`` is the logit of a document being toxic independently of its sentences. Weights are
    non-negative, so benign words cannot offset toxic ones.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_features: int = 2_000,
        max_cells: int = 4_000_000,
        sparsity: float = 15.0,
        key: str = "doc_id",
        text: str = "text",
    ) -> ToxicityModel:
        """Fit a model on the documents whose key has ``toxic`` 0 or 1 in ``labels``.

        The training sample has two limits, both applied by key hash: ``max_examples`` whole
        documents, and ``max_cells`` occurrences of the ``max_features`` features most associated
        with toxicity. Only those occurrences are collected to the driver. ``sparsity`` scales an
        adaptive L1 penalty, inversely proportional to a feature's squared log-likelihood ratio.

        Null keys and labels are skipped. Keys and texts are deduplicated, and a key is toxic if any
        of its labels is. Without toxic examples every score is 0.
        """
        with scratch_scope(docs.sparkSession):
            examples = _sample_examples(docs, labels, key, text, max_examples)
            features, llr = _select_toxic_features(examples, max_features)
            bags = _build_feature_bags(examples, features, max_cells)
        if not pc.any(pc.equal(bags["toxic"], 1)).as_py():
            return ToxicityModel(features[:0], np.zeros(0), -np.inf, -np.inf)
        parameters = _fit_noisy_or(bags, sparsity / llr**2)
        (leak, bias), weights = parameters[:2].tolist(), parameters[2:]
        return ToxicityModel(features[weights > 0], weights[weights > 0], bias, leak)

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.features)

    def judge(
        self, texts: list[bytes], threshold: float
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's score, and the offending sentence spans of texts that reach the threshold."""
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.cells(self._index)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.owner)
        )
        risks = _softplus(logits) - _softplus(self.bias)
        scores = 1 - np.exp(
            -_softplus(self.leak) - np.bincount(sentences.owner, risks, len(texts))
        )

        offending: list[list[tuple]] = [[] for _ in texts]
        offsets = np.searchsorted(sentences.owner, np.arange(len(texts) + 1))
        for doc_idx in np.flatnonzero((scores >= threshold) & (np.diff(offsets) > 0)):
            doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
            probs = 1 - np.exp(-risks[doc_slice])
            flagged = probs >= min(threshold, probs.max())
            spans = _find_sentence_spans(
                texts[doc_idx].decode(errors="replace"),
                sentences.number[doc_slice][flagged],
            )
            offending[doc_idx] = [
                (*span, p) for span, p in zip(spans, probs[flagged], strict=True)
            ]
        return scores, offending


def _find_sentence_spans(
    text: str, sentence_numbers: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield whitespace-trimmed spans of sentences, each identified by its preceding terminator count."""
    boundaries = [
        -1,
        *(match.start() for match in re.finditer(f"[{_SENTENCE_ENDS}]", text)),
        len(text),
    ]
    for number in sentence_numbers:
        start = boundaries[number] + 1
        end = boundaries[number + 1]
        yield end - len(text[start:end].lstrip()), start + len(text[start:end].rstrip())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``toxicity`` from 0 to 1, ``is_toxic``, and the ``offending`` sentences of toxic texts.

    The full, untruncated text is the only input. Sentences end at ``.``, ``!``, ``?`` and line
    feeds. ``threshold`` is inclusive. The offending sentences are those that reach the threshold
    individually or, if none does, the highest-scoring one and any ties. Each has ``start`` and
    ``end`` offsets in code points and a ``score``.

    A null or empty text has no sentences and gets the model's minimum score. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_kernel_columns(
        docs,
        text,
        lambda texts: broadcast_model.value.judge(texts, threshold),
        _RESULT_SCHEMA,
    )
    return scored.withColumn("is_toxic", col("toxicity") >= threshold)
