"""A skip-chain conditional random field (CRF) that labels names, personal numbers and secrets.

Each word that is capitalized or contains a digit is a variable; all other words are non-entities
and only provide context. Chain edges connect adjacent variables. Skip edges connect each later
mention of a word (ignoring ASCII case) to its first mention in the document, at any distance. Loopy
belief propagation then shares the evidence from one mention's context with all the others.

Edges only penalize label disagreement, and mentions split the potential of a feature they have in
common. Repeating an uninformative mention therefore neither outweighs an informative one nor
accumulates enough evidence to be labelled an entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tonemill.llm.batches import positions_in_runs
from tonemill.llm.optimizer import minimize
from tonemill.llm.pii_patterns import Span
from tonemill.llm.tokens import WORDS, HashIndex, Tokens, hash_combine

_CHAIN, _SKIP = _EDGE_KINDS = range(2)
# Separators allowed between two words of the same mention.
_JOINERS = [
    int.from_bytes(sep.encode(), "little") for sep in (" ", "-", "'", "’", " (", ") ")
]
_AFTER_INITIAL = int.from_bytes(b". ", "little")
_PROPAGATION_ITERATIONS = 6
_MIN_SKIP_LENGTH = 3
_MAX_MENTION_LENGTH = 4
# Access keys are identified by their prefix.
_PREFIX_BYTES, _SHORTEST_KEY = 4, 20
# The first two feature templates (bias and word shape) are exempt from feature selection.
_GENERAL_VIEWS = 2

_UPPER, _LOWER, _DIGIT, _INITIAL = 1, 2, 4, 8
_BYTE_FLAGS = bytes(
    _UPPER * char.isupper() + _LOWER * char.islower() + _DIGIT * char.isdigit()
    for char in (bytes([byte]) for byte in range(256))
)
# Covers scripts with one- or two-byte UTF-8 encodings, such as Latin, Greek and Cyrillic.
_IS_CAPITAL = np.array([chr(code_point).isupper() for code_point in range(0x800)])
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 8, 12, 20)


class Graph:
    """The CRF graph for a batch of texts: its variables, their hashed ``features`` and edges."""

    def __init__(self, texts: list[bytes]):
        self._words = words = Tokens(texts, WORDS, ignore_case=True)
        classes = self._classes()
        word_idx = np.flatnonzero(classes & (_INITIAL | _DIGIT))
        self.owner = words.owner[word_idx]
        self._start = words.start[word_idx]
        self._end = words.end[word_idx]
        self.size = len(word_idx)

        word_hashes = words.hash_spans(self._start, self._end)
        chained = np.flatnonzero((np.diff(word_idx) == 1) & (np.diff(self.owner) == 0))
        sep_starts = self._end[chained]
        separators = words.leading_bytes(
            sep_starts, self._start[chained + 1] - sep_starts
        )
        is_initial = (sep_starts - self._start[chained] == 1) & (
            classes[word_idx[chained]] & _UPPER > 0
        )
        is_joined = np.isin(separators, _JOINERS) | is_initial & (
            separators == _AFTER_INITIAL
        )
        chained = chained[
            is_joined & (word_hashes[chained] != word_hashes[chained + 1])
        ]
        self._first_mention = self._first_mentions(word_hashes, chained)
        repeats = np.flatnonzero(self._first_mention != np.arange(self.size))
        # Row 0 holds the earlier variable of each edge and row 1 holds the later one.
        self.edges = np.c_[
            [chained, chained + 1], [self._first_mention[repeats], repeats]
        ]
        self.edge_kinds = np.repeat([_CHAIN, _SKIP], [len(chained), len(repeats)])
        self._place_in_chain = positions_in_runs(
            np.cumsum(~np.isin(word_idx - 1, word_idx[chained]))
        )
        self.features = self._features(word_idx, classes, word_hashes)

    def _first_mentions(
        self, word_hashes: np.ndarray, chained: np.ndarray
    ) -> np.ndarray:
        """Return the index of each variable's first mention within the same text.

        Short words, such as initials, only match if the words chained after them also match.
        """
        keys = hash_combine(word_hashes, self.owner)
        is_short = self._end - self._start < _MIN_SKIP_LENGTH
        for _ in range(_MAX_MENTION_LENGTH - 1):
            extended = chained[is_short[chained] & ~is_short[chained + 1]]
            keys[extended], is_short[extended] = (
                hash_combine(keys[extended], keys[extended + 1]),
                False,
            )
        _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        return np.where(is_short, np.arange(self.size), first_idx[inverse])

    def _classes(self) -> np.ndarray:
        """Return bit flags for each word's character classes and whether it is capitalized."""
        data, start = self._words.data, self._words.start
        byte_flags = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS), np.uint8)
        code_points = data[start].astype(int)
        multibyte = np.flatnonzero(code_points >= 0x80)
        decoded = (code_points[multibyte] & 0x1F) << 6 | data[
            start[multibyte] + 1
        ] & 0x3F
        code_points[multibyte] = np.where(code_points[multibyte] < 0xE0, decoded, 0)
        capital_flags = (_INITIAL | _UPPER) * _IS_CAPITAL[code_points].view(np.uint8)
        word_flags = np.bitwise_or.reduceat(byte_flags, start)
        # Treat a long uppercase word as an alphanumeric code, even if it contains no digit.
        word_flags[
            (word_flags == _UPPER) & (self._words.end - start >= _SHORTEST_KEY)
        ] |= _DIGIT
        return word_flags | capital_flags

    def _features(
        self, word_idx: np.ndarray, classes: np.ndarray, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Return hashed features of the variables and their context, one row per template."""
        words = self._words

        def get_neighbour(offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return start, end and shape at ``offset``, padding each text with empty words."""
            idx = np.clip(word_idx + offset, 0, len(classes) - 1)
            exists = (idx == word_idx + offset) & (words.owner[idx] == self.owner)
            boundary = words.text_start[self.owner + (offset > 0)] - (offset > 0)
            start, end = (
                np.where(exists, pos[idx], boundary) for pos in (words.start, words.end)
            )
            length = end - start
            length_bin = np.where(
                classes[idx] & _DIGIT,
                np.digitize(length, _LENGTH_BIN_EDGES),
                length == 1,
            )
            return start, end, exists * (classes[idx] + 16 * length_bin)

        left2, left, (start, end, shape), right = (
            get_neighbour(offset) for offset in (-2, -1, 0, 1)
        )
        prev2_word, prev_word, next_word = (
            words.hash_spans(*word[:2]) for word in (left2, left, right)
        )
        # Mask the left context of an immediately repeated word so it is not its own context.
        prev2_word, prev_word = (
            np.where(prev_word == word_hashes, 0, word)
            for word in (prev2_word, prev_word)
        )
        sep_before = words.hash_spans(left[1], start)
        sep_after = words.hash_spans(end, right[0])
        # Words in a short chain share its left context, e.g. "Dr." also applies to the surname.
        chain_pos = self._place_in_chain
        head = np.arange(self.size) - chain_pos * (chain_pos < _MAX_MENTION_LENGTH)
        has_digit = classes[word_idx] & _DIGIT
        head = np.where(has_digit == has_digit[head], head, np.arange(self.size))
        templates = [
            (np.zeros_like(shape),),
            (shape,),
            (word_hashes,),
            (prev_word,),
            (prev_word, sep_before),
            (prev2_word, prev_word),
            (word_hashes[head] * (head != np.arange(self.size)),),
            (prev_word[head],),
            (prev2_word[head], prev_word[head]),
            (next_word,),
            (sep_before,),
            (left[2], sep_before, shape, sep_after, right[2]),
            (hash_combine(left2[2], left[2], sep_before, shape) * (has_digit > 0),),
        ]
        hashes = [
            hash_combine(8 * i + has_digit, *template)
            for i, template in enumerate(templates)
        ]
        prefix = words.leading_bytes(
            start, _PREFIX_BYTES * (end - start >= _SHORTEST_KEY)
        )
        return np.stack([*hashes, hash_combine(prefix)])

    def positions(self, variables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each variable's start and end offsets within its text, in code points."""
        continuation_offsets = np.flatnonzero(self._words.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_offsets, byte_offset)
            for byte_offset in (
                self._words.text_start[self.owner[variables]],
                self._start[variables],
                self._end[variables],
            )
        )
        return start - text_start, end - text_start

    def has_opening_mark(
        self, first_vars: np.ndarray, last_vars: np.ndarray
    ) -> np.ndarray:
        """Return whether each span starts one character earlier, as in "+1 555" or "(030) 12"."""
        data = self._words.data
        start = self._start[first_vars]
        is_number = (data[start] >= ord("0")) & (data[start] <= ord("9"))
        in_parens = (data[start - 1] == ord("(")) & (
            data[self._end[first_vars]] == ord(")")
        )
        return is_number & (data[start - 1] == ord("+")) | in_parens & (
            first_vars < last_vars
        )

    def cells(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (variable, feature, value) entries for the features in ``index``.

        A feature's value is split evenly among the mentions of a word that have that feature.
        """
        matches, feature_idx = index.find(self.features.ravel())
        var_idx = matches % max(self.size, 1)
        group_keys = self._first_mention[var_idx] << 32 | feature_idx
        _, inverse, counts = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        return var_idx, feature_idx, 1 / counts[inverse]


def _sum_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum each row of ``values``, grouped by ``keys``."""
    return np.stack([np.bincount(keys, row, size) for row in values]).astype(
        float, copy=False
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def propagate_beliefs(
    unary: np.ndarray, edges: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product message passing, penalizing edges whose endpoints have different labels.

    Arrays have one row per label. Returns each variable's belief as logits, and the cavity
    distributions of each edge's endpoints (their beliefs excluding that edge). The iteration count
    is fixed so that a text's result does not depend on the other texts in its batch.
    """
    mismatch_factor = np.exp(-np.minimum(penalties, 200))
    beliefs = unary
    messages = np.zeros((len(unary), *edges.shape))
    for _ in range(_PROPAGATION_ITERATIONS):
        cavities = _softmax(beliefs[:, edges] - messages)
        messages = np.log(mismatch_factor + (1 - mismatch_factor) * cavities[:, ::-1])
        beliefs = unary + _sum_by(
            edges.ravel(), messages.reshape(len(unary), -1), unary.shape[1]
        )
    return beliefs, cavities


def _spanning_forest(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return a mask of the edges in a spanning forest, preferring later edges."""
    parent = list(range(n_nodes))
    in_forest = np.zeros(edges.shape[1], bool)

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for i in reversed(range(len(in_forest))):
        src_root, dst_root = map(find_root, edges[:, i].tolist())
        parent[dst_root], in_forest[i] = src_root, src_root != dst_root
    return in_forest


def _select_informative_features(
    graph: Graph, is_entity: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Select features by the log-likelihood ratio of their entity rate against the base rate."""
    features = np.unique(graph.features)
    var_idx, feature_idx, values = graph.cells(HashIndex(features))
    observed = _sum_by(
        feature_idx,
        np.stack([~is_entity, is_entity])[:, var_idx] * values,
        len(features),
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    evidence = (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(axis=0)
    return np.union1d(
        features[evidence >= min_evidence], graph.features[:_GENERAL_VIEWS]
    )


@dataclass(frozen=True)
class SkipChainModel:
    """A fitted CRF with ``weights`` per label and feature, and ``penalties`` per edge kind.

    Label 0 means non-entity; the remaining labels correspond to ``kinds`` in order.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    penalties: np.ndarray

    @staticmethod
    def fit(
        examples: Sequence[tuple[str, Sequence[Span]]],
        min_evidence: float = 7,
        ridge: float = 0.1,
    ) -> SkipChainModel:
        """Fit the model to annotated texts by maximum likelihood.

        Training uses a spanning forest of each text's graph, on which message passing is exact and
        the loss is convex; inference uses all edges.

        ``ridge`` is the L2 penalty. Context features must reach a log-likelihood ratio of
        ``min_evidence`` nats; otherwise their noisy weights would accumulate over the many contexts
        of a common word.
        """
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        graph = Graph([text.encode() for text, _ in examples])
        n_labels = len(kinds) + 1
        starts, _ = graph.positions(np.arange(graph.size))
        labels = [
            next(
                (
                    kinds.index(s.kind) + 1
                    for s in examples[text_idx][1]
                    if s.start <= pos < s.end
                ),
                0,
            )
            for text_idx, pos in zip(graph.owner.tolist(), starts.tolist(), strict=True)
        ]
        targets = np.eye(n_labels)[:, labels]
        in_forest = _spanning_forest(graph.edges, graph.size)
        edges = graph.edges[:, in_forest]
        edge_kinds = graph.edge_kinds[in_forest]
        labels_differ = 1 - targets[:, edges].prod(axis=1).sum(axis=0)
        features = _select_informative_features(graph, targets[0] == 0, min_evidence)
        var_idx, feature_idx, values = graph.cells(HashIndex(features))

        def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weights, penalties = np.split(parameters, [n_labels * len(features)])
            return weights.reshape(n_labels, -1), penalties

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights, penalties = unpack(parameters)
            unary = _sum_by(var_idx, weights[:, feature_idx] * values, graph.size)
            edge_penalties = penalties[edge_kinds]
            beliefs, cavities = propagate_beliefs(unary, edges, edge_penalties)
            match_mass = cavities.prod(axis=1).sum(axis=0)
            mismatch_mass = (
                np.maximum(1 - match_mass, 0) * np.exp(-edge_penalties) + 1e-100
            )
            log_partition = (
                np.logaddexp.reduce(beliefs).sum()
                - np.log(match_mass + mismatch_mass).sum()
            )
            loss = (
                log_partition - (unary * targets).sum() + edge_penalties @ labels_differ
            )
            unary_residuals = (_softmax(beliefs) - targets)[:, var_idx] * values
            edge_residuals = labels_differ - mismatch_mass / (
                match_mass + mismatch_mass
            )
            gradient = np.r_[
                _sum_by(feature_idx, unary_residuals, len(features)).ravel(),
                np.bincount(edge_kinds, edge_residuals, len(_EDGE_KINDS)),
            ]
            return (
                loss + ridge * parameters @ parameters / 2,
                gradient + ridge * parameters,
            )

        lower_bounds = np.r_[
            np.full(n_labels * len(features), -np.inf), np.zeros(len(_EDGE_KINDS))
        ]
        fitted = minimize(
            objective, np.zeros(len(lower_bounds)), lower_bounds, tolerance=0.01
        )
        return SkipChainModel(kinds, features, *unpack(fitted))

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.features)

    def spans(self, texts: list[bytes], min_confidence: float) -> list[list[Span]]:
        """Predict entity spans per text, from words whose top marginal meets ``min_confidence``."""
        graph = Graph(texts)
        var_idx, feature_idx, values = graph.cells(self._index)
        unary = _sum_by(var_idx, self.weights[:, feature_idx] * values, graph.size)
        marginals = _softmax(
            propagate_beliefs(unary, graph.edges, self.penalties[graph.edge_kinds])[0]
        )
        labels = marginals.argmax(axis=0) * (marginals.max(axis=0) >= min_confidence)

        src, dst = graph.edges[:, graph.edge_kinds == _CHAIN]
        in_span = (labels[src] > 0) & (labels[src] == labels[dst])
        first_vars, last_vars = (
            np.setdiff1d(labels.nonzero(), end[in_span]) for end in (dst, src)
        )
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        (starts, _), (_, ends) = graph.positions(first_vars), graph.positions(last_vars)
        starts -= graph.has_opening_mark(first_vars, last_vars)
        for first, start, end in zip(
            first_vars, starts.tolist(), ends.tolist(), strict=True
        ):
            spans_by_text[graph.owner[first]].append(
                Span(self.kinds[labels[first] - 1], start, end)
            )
        return spans_by_text
