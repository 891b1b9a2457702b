"""The three polarity labels, their names, and conversion of class scores to predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    exp,
    greatest,
    lit,
    try_divide,
    try_element_at,
    when,
)

NEGATIVE, POSITIVE, NEUTRAL = LABELS = (0, 1, 2)
LABEL_NAMES = ("negative", "positive", "neutral")
PROBABILITY_COLUMNS = tuple(f"p_{name}" for name in LABEL_NAMES)
COUNT_COLUMNS = tuple(f"n_{name}" for name in LABEL_NAMES)

# Label encodings in source data. Some sources use 4 for positive.
LABEL_CODES = {0: NEGATIVE, 1: POSITIVE, 2: NEUTRAL, 4: POSITIVE}

# Scores within this tolerance tie, so floating-point summation order cannot change a prediction.
TIE_MARGIN = 1e-9


def _map_lookup(key: Column, mapping: Mapping[object, object]) -> Column:
    keys_and_values = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*keys_and_values), key)


def decode_label(code: Column, codes: Mapping[object, int] = LABEL_CODES) -> Column:
    """Map a source's code to its label, or null if the code is unknown."""
    return _map_lookup(code, codes)


def label_name(label: Column) -> Column:
    """Map a label to 'negative', 'positive' or 'neutral'."""
    return _map_lookup(label, dict(zip(LABELS, LABEL_NAMES)))


def label_heading(label: Column) -> Column:
    """Map a label to its opinion report heading: 'Negative', 'Positive' or 'Neutral'."""
    return _map_lookup(label, dict(zip(LABELS, map(str.capitalize, LABEL_NAMES))))


def count_by_label(label: Column) -> list[Column]:
    """Return the per-label row count aggregates ``n_negative``, ``n_positive``, ``n_neutral``."""
    return [
        count_if(label == value).alias(name)
        for value, name in zip(LABELS, COUNT_COLUMNS)
    ]


def sum_counts() -> list[Column]:
    """Return aggregates that sum partial results of ``count_by_label``."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def total_count() -> Column:
    """Return the sum of the three count columns."""
    negative, positive, neutral = map(col, COUNT_COLUMNS)
    return negative + positive + neutral


def net_polarity() -> Column:
    """Compute (positive - negative) / total from the three count columns."""
    return try_divide(
        col(COUNT_COLUMNS[POSITIVE]) - col(COUNT_COLUMNS[NEGATIVE]), total_count()
    )


def argmax_label(scores: Sequence[Column]) -> Column:
    """Return the top-scoring label, ignoring null scores. Ties resolve to the lowest label."""
    threshold = greatest(*scores) - TIE_MARGIN
    return coalesce(*[when(scores[label] >= threshold, label) for label in LABELS])


def probabilities(scores: Sequence[Column]) -> list[Column]:
    """Convert log scores to probabilities with softmax. A null score maps to 0."""
    max_score = greatest(*scores)
    exp_scores = [coalesce(exp(score - max_score), lit(0.0)) for score in scores]
    total = sum(exp_scores[1:], exp_scores[0])
    return [try_divide(value, total) for value in exp_scores]


def confidence() -> Column:
    """Return the maximum of the three probability columns."""
    return greatest(*PROBABILITY_COLUMNS)
