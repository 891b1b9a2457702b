"""Multinomial naive Bayes backed by a count table.

A count table has one row per ``feature`` with its per-class counts, plus a null-feature row with
the example counts. It is built in a single aggregation and stays distributed at any size. Count
tables are additive, so a model can be updated incrementally without rereading earlier examples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tonemill.functions.labels import (
    COUNT_COLUMNS,
    LABELS,
    count_by_label,
    sum_counts,
    total_count,
)
from tonemill.models.classifier import Classifier, ScoreRule
from tonemill.models.features import Featurizer
from tonemill.models.weights import TableSize
from tonemill.operators.frames import union_all
from tonemill.sources.scratch import materialize

DEFAULT_SMOOTHING = 1.0


def occurrences(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``features`` into ``feature``, adding one null-feature row per input row."""
    return df.select(*keep, explode(array_append("features", None)).alias("feature"))


def count_features(examples: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build a count table from ``label`` and ``features``, optionally per ``group_cols`` group."""
    exploded_df = occurrences(examples, [*group_cols, "label"])
    return exploded_df.groupBy(*group_cols, "feature").agg(
        *count_by_label(col("label"))
    )


def add_counts(*tables: DataFrame) -> DataFrame:
    """Merge count tables by summing the counts for each feature."""
    return union_all(*tables).groupBy("feature").agg(*sum_counts())


@dataclass(frozen=True)
class ModelTotals:
    """Summary statistics and settings needed to derive a model from a count table."""

    examples: Sequence[float]
    occurrences: Sequence[float]
    n_features: int
    smoothing: float
    buckets: int | None

    @property
    def n_examples(self) -> float:
        return sum(self.examples)

    @property
    def denominators(self) -> list[float]:
        """The smoothed occurrence total per class, used to normalize its smoothed counts."""
        vocab_size = self.buckets or self.n_features
        return [total + self.smoothing * vocab_size for total in self.occurrences]

    @property
    def rule(self) -> ScoreRule:
        smoothed = [n + self.smoothing if n else 0 for n in self.examples]
        priors = [math.log(n / sum(smoothed)) if n else None for n in smoothed]
        if not self.buckets:
            return ScoreRule(priors)
        return ScoreRule(
            priors, [math.log(self.smoothing / total) for total in self.denominators]
        )


@dataclass(frozen=True)
class ModelSpec:
    """Specification for deriving one model from a count table.

    ``counts`` are column expressions over the table. A feature whose counts are all 0 is out of
    vocabulary, so models with different vocabularies can share one table.
    """

    smoothing: float = DEFAULT_SMOOTHING
    buckets: int | None = None
    counts: Sequence[Column] = field(
        default_factory=lambda: [col(name) for name in COUNT_COLUMNS]
    )

    def __post_init__(self):
        if self.smoothing <= 0:
            raise ValueError("The smoothing must be positive")

    def _is_known(self) -> Column:
        return col("feature").isNotNull() & (greatest(*self.counts) > 0)

    def aggregate(self) -> Column:
        """Return the aggregate expression whose result is passed to ``totals``."""

        def sum_where(condition: Column) -> Column:
            return array(
                *[coalesce(F.sum(when(condition, n)), lit(0)) for n in self.counts]
            )

        is_example_count = col("feature").isNull()
        return struct(
            sum_where(is_example_count).alias("examples"),
            sum_where(~is_example_count).alias("occurrences"),
            count_if(self._is_known()).alias("n_features"),
        )

    def totals(self, aggregated: Row) -> ModelTotals:
        return ModelTotals(*aggregated, self.smoothing, self.buckets)

    def weights(self, denominators: Sequence[float | Column]) -> list[Column]:
        """Return one feature weight expression per class.

        A hashed model gives every term the empty-bucket weight as a baseline (see
        ``ModelTotals.rule``), so its table stores only each non-empty bucket's offset from it.
        """
        if self.buckets:
            return [log1p(n / self.smoothing) for n in self.counts]
        is_known = self._is_known()
        return [
            when(is_known, log((n + self.smoothing) / total)).otherwise(0.0)
            for n, total in zip(self.counts, denominators)
        ]


def with_weights(counts_df: DataFrame, weights: Sequence[Column]) -> DataFrame:
    """Add the weight table columns ``weights`` and ``seen`` to a count table."""
    return counts_df.withColumns({"weights": array(*weights), "seen": total_count()})


def summarize(
    counts_df: DataFrame, specs: Sequence[ModelSpec]
) -> tuple[TableSize, list[ModelTotals]]:
    """Compute the count table's size and each spec's totals in a single pass."""
    size, *totals_rows = counts_df.agg(
        TableSize.aggregate(), *[s.aggregate() for s in specs]
    ).first()
    return TableSize(*size), [spec.totals(row) for spec, row in zip(specs, totals_rows)]


class NaiveBayes(Classifier):
    """A classifier that stores counts alongside its weights to support incremental training."""

    def __init__(
        self,
        featurizer: Featurizer,
        table: DataFrame,
        size: TableSize,
        totals: ModelTotals,
    ):
        super().__init__(featurizer, table, size, totals.rule)
        self.totals = totals

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        featurizer: Featurizer,
        smoothing: float = DEFAULT_SMOOTHING,
    ) -> NaiveBayes:
        """Fit a model on rows with ``label`` (0, 1 or 2) and ``text`` columns."""
        counts_df = count_features(featurizer.apply(examples))
        return cls.from_counts(counts_df, featurizer, smoothing)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, featurizer: Featurizer, smoothing: float
    ) -> NaiveBayes:
        """Build a model from a count table."""
        counts_df = materialize(counts_df)
        spec = ModelSpec(smoothing, featurizer.buckets)
        size, (totals,) = summarize(counts_df, [spec])
        table = with_weights(counts_df, spec.weights(totals.denominators))
        return cls(featurizer, table, size, totals)

    @property
    def counts(self) -> DataFrame:
        return self.table.select("feature", *COUNT_COLUMNS)

    def updated(self, examples: DataFrame) -> NaiveBayes:
        """Return a new model equivalent to refitting on the existing and new examples combined."""
        merged_df = add_counts(
            self.counts, count_features(self.featurizer.apply(examples))
        )
        return self.from_counts(merged_df, self.featurizer, self.totals.smoothing)

    def parameters(self) -> DataFrame:
        """Return ``n``, ``log_weight`` and ``log_prior`` for each ``label`` and ``term``."""
        per_class = [
            struct(
                lit(label).alias("label"),
                col("feature").alias("term"),
                col(COUNT_COLUMNS[label]).alias("n"),
                (col("weights")[label] + self.rule.per_term[label]).alias("log_weight"),
                lit(self.rule.bias[label]).cast("double").alias("log_prior"),
            )
            for label in LABELS
        ]
        params_df = self.table.filter(col("feature").isNotNull()).select(
            inline(array(*per_class))
        )
        return params_df.filter(col("log_prior").isNotNull())

    def _details(self) -> dict[str, Any]:
        return {"totals": asdict(self.totals)}

    @staticmethod
    def _restore(settings: dict[str, Any]) -> ModelTotals:
        return ModelTotals(**settings["totals"])
