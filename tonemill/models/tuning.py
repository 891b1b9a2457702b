"""Hyperparameter tuning. All candidates share one count table and one pass over the test set."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode_outer,
    flatten,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from tonemill.functions.arrays import hash_bucket
from tonemill.functions.labels import (
    COUNT_COLUMNS,
    LABELS,
    count_by_label,
    argmax_label,
    sum_counts,
    total_count,
)
from tonemill.functions.text import count_words
from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import (
    NaiveBayes,
    ModelSpec,
    ModelTotals,
    count_features,
    occurrences,
    summarize,
    with_weights,
)
from tonemill.models.weights import WeightTable
from tonemill.operators.frames import small_table
from tonemill.sources.scratch import materialize


@dataclass(frozen=True)
class TrialResult:
    """Evaluation result for one candidate model."""

    totals: ModelTotals
    n_test: int
    n_correct: int

    @property
    def accuracy(self) -> float | None:
        """Accuracy as a percentage, or None if the training or test set is empty."""
        if not (self.n_test and self.totals.n_examples):
            return None
        return 100 * self.n_correct / self.n_test


def run_trials(
    counts_df: DataFrame,
    specs: Sequence[ModelSpec],
    test_df: DataFrame,
    features: Column,
    tested_by: Column | None = None,
    features_per_term: int = 1,
) -> list[TrialResult]:
    """Evaluate each spec on all test rows, or on those where ``tested_by`` equals its index."""
    size, all_totals = summarize(counts_df, specs)
    weights = [
        w
        for spec, totals in zip(specs, all_totals)
        for w in spec.weights(totals.denominators)
    ]
    table = WeightTable(with_weights(counts_df, weights), len(weights), size)
    sums, n_features = table.unpack("sums")
    sums_by_spec = list(batched(sums, len(LABELS)))

    def aggregate_metrics(index: int, totals: ModelTotals) -> Column:
        is_test_row = lit(True) if tested_by is None else tested_by == index
        scores = totals.rule.scores(sums_by_spec[index], n_features / features_per_term)
        is_correct = argmax_label(scores) == col("label")
        return struct(count_if(is_test_row), count_if(is_test_row & is_correct))

    summed_df = table.sum_over(test_df, features, "sums")
    metrics = summed_df.agg(
        *[aggregate_metrics(*pair) for pair in enumerate(all_totals)]
    ).first()
    return [TrialResult(totals, *result) for totals, result in zip(all_totals, metrics)]


def _masked_counts(condition: Column) -> list[Column]:
    """Zero out the counts of features that fail ``condition``, preserving the example counts."""
    is_included = col("feature").isNull() | condition
    return [when(is_included, col(name)).otherwise(0) for name in COUNT_COLUMNS]


def cross_validate(
    examples: DataFrame, featurizer: Featurizer, key: Column, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation, assigning each row to fold ``key`` modulo ``n_folds``.

    Features are counted once, by fold and class. Each model uses the total counts minus those of
    its held-out fold.
    """
    examples = examples.select(
        "label", "text", pmod(key, lit(n_folds)).cast("int").alias("fold")
    )
    exploded_df = occurrences(featurizer.apply(examples), ["label", "fold"])
    fold_counts = [
        count_if((col("fold") == fold) & (col("label") == label)).alias(
            f"n_{fold}_{label}"
        )
        for fold, label in product(range(n_folds), LABELS)
    ]
    counts_df = materialize(
        exploded_df.groupBy("feature").agg(*count_by_label(col("label")), *fold_counts)
    )

    def build_fold_spec(held_out: int) -> ModelSpec:
        train_counts = [
            col(COUNT_COLUMNS[label]) - col(f"n_{held_out}_{label}") for label in LABELS
        ]
        return ModelSpec(buckets=featurizer.buckets, counts=train_counts)

    specs = [build_fold_spec(fold) for fold in range(n_folds)]
    features = featurizer.features(col("text"))
    trials = run_trials(counts_df, specs, examples, features, tested_by=col("fold"))
    rows = [
        (
            fold,
            trial.totals.n_examples,
            trial.n_test,
            trial.totals.n_features,
            trial.accuracy,
        )
        for fold, trial in enumerate(trials)
        if trial.accuracy is not None
    ]
    schema = "fold int, n_train bigint, n_test bigint, n_terms bigint, accuracy double"
    return small_table(examples.sparkSession, rows, schema)


def tune(
    train_df: DataFrame,
    test_df: DataFrame,
    stop_words: Sequence[str],
    orders: Sequence[int] = (1, 2, 3),
    smoothing_values: Sequence[float] = (0.25, 1.0, 4.0),
) -> tuple[DataFrame, NaiveBayes]:
    """Grid search n-gram order and smoothing, returning all accuracies and the best model.

    Ties are broken by the lower order, then by the lower smoothing value.
    """
    featurizer = Featurizer(stop_words, max(orders))
    counts_df = count_features(featurizer.apply(train_df))
    counts_df = materialize(
        counts_df.withColumn("n_words", count_words(col("feature")))
    )
    grid = list(product(sorted(orders), sorted(smoothing_values)))
    counts_by_order = {
        order: _masked_counts(col("n_words") <= order) for order in orders
    }
    specs = [
        ModelSpec(smoothing, counts=counts_by_order[order]) for order, smoothing in grid
    ]
    trials = run_trials(
        counts_df, specs, test_df.select("label", "text"), featurizer.terms(col("text"))
    )

    best_index = max(range(len(grid)), key=lambda index: trials[index].n_correct)
    order, smoothing = grid[best_index]
    pruned_df = counts_df.filter(
        col("feature").isNull() | (col("n_words") <= order)
    ).drop("n_words")
    model = NaiveBayes.from_counts(
        pruned_df, replace(featurizer, order=order), smoothing
    )
    rows = [
        (*grid[index], trial.totals.n_features, trial.accuracy, index == best_index)
        for index, trial in enumerate(trials)
    ]
    schema = (
        "ngram int, smoothing double, n_terms bigint, accuracy double, is_best boolean"
    )
    return small_table(train_df.sparkSession, rows, schema), model


def sweep_min_counts(
    train_df: DataFrame,
    test_df: DataFrame,
    featurizer: Featurizer,
    min_counts: Sequence[int] = (1, 2, 5, 20),
) -> DataFrame:
    """Return the vocabulary size and accuracy for each minimum term count threshold."""
    counts_df = materialize(count_features(featurizer.apply(train_df)))
    frequency = total_count()
    specs = [
        ModelSpec(buckets=featurizer.buckets, counts=_masked_counts(frequency >= n))
        for n in min_counts
    ]
    features = featurizer.features(col("text"))
    trials = run_trials(counts_df, specs, test_df.select("label", "text"), features)
    rows = [
        (n, trial.totals.n_features, trial.accuracy)
        for n, trial in zip(min_counts, trials)
    ]
    return small_table(
        train_df.sparkSession, rows, "min_count int, n_terms bigint, accuracy double"
    )


def sweep_hash_widths(
    train_df: DataFrame,
    test_df: DataFrame,
    featurizer: Featurizer,
    widths: Sequence[int] = (1 << 14, 1 << 16, 1 << 18, 1 << 20),
) -> DataFrame:
    """Return the number of non-empty buckets and the accuracy for each hash width."""

    def build_bucket_keys(term: Column) -> Column:
        # All widths share one table. A key modulo len(widths) gives the index of its width.
        buckets = [hash_bucket(term, width).cast("bigint") for width in widths]
        return array(*[bucket * len(widths) + i for i, bucket in enumerate(buckets)])

    feature = col("feature")
    term_counts_df = materialize(
        count_features(replace(featurizer, buckets=None).apply(train_df))
    )
    bucket_keys = when(feature.isNotNull(), build_bucket_keys(feature))
    exploded_df = term_counts_df.withColumn("feature", explode_outer(bucket_keys))
    counts_df = materialize(exploded_df.groupBy("feature").agg(*sum_counts()))
    specs = [
        ModelSpec(buckets=width, counts=_masked_counts(feature % len(widths) == i))
        for i, width in enumerate(widths)
    ]
    features = flatten(transform(featurizer.terms(col("text")), build_bucket_keys))
    test_df = test_df.select("label", "text")
    trials = run_trials(
        counts_df, specs, test_df, features, features_per_term=len(widths)
    )

    n_terms = term_counts_df.filter(feature.isNotNull()).count()
    rows = [
        (width, n_terms, trial.totals.n_features, trial.n_test, trial.accuracy)
        for width, trial in zip(widths, trials)
    ]
    schema = (
        "width int, n_terms bigint, used_buckets bigint, n_test bigint, accuracy double"
    )
    return small_table(train_df.sparkSession, rows, schema)
