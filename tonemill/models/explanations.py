"""Explain Naive Bayes models by ranking the terms most indicative of each class.

A term's ``factor`` for a class is a likelihood ratio: its smoothed probability in that class divided
by its highest probability in any other class. Ratios are ranked as exact fractions, so
floating-point error cannot break ties.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, desc, explode, lit, when

from tonemill.functions.fractions import exact_product, fraction_sort_key
from tonemill.functions.labels import COUNT_COLUMNS
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.operators.frames import explode_items, top_rows_by
from tonemill.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup


def _with_factor(df: DataFrame, model: NaiveBayes, label: Column) -> DataFrame:
    """Add the likelihood ratio ``factor`` for ``label`` and its sort key ``_exact`` to count rows."""
    labels = model.rule.labels
    # Scale by the denominator of the smoothing parameter so that every smoothed count is an integer.
    pseudocount, scale = Fraction(str(model.totals.smoothing)).as_integer_ratio()
    counts = array(
        *[(col(name) * scale + pseudocount).cast("bigint") for name in COUNT_COLUMNS]
    )
    totals = array(
        *[lit(round(n * scale)).cast("bigint") for n in model.totals.denominators]
    )

    next_label = (label + 1) % 3
    last_label = (label + 2) % 3
    next_is_larger = exact_product(
        counts[next_label], totals[last_label]
    ) >= exact_product(counts[last_label], totals[next_label])
    use_next = next_label.isin(labels) & (~last_label.isin(labels) | next_is_larger)
    df = df.withColumn("_rival", when(use_next, next_label).otherwise(last_label))

    other_label = col("_rival")
    likelihood_ratio = (counts[label] / totals[label]) / (
        counts[other_label] / totals[other_label]
    )
    # Omit the class's own total, which is constant across the terms ranked together.
    sort_key = fraction_sort_key(
        exact_product(counts[label], totals[other_label]), counts[other_label]
    )
    return df.filter(lit(len(labels) > 1)).withColumns(
        {"factor": likelihood_ratio, "_exact": sort_key}
    )


def _term_counts(model: NaiveBayes) -> DataFrame:
    if (
        model.featurizer.buckets
        or dict(model.counts.dtypes)[COUNT_COLUMNS[0]] != "bigint"
    ):
        raise ValueError(
            "Only a model with whole counts of unhashed terms can be explained"
        )
    return model.counts.withColumnRenamed("feature", "term").filter(
        col("term").isNotNull()
    )


def get_indicative_terms(
    model: NaiveBayes, min_count: int = 5, limit: int = 50
) -> DataFrame:
    """Return each class's top terms by likelihood ratio, among those seen in it at least ``min_count`` times."""
    labels = lit(model.rule.labels).cast("array<int>")
    candidates = (
        _term_counts(model)
        .withColumn("label", explode(labels))
        .withColumn("n", array(*COUNT_COLUMNS)[col("label")])
        .filter(col("n") >= min_count)
    )
    scored_terms = _with_factor(candidates, model, col("label"))
    ranked = top_rows_by(scored_terms, ["label"], [desc("_exact"), "term"], limit)
    return ranked.select("label", "rank", "term", "n", "factor")


def explain_predictions(
    model: NaiveBayes, df: DataFrame, key: str, limit: int = 3
) -> DataFrame:
    """Return the terms that most support each row's prediction. ``key`` must be unique per row."""
    terms = col("features")
    predictions = model.predict(model.featurizer.apply(df.select(key, "text")), terms)
    row_terms = explode_items(
        predictions, array_distinct(terms), "term", [key, "prediction"]
    )
    lookup_bytes = model.weights.size.bytes_with(
        8 * len(COUNT_COLUMNS) + ROW_OVERHEAD_BYTES
    )
    known_terms = join_lookup(
        row_terms, _term_counts(model), ["term"], size=lookup_bytes
    )
    scored_terms = _with_factor(known_terms, model, col("prediction"))
    ranked = top_rows_by(scored_terms, [key], [desc("_exact"), "term"], limit)
    return ranked.select(key, "rank", "prediction", "term", "factor")
