"""Summarize opinions by classifying the top phrases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from tonemill.functions.labels import confidence, label_heading
from tonemill.models.classifier import Classifier
from tonemill.operators.phrases import (
    DEFAULT_LIMIT,
    count_phrases,
    filter_phrases,
    get_top_phrases,
)


def classify_phrases(phrases: DataFrame, model: Classifier) -> DataFrame:
    """Score each ``phrase`` as if it were a post, adding ``polarity`` and ``confidence``."""
    return model.score(phrases, "phrase").select(
        *phrases.columns,
        label_heading(col("prediction")).alias("polarity"),
        confidence().alias("confidence"),
    )


def group_opinions(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group a small set of top phrases by polarity into rank-ordered ``phrases`` and total ``n``."""
    ranked = sort_array(collect_list(struct("rank", "phrase")))
    phrases = array_join(ranked["phrase"], ", ").alias("phrases")
    return classified.groupBy(*by, "polarity").agg(phrases, F.sum("n").alias("n"))


def count_phrases_for(
    model: Classifier, df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the phrases in ``words`` using the model's n-gram settings."""
    featurizer = model.featurizer
    return count_phrases(df, by, featurizer.order, last_start=featurizer.last_start)


def summarize_opinions(
    df: DataFrame,
    model: Classifier,
    limit: int = DEFAULT_LIMIT,
    min_count: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarize the top phrases in ``words`` by polarity, overall or per group.

    Longer phrases rank first, so use ``min_count`` to stop rare bigrams outranking common unigrams.
    """
    counts = filter_phrases(count_phrases_for(model, df, by), min_count)
    return group_opinions(
        classify_phrases(get_top_phrases(counts, limit, by), model), by
    )
