"""Monitor vocabulary drift between live posts and a model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, try_divide

from tonemill.functions.times import utc_day
from tonemill.models.classifier import Classifier
from tonemill.models.weights import WeightTable
from tonemill.operators.posts import filter_nonempty_text


def unseen_terms_by_day(model: Classifier, posts: DataFrame) -> DataFrame:
    """Count out-of-vocabulary term occurrences and posts with no known terms, per UTC day."""
    # With a weight of 1 for every known feature, a row's sum is its number of known occurrences.
    unit_weights = model.table.withColumn("weights", array(lit(1.0)))
    weights = WeightTable(unit_weights, 1, model.weights.size, model.featurizer.buckets)
    features = model.featurizer.features(col("text"))
    summed = weights.sum_over(
        filter_nonempty_text(posts), features, "sums", keep=["created_at"]
    )
    [known_count], term_count = weights.unpack("sums")
    n_known = known_count.cast("bigint")
    n_terms = term_count.cast("bigint")
    n_unseen = F.sum(n_terms - n_known)
    return summed.groupBy(utc_day(col("created_at")).alias("day")).agg(
        count("*").alias("n_rows"),
        F.sum(n_terms).alias("n_terms"),
        n_unseen.alias("n_unseen"),
        try_divide(n_unseen, F.sum(n_terms)).alias("unseen_share"),
        count_if(n_known == 0).alias("n_blind"),
    )
