"""Queries for scoring posts and analyzing the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode, when

from tonemill.functions.labels import PROBABILITY_COLUMNS, confidence
from tonemill.functions.text import is_non_empty
from tonemill.functions.times import utc_day
from tonemill.models import drift
from tonemill.models.classifier import Classifier
from tonemill.models.features import DEFAULT_BUCKETS
from tonemill.operators import sketches
from tonemill.operators.polarity import build_author_profiles, flag_mixed_posts
from tonemill.operators.posts import (
    ENGLISH,
    deduplicate_posts,
    filter_by_language,
    split_sentences,
)
from tonemill.operators.topics import explode_topics
from tonemill.plans.inputs import Inputs
from tonemill.sources import reports
from tonemill.sources.archive import (
    append_records,
    full_records,
    read_archive,
    to_short_records,
)


def _scored_posts(inputs: Inputs, *keep: str) -> DataFrame:
    return inputs.model.score(inputs.texts("posts"), keep=["post_id", *keep])


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's predicted polarity and class probabilities."""
    return _scored_posts(Inputs(spark, folder))


def predict_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's text and predicted class."""
    return _scored_posts(Inputs(spark, folder), "text").select(
        "post_id", "text", "prediction"
    )


def predict_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return class probabilities with one row per post and class."""
    class_probabilities = posexplode(array(*PROBABILITY_COLUMNS)).alias(
        "label", "probability"
    )
    return _scored_posts(Inputs(spark, folder)).select("post_id", class_probabilities)


def prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post with its polarity name and probabilities rounded to two decimals."""
    return reports.prediction_report(_scored_posts(Inputs(spark, folder), "text"))


def project_scored_record(spark: SparkSession, folder: str) -> DataFrame:
    """Project scored posts to the archive schema, including timestamp and location."""
    return full_records(
        _scored_posts(Inputs(spark, folder), "text", "created_at", "lat", "lon")
    )


def sink_scored_batch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append all scored posts to a new archive, and read it back."""
    inputs = Inputs(spark, folder, output)
    archive_path = inputs.output("archive")
    append_records(to_short_records(_scored_posts(inputs, "text")), archive_path)
    return read_archive(spark, archive_path).select("post_id", "label", "text")


def score_posts_hashed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the English posts with a saved, fixed-size model that uses feature hashing."""
    inputs = Inputs(spark, folder, output)
    model = Classifier.load(spark, inputs.saved_model(buckets=DEFAULT_BUCKETS))
    return model.score(inputs.english_posts, keep=["post_id", "text"])


def author_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate English posts per author: polarity counts, latest polarity and reversal count."""
    inputs = Inputs(spark, folder)
    is_eligible = col("lang").isin(*ENGLISH) & is_non_empty(col("text"))
    features = inputs.model.featurizer.features(when(is_eligible, col("text")))
    # Score before deduplicating to keep the text column out of the deduplication shuffle.
    keep = ["post_id", "author_id", "created_at", "received_at", "counts"]
    posts = inputs.texts("posts").withColumn("counts", is_eligible)
    scored = inputs.model.predict(posts, features, keep)
    return build_author_profiles(deduplicate_posts(scored).filter("counts"))


def sentence_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each sentence of the English posts and flag posts with mixed polarity."""
    inputs = Inputs(spark, folder)
    sentences = split_sentences(
        filter_by_language(deduplicate_posts(inputs.read("posts"))), ["post_id"]
    )
    scored = inputs.model.score(sentences, "sentence")
    return flag_mixed_posts(scored.select(*sentences.columns, "prediction"))


def unseen_terms_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate for English posts."""
    inputs = Inputs(spark, folder)
    return drift.unseen_terms_by_day(inputs.model, inputs.english_posts)


def approx_topic_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct author counts by topic and polarity, per day and overall."""
    inputs = Inputs(spark, folder)
    tracked_posts = inputs.topics.tracked_posts(inputs.texts("posts"))
    scored = explode_topics(
        inputs.model.score(tracked_posts, keep=["topics", "author_id", "created_at"])
    )
    day = utc_day(col("created_at"))
    reach = sketches.approx_distinct_by_day(
        scored, ["topic", "prediction"], day, "author_id"
    )
    return reach.withColumnRenamed("n_distinct", "n_authors")


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of model confidence on English posts, per day and predicted class."""
    inputs = Inputs(spark, folder)
    group_keys = [utc_day(col("created_at")).alias("day"), "prediction"]
    scored = inputs.model.score(inputs.english_posts, keep=["created_at"])
    return sketches.approx_quantiles(scored, group_keys, confidence(), (10, 50, 90))
