"""Queries for model evaluation, prediction explanations and hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from tonemill.functions.labels import PROBABILITY_COLUMNS, label_name
from tonemill.functions.text import normalize
from tonemill.models import explanations, tuning
from tonemill.operators import evaluation, sketches
from tonemill.plans.inputs import Inputs
from tonemill.sources.reports import format_probabilities

# Grouping key for test examples that were collected without a search term.
_NO_SEARCH_TERM = "no_query"


def _score_test_examples(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return inputs.model.score(inputs.test_examples, keep=["label", *keep])


def _labels_and_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return labels and predictions, keeping every test example even if the training set is empty."""
    inputs = Inputs(spark, folder)
    features = inputs.model.featurizer.features(col("text"))
    return inputs.model.predict(inputs.test_examples, features, keep=["label"])


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test example's actual and predicted label, normalized text and probabilities."""
    text = normalize(col("text")).alias("text")
    scored = _score_test_examples(spark, folder, "row_id", "text")
    return scored.select("row_id", "label", "prediction", text, *PROBABILITY_COLUMNS)


def sample_predictions(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return formatted predictions for the first ``limit`` test examples by ``row_id``."""
    inputs = Inputs(spark, folder)
    sample = inputs.test_examples.orderBy("row_id").limit(limit)
    return inputs.model.score(sample).select(
        "row_id",
        normalize(col("text")).alias("text"),
        label_name(col("label")).alias("actual"),
        label_name(col("prediction")).alias("predicted"),
        *format_probabilities(),
    )


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout accuracy as a percentage."""
    return evaluation.accuracy(_score_test_examples(spark, folder))


def accuracy_by_search_term(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout accuracy per search term to show where the model underperforms."""
    search_term = nullif(normalize(col("search_term"), " "), lit(""))
    group_key = coalesce(search_term, lit(_NO_SEARCH_TERM)).alias("search_term")
    return evaluation.accuracy_by(
        _score_test_examples(spark, folder, "search_term"), group_key
    )


def holdout_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test set's confusion matrix, with precision, recall and F1 for each class."""
    return evaluation.class_report(_labels_and_predictions(spark, folder))


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout accuracy per confidence bin and at each minimum confidence threshold."""
    return evaluation.calibration(_score_test_examples(spark, folder))


def roc_auc_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each class on the test set."""
    return evaluation.roc_auc(_labels_and_predictions(spark, folder))


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three terms supporting each test post's prediction."""
    inputs = Inputs(spark, folder)
    return explanations.explain_predictions(
        inputs.model, inputs.texts("test_posts"), "row_id"
    )


def indicative_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most indicative terms for each class."""
    return explanations.get_indicative_terms(Inputs(spark, folder).model)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation on the training posts."""
    inputs = Inputs(spark, folder)
    return tuning.cross_validate(
        inputs.train_examples, inputs.featurizer(), col("row_id")
    )


def tune_ngram_smoothing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Grid-search n-gram order and smoothing by holdout accuracy, and save the best model."""
    inputs = Inputs(spark, folder, output)
    results, best_model = tuning.tune(
        inputs.train_examples, inputs.test_examples, inputs.stop_words
    )
    best_model.save(inputs.output("best-model"))
    return results


def hash_width_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare holdout accuracy across hash bucket counts."""
    inputs = Inputs(spark, folder)
    return tuning.sweep_hash_widths(
        inputs.train_examples, inputs.test_examples, inputs.featurizer()
    )


def prune_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare vocabulary size and holdout accuracy across minimum term counts."""
    inputs = Inputs(spark, folder)
    return tuning.sweep_min_counts(
        inputs.train_examples, inputs.test_examples, inputs.featurizer()
    )


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct n-gram counts in English posts to help choose n-gram order and hash width."""
    inputs = Inputs(spark, folder)
    tokens = inputs.featurizer().tokens(col("text"))
    return sketches.estimate_vocabulary_size(inputs.english_posts, tokens, order=3)
