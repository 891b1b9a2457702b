"""Feature extraction and model training, persistence and updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count_if, lit

from tonemill.functions.labels import PROBABILITY_COLUMNS, confidence
from tonemill.models.adaptation import adapt
from tonemill.models.classifier import Classifier
from tonemill.models.features import DEFAULT_BUCKETS
from tonemill.models.gate import RetrainGate
from tonemill.models.logistic import fit_logistic
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.models.per_topic import TopicModels
from tonemill.models.store import ModelStore
from tonemill.operators.examples import examples, rejected_examples, union_sources
from tonemill.operators.frames import small_table
from tonemill.operators.posts import filter_nonempty_text
from tonemill.plans.inputs import Inputs
from tonemill.sources.files import append_batch
from tonemill.sources.versions import UpdateId


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute term frequencies per post, counting duplicate deliveries separately."""
    inputs = Inputs(spark, folder)
    return inputs.featurizer().term_frequencies(
        filter_nonempty_text(inputs.texts("posts")), ["post_id"]
    )


def labeled_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count terms in all training and test examples, writing rejected rows to a separate table."""
    inputs = Inputs(spark, folder, output)
    raw_df = union_sources(inputs.read("train_posts"), inputs.read("test_posts"))
    append_batch(rejected_examples(raw_df), inputs.output("rejected"))
    examples_df = examples(
        union_sources(inputs.texts("train_posts"), inputs.texts("test_posts"))
    )
    counts_df = inputs.featurizer().term_frequencies(
        examples_df, ["source", "row_id", "label"]
    )
    return counts_df.select(
        "source", "row_id", "term", col("label").cast("double"), "tf"
    )


def hashed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each training post as a sparse vector of hashed term counts."""
    inputs = Inputs(spark, folder)
    vector = inputs.featurizer(buckets=DEFAULT_BUCKETS).sparse_counts(col("text"))
    vectors_df = filter_nonempty_text(inputs.texts("train_posts")).select(
        "row_id", vector.alias("vector")
    )
    n_terms = aggregate(
        "vector.counts", lit(0).cast("bigint"), lambda total, n: total + n
    )
    return vectors_df.select(
        "row_id",
        n_terms.alias("n_terms"),
        col("vector.items").alias("indices"),
        col("vector.counts").cast("array<double>").alias("counts"),
    )


def train_naive_bayes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save the model, and return its priors and term weights."""
    return NaiveBayes.load(
        spark, Inputs(spark, folder, output).saved_model()
    ).parameters()


def model_save(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save a model and aggregate its persisted term counts by class."""
    params_df = NaiveBayes.load(
        spark, Inputs(spark, folder, output).saved_model()
    ).parameters()
    return params_df.groupBy("label", "log_prior").agg(
        count_if(col("n") > 0).alias("n_terms"), F.sum("n").alias("n_occurrences")
    )


def model_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a model using only its saved directory and predict labels for the archived posts."""
    inputs = Inputs(spark, folder, output)
    model = Classifier.load(spark, inputs.saved_model())
    return model.score(inputs.texts("scored_archive"), keep=["post_id"]).drop(
        *PROBABILITY_COLUMNS
    )


def model_save_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the test posts with a reloaded trigram model, using its saved featurizer settings."""
    inputs = Inputs(spark, folder, output)
    model = Classifier.load(spark, inputs.saved_model(order=3))
    scored_df = model.score(inputs.texts("test_posts"), keep=["row_id"])
    return scored_df.select("row_id", "prediction", confidence().alias("confidence"))


def retrain_gate(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    thresholds: tuple[int, ...] = (80, 95),
) -> DataFrame:
    """For each accuracy threshold, keep the model or refit it with the test set, and save it."""
    inputs = Inputs(spark, folder, output)
    gate = RetrainGate(inputs.model, inputs.test_examples)
    rows = []
    for threshold in thresholds:
        decision = gate.decide(threshold)
        decision.model.save(inputs.output(f"model-{threshold}"))
        metrics = (
            decision.holdout_accuracy,
            decision.retrained,
            decision.refit_accuracy,
        )
        totals = decision.model.totals
        rows.append((threshold, *metrics, totals.n_examples, totals.n_features))
    schema = (
        "threshold int, holdout_accuracy double, retrained boolean, refit_accuracy double, "
        "n_examples bigint, n_terms bigint"
    )
    return small_table(spark, rows, schema)


def update_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally train a saved model on the test posts and return the new version's weights."""
    inputs = Inputs(spark, folder, output)
    store_path = inputs.output("models")
    store = ModelStore(spark, store_path)
    store.learn(
        inputs.train_examples, UpdateId("train_posts"), start=inputs.featurizer()
    )
    store.learn(inputs.test_examples, UpdateId("test_posts"))
    return NaiveBayes.load(spark, store_path).parameters()


def train_per_topic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model for each tracked topic, and compare it with the general model."""
    inputs = Inputs(spark, folder, output)
    models = TopicModels(
        inputs.topics.mentioning(inputs.train_examples), inputs.featurizer()
    )
    models.save(inputs.output("topic-models"))
    return models.compare(inputs.model, inputs.topics.mentioning(inputs.test_examples))


def adapt_model_unlabeled(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Adapt the model to the English posts, save it, and score the test posts with it."""
    inputs = Inputs(spark, folder, output)
    model = adapt(inputs.model, inputs.english_posts)
    model.save(inputs.output("adapted-model"))
    return model.score(inputs.texts("test_posts"), keep=["row_id"])


def train_challenger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression, and compare its test predictions with naive Bayes."""
    inputs = Inputs(spark, folder, output)
    model_path = inputs.output("challenger")
    fit_logistic(inputs.train_examples, inputs.featurizer()).save(model_path)
    baseline_df = inputs.model.score(inputs.test_examples).withColumnRenamed(
        "prediction", "baseline"
    )
    scored_df = Classifier.load(spark, model_path).score(baseline_df)
    return scored_df.select(
        "row_id", "label", "baseline", "prediction", confidence().alias("confidence")
    )
