"""Per-topic naive Bayes models, with one pass to fit them all and one pass to score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    log,
    transform,
    when,
)

from tonemill.functions.labels import LABELS, argmax_label
from tonemill.functions.text import folder_name
from tonemill.models.classifier import Classifier, ScoreRule
from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import (
    NaiveBayes,
    ModelSpec,
    count_features,
    with_weights,
)
from tonemill.models.weights import TableSize, WeightTable
from tonemill.operators.lookups import join_lookup, measure
from tonemill.operators.topics import explode_topics
from tonemill.sources.files import Location, publishing
from tonemill.sources.scratch import materialize


class TopicModels:
    """One model per topic in the ``topics`` column, each with its own classes and vocabulary.

    Counts are partitioned by topic and term, so a dominant topic does not cause skew. Per-topic
    totals also stay in a DataFrame, so there is no limit on the number of topics.
    """

    def __init__(self, examples: DataFrame, featurizer: Featurizer):
        self._featurizer = featurizer
        self._recipe = spec = ModelSpec(buckets=featurizer.buckets)
        counts_df = materialize(
            count_features(explode_topics(featurizer.apply(examples)), ["topic"])
        )
        self._summary = materialize(
            counts_df.groupBy("topic").agg(
                TableSize.aggregate().alias("size"), spec.aggregate().alias("totals")
            )
        )
        self._summary_bytes = measure(self._summary)
        weights = spec.weights(self._denominators())
        self._table = with_weights(self._with_totals(counts_df), weights).drop("totals")

    def _with_totals(self, df: DataFrame) -> DataFrame:
        totals_df = self._summary.select("topic", "totals")
        return join_lookup(df, totals_df, ["topic"], "left", self._summary_bytes)

    def _denominators(self) -> list[Column]:
        """Express ``ModelTotals.denominators`` over the ``totals`` column."""
        vocab_size = self._recipe.buckets or col("totals.n_features")
        return [
            col("totals.occurrences")[i] + self._recipe.smoothing * vocab_size
            for i in LABELS
        ]

    def _rule(self) -> ScoreRule:
        """Express ``ModelTotals.rule`` over ``totals``, up to a constant shared by all classes."""
        smoothing = self._recipe.smoothing
        class_counts = col("totals.examples")
        priors = [
            when(class_counts[i] > 0, log(class_counts[i] + smoothing)) for i in LABELS
        ]
        if not self._recipe.buckets:
            return ScoreRule(priors)
        return ScoreRule(
            priors, [log(smoothing / total) for total in self._denominators()]
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Predict a label from ``features`` with each row's ``topic`` model, or null if missing."""

        def build_topic_key(feature: Column) -> Column:
            # Features never contain tabs, so composite keys cannot collide.
            return concat(col("topic"), lit("\t"), feature.cast("string"))

        keyed_df = self._table.withColumn("feature", build_topic_key(col("feature")))
        size = TableSize(*keyed_df.agg(TableSize.aggregate()).first()[0])
        weights = WeightTable(keyed_df, len(LABELS), size)
        summed_df = weights.sum_over(
            df, transform("features", build_topic_key), output_col
        )
        prediction = argmax_label(self._rule().scores(*weights.unpack(output_col)))
        return (
            self._with_totals(summed_df)
            .withColumn(output_col, prediction)
            .drop("totals")
        )

    def compare(self, baseline: Classifier, test_df: DataFrame) -> DataFrame:
        """Count correct predictions per topic for the topic model and a general baseline model."""
        if baseline.featurizer != self._featurizer:
            raise ValueError("The general model must have the same text settings")
        features_df = self._featurizer.apply(test_df.select("topics", "label", "text"))
        scored_df = self.predict(
            explode_topics(baseline.predict(features_df, col("features"))), "own"
        )
        results_df = scored_df.groupBy("topic").agg(
            count("*").alias("n_test"),
            count_if(col("own") == col("label")).alias("topic_correct"),
            count_if(col("prediction") == col("label")).alias("general_correct"),
        )
        n_train = sum(col("totals.examples")[label] for label in LABELS).alias(
            "n_train"
        )
        sizes_df = self._summary.select(
            "topic", n_train, col("totals.n_features").alias("n_terms")
        )
        columns = (
            "topic",
            "n_train",
            "n_test",
            "n_terms",
            "topic_correct",
            "general_correct",
        )
        return sizes_df.join(results_df, "topic", "left").fillna(0).select(*columns)

    def save(self, path: str) -> None:
        """Write a new directory where each ``topic=<name>`` partition is a standalone model."""
        table = self._table.withColumn("topic", folder_name(col("topic")))
        with publishing(Location(table.sparkSession, path)) as staging_dir:
            table.hint("rebalance", "topic").write.partitionBy("topic").parquet(
                staging_dir.path
            )
            summary_df = self._summary.withColumn("folder", folder_name(col("topic")))
            for row in summary_df.toLocalIterator():
                topic_df = self._table.filter(col("topic") == row.topic).drop("topic")
                totals = self._recipe.totals(row.totals)
                model = NaiveBayes(
                    self._featurizer, topic_df, TableSize(*row.size), totals
                )
                model.write_settings(staging_dir / f"topic={row.folder}")
