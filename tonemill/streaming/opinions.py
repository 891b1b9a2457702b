"""Streaming job that incrementally maintains the opinion summary.

Each micro-batch appends its phrase counts to a table and updates a small set of top-phrase
candidates with exact counts. The set also stores ``ceiling``, an upper bound on the count of any
non-candidate. While the top phrases exceed that bound, the candidates alone determine the report.
Otherwise the set is rebuilt from the full counts. The margin grows as data accumulates, so
rebuilds become increasingly rare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tonemill.models.classifier import Classifier
from tonemill.operators.lemmas import Lemmatizer
from tonemill.operators.opinions import classify_phrases, count_phrases_for
from tonemill.operators.phrases import DEFAULT_LIMIT, get_top_phrases
from tonemill.operators.posts import filter_by_language
from tonemill.operators.topics import Topics
from tonemill.sources.scratch import materialize
from tonemill.sources.versions import UpdateId, IncrementalAggregateTable
from tonemill.streaming.runs import RETAINED_VERSIONS, StreamConfig

_CANDIDATES_PER_TOP_PHRASE = 100


def _sum_phrase_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("phrase", "n_words").agg(F.sum("n").alias("n"))


class TopPhraseTracker:
    """Tracks the top ``limit`` phrases by running count. ``order`` is the maximum n-gram length."""

    def __init__(
        self, spark: SparkSession, path: str, limit: int, order: int, watched: int
    ):
        self._counts = IncrementalAggregateTable(spark, f"{path}/counts", keep=2)
        self._watch_list = IncrementalAggregateTable(spark, f"{path}/watched", keep=2)
        self._limit = limit
        self._order = order
        self._watched = max(watched, limit)

    def add(self, update_id: UpdateId, counts: DataFrame) -> None:
        """Add the output of ``count_phrases``, skipping updates that were already applied."""
        counts = materialize(counts)
        self._counts.append(update_id, counts, _sum_phrase_counts, ngram=self._order)
        batch_counts_df = counts.withColumn("ceiling", lit(None).cast("bigint"))
        self._watch_list.merge(update_id, batch_counts_df, self._update)

    def read(self) -> DataFrame:
        return get_top_phrases(self._watch_list.read().drop("ceiling"), self._limit)

    def _update(self, df: DataFrame) -> DataFrame:
        """Compute the next candidate set from the previous one plus a batch's counts.

        Rows from the batch have a null ``ceiling``.
        """
        agg_exprs = F.sum("n").alias("n"), F.max("ceiling").alias("ceiling")
        merged_df = df.groupBy("phrase", "n_words").agg(*agg_exprs)
        is_candidate = col("ceiling").isNotNull()
        is_max_order = col("n_words") == self._order
        max_increase = zeroifnull(F.max(when(~is_candidate & is_max_order, col("n"))))
        (upper_bound,) = merged_df.agg(F.max("ceiling") + max_increase).first()
        if upper_bound is not None:
            candidates_df = materialize(
                merged_df.filter(is_candidate).withColumn(
                    "ceiling", _bigint_literal(upper_bound)
                )
            )
            if (
                candidates_df.filter(is_max_order & (col("n") > upper_bound)).count()
                >= self._limit
            ):
                return candidates_df
        ranked_df = materialize(
            get_top_phrases(self._counts.read(_sum_phrase_counts), self._watched + 1)
        )
        first_excluded = ranked_df.filter(
            is_max_order & (col("rank") > self._watched)
        ).first()
        candidates_df = ranked_df.filter(col("rank") <= self._watched).drop("rank")
        return candidates_df.withColumn(
            "ceiling", _bigint_literal(first_excluded.n if first_excluded else 0)
        )


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")


def track_opinions(
    posts: DataFrame,
    topics: Topics,
    lemmatizer: Lemmatizer,
    model_path: str,
    report_path: str,
    run: StreamConfig,
    limit: int = DEFAULT_LIMIT,
) -> StreamingQuery:
    """Maintain a report of the top phrases and their polarity in posts matching tracked keywords.

    The counts are exact. They are stored under the checkpoint directory, in a format that does not
    depend on the size of the model or the word lists.
    """
    spark = posts.sparkSession
    model = Classifier.load(spark, model_path)
    report_table = IncrementalAggregateTable(spark, report_path, RETAINED_VERSIONS)
    order = model.featurizer.order
    n_candidates = limit * _CANDIDATES_PER_TOP_PHRASE
    tracker = TopPhraseTracker(
        spark, f"{run.checkpoint}/phrases", limit, order, n_candidates
    )

    def process_batch(batch_df: DataFrame, update_id: UpdateId) -> None:
        words_df = lemmatizer.with_words(topics.tracked_posts(batch_df))
        tracker.add(update_id, count_phrases_for(model, words_df))
        report_table.replace(update_id, classify_phrases(tracker.read(), model))

    return run.start(filter_by_language(posts).select("lang", "text"), process_batch)


def read_opinions(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the latest output of ``track_opinions``."""
    return (
        IncrementalAggregateTable(spark, report_path)
        .read()
        .select("rank", "phrase", "n", "polarity")
    )
