"""Opinion mining jobs that read an archive and write reports or phrase counts."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.models.classifier import Classifier
from tonemill.operators.aspects import aspect_polarity
from tonemill.operators.incidents import find_incidents
from tonemill.operators.lemmas import Lemmatizer
from tonemill.operators.opinions import (
    classify_phrases,
    group_opinions,
    summarize_opinions,
)
from tonemill.operators.phrases import (
    DEFAULT_LIMIT,
    combine_dated_phrases,
    count_dated_phrases,
    get_top_phrases,
)
from tonemill.operators.topics import Topics, explode_topics
from tonemill.sources.archive import read_archive
from tonemill.sources.files import require_output_paths
from tonemill.sources.parquet import repartition_if_needed
from tonemill.sources.reports import write_opinion_report, write_table
from tonemill.sources.scratch import materialize
from tonemill.sources.versions import UpdateId, IncrementalAggregateTable


def summarize_archive(
    spark: SparkSession,
    archive_path: str,
    model_path: str,
    report_path: str,
    lemmatizer: Lemmatizer,
    topics: Topics | None = None,
    limit: int = DEFAULT_LIMIT,
    min_count: int = 1,
) -> DataFrame:
    """Write and return the archive's top phrases by polarity, per topic if ``topics`` is given.

    Stored labels are ignored because they apply to whole posts, not to individual phrases.
    """
    require_output_paths(report=report_path)
    model = Classifier.load(spark, model_path)
    archive_df = repartition_if_needed(
        read_archive(spark, archive_path).select("text"), archive_path
    )
    if topics is None:
        summary_df = summarize_opinions(
            lemmatizer.with_words(archive_df), model, limit, min_count
        )
    else:
        words_df = explode_topics(lemmatizer.with_words(topics.mentioning(archive_df)))
        summary_df = summarize_opinions(words_df, model, limit, min_count, by=["topic"])
    summary_df = materialize(summary_df)
    write_opinion_report(
        summary_df, report_path, by=None if topics is None else "topic"
    )
    return summary_df


def add_phrase_counts(
    table: IncrementalAggregateTable,
    batch_df: DataFrame,
    update_id: UpdateId,
    lemmatizer: Lemmatizer,
    max_n: int = 2,
) -> None:
    """Update the stored counts with phrases of up to ``max_n`` words from new archive rows.

    Already applied updates are skipped, and counts with a different n-gram order are rejected.
    """
    counts_df = count_dated_phrases(
        lemmatizer.with_words(batch_df.select("text", "dtm")), max_n
    )
    table.append(update_id, counts_df, combine_dated_phrases, ngram=max_n)


def read_phrase_counts(table: IncrementalAggregateTable) -> DataFrame:
    """Read the current counts accumulated by ``add_phrase_counts``."""
    return table.read(combine_dated_phrases)


def summarize_counts(
    table: IncrementalAggregateTable,
    model_path: str,
    report_path: str,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write an opinion report from stored phrase counts and return the classified phrases."""
    require_output_paths(report=report_path)
    counts_df = read_phrase_counts(table).select("phrase", "n_words", "n")
    model = Classifier.load(counts_df.sparkSession, model_path)
    classified_df = materialize(
        classify_phrases(get_top_phrases(counts_df, limit), model)
    )
    write_opinion_report(group_opinions(classified_df), report_path)
    return classified_df


def report_aspects(
    spark: SparkSession,
    archive_path: str,
    model_path: str,
    report_path: str,
    lemmatizer: Lemmatizer,
    topics: Topics,
) -> DataFrame:
    """Write and return aspect-level polarity for each topic; see ``aspects``."""
    require_output_paths(report=report_path)
    model = Classifier.load(spark, model_path)
    archive_df = repartition_if_needed(
        read_archive(spark, archive_path).select("text"), archive_path
    )
    return write_table(
        aspect_polarity(archive_df, topics, lemmatizer, model), report_path
    )


def report_incidents(
    spark: SparkSession,
    archive_path: str,
    report_path: str,
    lemmatizer: Lemmatizer,
    topics: Topics,
) -> DataFrame:
    """Write and return the complaint spikes detected in the archive; see ``incidents``."""
    require_output_paths(report=report_path)
    archive_df = repartition_if_needed(read_archive(spark, archive_path), archive_path)
    return write_table(find_incidents(archive_df, topics, lemmatizer), report_path)
