"""Queries for phrase mining, opinion summaries and theme discovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tonemill.functions.labels import decode_label
from tonemill.jobs.opinions import summarize_archive
from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.operators import mining, opinions, phrases, sketches
from tonemill.operators.polarity import filter_known_labels
from tonemill.operators.posts import filter_by_language
from tonemill.operators.themes import discover_themes
from tonemill.plans.inputs import Inputs
from tonemill.sources.reports import write_opinion_report


def phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lemmatized unigrams and bigrams in the archive."""
    return phrases.count_phrases(Inputs(spark, folder).archive_words)


def filter_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bigrams that occur more than once in the archive."""
    return phrases.filter_phrases(
        phrase_counts(spark, folder), min_count=2, min_words=2
    )


def phrases_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return all archive phrases sorted by descending frequency."""
    return phrase_counts(spark, folder).orderBy(*phrases.order_by_count())


def phrases_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return all archive phrases sorted by descending length, then frequency."""
    return phrase_counts(spark, folder).orderBy(*phrases.order_by_length())


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each archive phrase by frequency and, separately, by length then frequency."""
    return phrases.rank_phrases(phrase_counts(spark, folder))


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 phrases in English posts, without lemmatization."""
    inputs = Inputs(spark, folder)
    tokenized = inputs.english_posts.select(
        inputs.featurizer().tokens(col("text")).alias("words")
    )
    return phrases.get_top_phrases(phrases.count_phrases(tokenized))


def classify_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the polarity of each recurring bigram in the archive."""
    inputs = Inputs(spark, folder)
    bigram_counts = phrases.count_phrases(inputs.archive_words, shortest=2)
    recurring_bigrams = phrases.filter_phrases(bigram_counts, min_count=2).select(
        "phrase", "n"
    )
    return opinions.classify_phrases(recurring_bigrams, inputs.model)


def group_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Group the archive's top 20 phrases by polarity and sum their counts."""
    inputs = Inputs(spark, folder)
    return opinions.summarize_opinions(inputs.archive_words, inputs.model)


def sink_opinion_text(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the archive's opinion summary as text, and read its lines back."""
    report_path = Inputs(spark, folder, output).output("opinions")
    write_opinion_report(group_opinions(spark, folder), report_path)
    return spark.read.text(report_path).toDF("line")


def opinion_summary_lemma_model(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize opinions with a model trained on lemmas, so its vocabulary matches mined phrases."""
    inputs = Inputs(spark, folder)
    lemmatized = inputs.lemmatizer.with_words(inputs.train_examples)
    examples = lemmatized.select("label", array_join("words", " ").alias("text"))
    model = NaiveBayes.fit(examples, Featurizer(presplit=True))
    return opinions.summarize_opinions(inputs.archive_words, model).select(
        "polarity", "phrases"
    )


def opinions_by_topic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Summarize opinions per tracked topic and write a text report for each."""
    inputs = Inputs(spark, folder, output)
    archive_path = inputs.path("scored_archive")
    report_path = inputs.output("opinions")
    return summarize_archive(
        spark,
        archive_path,
        inputs.saved_model(),
        report_path,
        inputs.lemmatizer,
        inputs.topics,
    )


def phrases_by_stored_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top bigrams for each polarity label stored in the archive."""
    return mining.top_phrases_by_label(
        filter_known_labels(Inputs(spark, folder).archive_words)
    )


def phrase_example_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most recent posts containing each top phrase."""
    return mining.get_example_posts(Inputs(spark, folder).archive_words)


def trending_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's fastest-growing bigrams relative to the previous seven days."""
    return mining.trending_phrases(Inputs(spark, folder).archive_words)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bigram lift: observed frequency divided by that expected for independent words."""
    return mining.find_collocations(Inputs(spark, folder).archive_words)


def grow_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Mine phrases of up to eight words that occur in many archived posts."""
    return mining.mine_frequent_phrases(Inputs(spark, folder).archive_words)


def sentence_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count recurring bigrams and trigrams within the sentences of English documents."""
    inputs = Inputs(spark, folder)
    documents = inputs.lemmatizer.with_sentence_words(
        filter_by_language(inputs.texts("documents"))
    )
    counts = phrases.count_document_phrases(documents, order=3, shortest=2)
    return phrases.filter_phrases(counts, min_count=2)


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Use a sketch to find bigrams with a relative frequency of at least 1/2000 in English posts."""
    inputs = Inputs(spark, folder)
    lemmatized = inputs.lemmatizer.with_words(inputs.english_posts)
    bigrams = phrases.explode_phrases(lemmatized, shortest=2)
    return sketches.approx_frequent_items(bigrams, "phrase", one_in=2000)


def opinion_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Discover themes in archived posts, with their typical phrases and polarity distribution."""
    inputs = Inputs(spark, folder)
    lemmatized = inputs.lemmatizer.with_sentence_words(inputs.texts("scored_archive"))
    return discover_themes(lemmatized.withColumn("label", decode_label(col("label"))))
