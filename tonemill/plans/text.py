"""Text preprocessing steps, from raw text to terms and lemmas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tonemill.functions import arrays, text
from tonemill.operators import posts
from tonemill.plans.inputs import Inputs


def _select_from_posts(spark: SparkSession, folder: str, result: Column) -> DataFrame:
    return Inputs(spark, folder).texts("posts").select("post_id", result)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and lowercase each post."""
    return _select_from_posts(spark, folder, text.normalize(col("text")).alias("text"))


def strip_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each post and remove email addresses."""
    return _select_from_posts(
        spark, folder, text.strip_emails(text.lower(col("text"))).alias("text")
    )


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each post and remove URLs and bare hostnames."""
    return _select_from_posts(
        spark, folder, text.strip_links(text.lower(col("text"))).alias("text")
    )


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the punctuation removal step of text cleaning to each post."""
    return _select_from_posts(
        spark, folder, text.strip_punctuation(col("text")).alias("text")
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each post and remove emails, URLs and punctuation. Empty results become null."""
    return _select_from_posts(spark, folder, text.clean(col("text")).alias("cleaned"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Split each post into classifier ``tokens`` and ``words`` (tokens split on apostrophes)."""
    posts_df = posts.filter_nonempty_text(Inputs(spark, folder).texts("posts"))
    tokens_df = posts_df.select("post_id", text.tokens(col("text")).alias("tokens"))
    return tokens_df.withColumn(
        "words", text.extract_matches(array_join("tokens", " "), text.WORD)
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove stop words from each post's tokens, preserving order and duplicates."""
    inputs = Inputs(spark, folder)
    tokens = inputs.featurizer().tokens(col("text"))
    return posts.filter_nonempty_text(inputs.texts("posts")).select(
        "post_id", tokens.alias("tokens")
    )


def extract_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each post's classifier terms: unigrams followed by bigrams."""
    inputs = Inputs(spark, folder)
    terms = inputs.featurizer().terms(col("text"))
    return posts.filter_nonempty_text(inputs.texts("posts")).select(
        "post_id", terms.alias("terms")
    )


def ngrams(spark: SparkSession, folder: str, order: int = 3) -> DataFrame:
    """Return each post's n-grams up to ``order``, with and without a start position limit."""
    inputs = Inputs(spark, folder)
    tokens = inputs.featurizer().tokens(col("text"))
    tokens_df = posts.filter_nonempty_text(inputs.texts("posts")).select(
        "post_id", tokens.alias("tokens")
    )
    return tokens_df.select(
        "post_id",
        arrays.ngrams(col("tokens"), order).alias("grams"),
        arrays.ngrams(col("tokens"), order, last_start=order).alias("leading_grams"),
    )


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Split each document into numbered sentences."""
    return posts.split_sentences(Inputs(spark, folder).texts("documents"), ["doc_id"])


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatize each archived post by dictionary lookup and remove stop words."""
    inputs = Inputs(spark, folder)
    return inputs.lemmatizer.with_lemmas(inputs.texts("scored_archive")).select(
        "post_id", "lemmas"
    )


def lemmatize_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``lemmatize``, but use part of speech and also handle out-of-vocabulary words."""
    inputs = Inputs(spark, folder)
    archive_df = inputs.texts("scored_archive").select("post_id", "text")
    return inputs.context_lemmatizer.with_lemmas(archive_df).select("post_id", "lemmas")
