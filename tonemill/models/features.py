"""Text featurization. Its settings are saved with the model to prevent training-serving skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    inline_outer,
    lit,
    transform,
    zeroifnull,
)

from tonemill.functions import text as text_functions
from tonemill.functions.arrays import hash_bucket, ngrams, tally

DEFAULT_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Featurizer:
    """Converts text into n-gram features for a classifier.

    Attributes:
        stop_words: Words removed before n-grams are built, so n-grams span the gaps.
        order: Maximum n-gram length.
        buckets: Number of buckets for feature hashing, which fixes the model size regardless of the
            corpus. If ``None``, each term is its own feature.
        last_start: Last token position at which an n-gram may start.
        presplit: Whether the text is already cleaned, space-separated tokens, such as lemmas.
        binary: Whether to count each feature at most once per text.
    """

    stop_words: tuple[str, ...] = ()
    order: int = 2
    buckets: int | None = None
    last_start: int | None = None
    presplit: bool = False
    binary: bool = False

    def __post_init__(self):
        if self.order < 1 or (self.buckets is not None and self.buckets < 1):
            raise ValueError(
                "The n-gram order and the number of buckets must be at least 1"
            )
        object.__setattr__(self, "stop_words", tuple(self.stop_words))

    def tokens(self, text: Column) -> Column:
        """Tokenize the text into cleaned words and remove stop words."""
        if self.presplit:
            words = text_functions.extract_matches(text, text_functions.WORD)
        else:
            words = text_functions.tokens(text)
        return text_functions.remove_stop_words(words, self.stop_words)

    def terms(self, text: Column) -> Column:
        """Return the tokens, followed by their n-grams."""
        return ngrams(self.tokens(text), self.order, last_start=self.last_start)

    def features(self, text: Column) -> Column:
        """Map each term to a feature: its hash bucket, or the term itself if hashing is disabled."""
        terms = self.terms(text)
        if self.buckets:
            terms = transform(terms, lambda term: hash_bucket(term, self.buckets))
        return array_distinct(terms) if self.binary else terms

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``features`` column."""
        return df.withColumn("features", self.features(col("text"))).drop("text")

    def sparse_counts(self, text: Column) -> Column:
        """Return a struct of the distinct features (``items``), ascending, and their ``counts``."""
        return tally(self.features(text))

    def term_frequencies(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per distinct ``term`` in each ``text``, with its term frequency ``tf``.

        A text without terms produces one row with an empty term and a count of 0.
        """
        term_counts = df.select(*keep, tally(self.terms(col("text"))).alias("tallied"))
        pairs = inline_outer(arrays_zip("tallied.items", "tallied.counts")).alias(
            "term", "tf"
        )
        return term_counts.select(*keep, pairs).select(
            *keep,
            coalesce("term", lit("")).alias("term"),
            zeroifnull("tf").cast("bigint").alias("tf"),
        )
