"""Dictionary-based lemmatization."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, transform, when

from tonemill.functions import text
from tonemill.operators.lookups import WordMap


class Lemmatizer:
    """Lemmatizer backed by a table that maps each unique ``form`` to its ``lemma``.

    Stop words are matched after lemmatization: "don't" is kept as 'not', and 'was' is removed if
    'be' is a stop word.
    """

    def __init__(self, forms: DataFrame, stop_words: Collection[str] = ()):
        self._forms = forms.select("form", text.lower(col("lemma")).alias("lemma"))
        self._dropped = sorted({"", *stop_words} - {text.BREAK})

    @cached_property
    def dictionary(self) -> WordMap:
        return WordMap(self._forms.toDF("word", "value"))

    def _replace_tokens(self, df: DataFrame, tokens: Column) -> DataFrame:
        lemmatized = self.dictionary.translate(
            df, tokens, "lemmas", lambda word, lemma: coalesce(lemma, word)
        )
        filtered_lemmas = text.remove_stop_words(col("lemmas"), self._dropped)
        return lemmatized.withColumn("lemmas", array_join(filtered_lemmas, " "))

    def with_lemmas(self, df: DataFrame) -> DataFrame:
        """Add ``lemmas``: the base forms of the cleaned ``text``, joined by single spaces."""
        return self._replace_tokens(df, text.tokens(col("text")))

    def with_words(self, df: DataFrame) -> DataFrame:
        """Add ``words``: the lemma array for phrase extraction, also split on apostrophes."""
        words = text.extract_matches(col("lemmas"), text.WORD)
        return self.with_lemmas(df).withColumn("words", words).drop("lemmas")

    def with_sentence_words(self, df: DataFrame) -> DataFrame:
        """Add dictionary-lemmatized ``words``, with a null after each sentence to end n-grams."""
        lemmatized = self._replace_tokens(df, text.tokens_with_breaks(col("text")))
        tokens = text.extract_matches(col("lemmas"), f"{text.WORD}|{text.BREAK}")
        words = transform(tokens, lambda token: when(token != text.BREAK, token))
        return lemmatized.withColumn("words", words).drop("lemmas")
