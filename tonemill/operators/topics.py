"""Match text to tracked topics by keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    size,
    sort_array,
    trim,
)

from tonemill.functions import text
from tonemill.operators.frames import compute_once
from tonemill.operators.lookups import WordMap
from tonemill.operators.posts import ENGLISH, filter_by_language


class Topics:
    """A ``keyword`` to ``topic`` lookup with case-insensitive, whole-word matching.

    '#Name' and "name's" match the keyword 'name'; 'names' and 'name_fan' do not. The cost of a
    match does not depend on the number of keywords.
    """

    def __init__(self, keywords: DataFrame):
        by_word = keywords.groupBy(text.lower(trim("keyword")).alias("word"))
        self.keywords = WordMap(by_word.agg(collect_set("topic").alias("value")))

    def with_topics(self, df: DataFrame) -> DataFrame:
        """Add ``topics``, a sorted array of the distinct topics mentioned in the text."""
        words = text.extract_matches(text.lower(col("text")), text.WORD)
        word_topics = self.keywords.translate(df, words, "topics")
        topics = sort_array(array_distinct(flatten(array_compact("topics"))))
        return compute_once(word_topics, "topics", topics)

    def mentioning(self, df: DataFrame) -> DataFrame:
        """Add ``topics`` and keep rows that mention at least one."""
        return self.with_topics(df).filter(size("topics") > 0)

    def by_topic(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and matched ``topic``."""
        return explode_topics(self.mentioning(df))

    def tracked_posts(
        self, posts: DataFrame, languages: Sequence[str] = ENGLISH
    ) -> DataFrame:
        """Apply the keyword stream's filter: keep posts in ``languages`` that mention a topic."""
        return self.mentioning(filter_by_language(posts, languages))


def explode_topics(df: DataFrame) -> DataFrame:
    """Explode ``topics`` into one row per ``topic``."""
    return df.withColumn("topic", explode("topics")).drop("topics")
