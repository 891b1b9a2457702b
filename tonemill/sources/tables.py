"""Read input tables from a directory with one ``<table>.parquet`` per dataset."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tonemill import schemas
from tonemill.sources.parquet import read_parquet_stream, repartition_if_needed
from tonemill.sources.word_lists import collect_stop_words

SCHEMAS = {
    "posts": schemas.POSTS,
    "feed_lines": schemas.FEED_LINES_SCHEMA,
    "author_captures": schemas.CAPTURES_SCHEMA,
    "train_posts": schemas.LABELED_POSTS_SCHEMA,
    "test_posts": schemas.LABELED_POSTS_SCHEMA,
    "corpus_lines": schemas.CORPUS_LINES_SCHEMA,
    "scored_archive": schemas.ARCHIVE_SCHEMA,
    "archive_authors": schemas.ARCHIVE_AUTHORS_SCHEMA,
    "feed_notices": schemas.FEED_NOTICES_SCHEMA,
    "documents": schemas.DOCUMENTS_SCHEMA,
    "tracked_keywords": schemas.KEYWORDS_SCHEMA,
    "stop_words": schemas.STOP_WORDS_SCHEMA,
    "lemma_forms": schemas.LEMMA_FORMS_SCHEMA,
}


class TableReader:
    """Reads the tables in a directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table without repartitioning."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def texts(self, name: str) -> DataFrame:
        """Read the table, repartitioning if needed to parallelize text processing."""
        return repartition_if_needed(self.read(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream."""
        path = self.path(name)
        return repartition_if_needed(
            read_parquet_stream(self.spark, path, SCHEMAS[name]), path
        )

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        return collect_stop_words(self.read("stop_words"))
