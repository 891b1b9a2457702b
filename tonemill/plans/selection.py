"""Queries for reading, filtering and projecting input data."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.examples import examples, union_sources
from tonemill.operators.posts import filter_by_language, filter_nonempty_text
from tonemill.plans.inputs import Inputs
from tonemill.sources.archive import read_archive
from tonemill.sources.corpus import screen_corpus


def scan_labeled_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each corpus line's label and text, or its rejection reason. Quarantine invalid lines."""
    inputs = Inputs(spark, folder, output)
    parsed_lines = screen_corpus(
        inputs.texts("corpus_lines"), inputs.output("quarantine")
    )
    return parsed_lines.select("line_id", "file_name", "status", "label", "text")


def scan_scored_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read post IDs and text from the archive; opinion mining only needs the text."""
    archive = read_archive(spark, Inputs(spark, folder).path("scored_archive"))
    return archive.select("post_id", "text")


def filter_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts that the feed tagged as English."""
    return filter_by_language(Inputs(spark, folder).read("posts"))


def filter_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """Return posts with non-empty text, including whitespace-only text."""
    return filter_nonempty_text(Inputs(spark, folder).read("posts"))


def project_post_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Select the post columns retained during scoring: ID, text, timestamp and location."""
    return (
        Inputs(spark, folder)
        .read("posts")
        .select("post_id", "text", "created_at", "lat", "lon")
    )


def filter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return English posts that mention a tracked keyword, with their matching topics."""
    inputs = Inputs(spark, folder)
    tracked_posts = inputs.topics.tracked_posts(inputs.texts("posts"))
    return tracked_posts.select("post_id", "created_at", "lat", "lon", "text", "topics")


def capture_author(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the posts in each author capture request's 90-second window."""
    inputs = Inputs(spark, folder)
    return inputs.captures.summarize(inputs.read("posts"))


def union_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Union the training and test examples for refitting the model."""
    inputs = Inputs(spark, folder)
    combined_posts = union_sources(
        inputs.read("train_posts"), inputs.read("test_posts")
    )
    return examples(combined_posts).select("source", "row_id", "label", "text")
