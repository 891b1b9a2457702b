"""Batch job that scores followed authors' posts and writes a report and archive rows."""

from pyspark.sql import DataFrame

from tonemill.models.classifier import Classifier
from tonemill.operators.captures import Captures
from tonemill.sources.archive import append_records, to_short_records
from tonemill.sources.files import append_batch, require_output_paths
from tonemill.sources.reports import prediction_report
from tonemill.sources.scratch import materialize


def score_authors(
    posts_df: DataFrame,
    captures: Captures,
    model_path: str,
    archive_path: str,
    report_path: str | None = None,
) -> DataFrame:
    """Score posts created within capture windows, archive them and return the report.

    Every run appends, preserving existing rows. The report is also written if ``report_path`` is set.
    """
    require_output_paths(archive=archive_path)
    model = Classifier.load(posts_df.sparkSession, model_path)
    captured_df = captures.caught(
        posts_df.select("post_id", "author_id", "created_at", "text")
    )
    scored_df = materialize(model.score(captured_df.select("post_id", "text")))
    report_df = prediction_report(scored_df)
    if report_path:
        append_batch(report_df, report_path)
    append_records(to_short_records(scored_df), archive_path)
    return report_df
