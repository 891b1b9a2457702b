"""Format and write human-readable reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from tonemill.functions.labels import PROBABILITY_COLUMNS, label_name
from tonemill.functions.text import folder_name
from tonemill.sources.files import Location, publishing


def format_probabilities() -> list[Column]:
    """Return the three probability columns rounded to two decimal places."""
    return [F.round(name, 2).alias(name) for name in PROBABILITY_COLUMNS]


def prediction_report(scored: DataFrame) -> DataFrame:
    """Return each scored post with its polarity name and probabilities rounded to two decimals."""
    polarity = label_name(col("prediction")).alias("polarity")
    return scored.select("post_id", "text", polarity, *format_probabilities())


def write_opinion_report(
    summary_df: DataFrame, output_path: str, by: str | None = None
) -> None:
    """Write a text report to a new directory, with a header line and a phrase line per polarity.

    If ``by`` is set, the output is partitioned by that column. Each report has at most three
    entries and is written as a single file.
    """
    entry_col = concat_ws("\n", "polarity", "phrases").alias("entry")
    with publishing(Location(summary_df.sparkSession, output_path)) as staging_dir:
        if by is None:
            summary_df.select(entry_col).coalesce(1).sortWithinPartitions(
                "entry"
            ).write.text(staging_dir.path)
        else:
            reports_df = summary_df.select(
                folder_name(col(by)).alias(by), entry_col
            ).repartition(by)
            reports_df.sortWithinPartitions(by, "entry").write.partitionBy(by).text(
                staging_dir.path
            )


def write_table(report_df: DataFrame, output_path: str) -> DataFrame:
    """Write a report as a new Parquet table and return a DataFrame that reads from it."""
    with publishing(Location(report_df.sparkSession, output_path)) as staging_dir:
        report_df.write.parquet(staging_dir.path)
    return report_df.sparkSession.read.schema(report_df.schema).parquet(output_path)
