"""Select valid labelled examples for model training and evaluation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tonemill.functions.labels import LABEL_CODES, decode_label
from tonemill.functions.text import is_non_empty

OK = "ok"
BAD_LABEL = "bad_label"
EMPTY_TEXT = "empty_text"


def example_status(label: Column, text: Column) -> Column:
    """Validate a decoded label and text, returning 'ok' or the rejection reason."""
    return (
        when(label.isNull(), BAD_LABEL)
        .when(~is_non_empty(text), EMPTY_TEXT)
        .otherwise(OK)
    )


def examples(
    rows: DataFrame, label_codes: Mapping[int, int] = LABEL_CODES
) -> DataFrame:
    """Return rows with non-empty text and a known ``label``, decoded. Duplicates are kept."""
    valid_rows = rows.filter(
        col("label").isin(*label_codes) & is_non_empty(col("text"))
    )
    return valid_rows.withColumn("label", decode_label(col("label"), label_codes))


def rejected_examples(
    rows: DataFrame, label_codes: Mapping[int, int] = LABEL_CODES
) -> DataFrame:
    """Return the original rows that ``examples`` rejects, with the reason in ``status``."""
    status = example_status(decode_label(col("label"), label_codes), col("text"))
    return rows.withColumn("status", status).filter(col("status") != OK)


def union_sources(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both datasets, tagging each row with 'train' or 'test' in ``source``."""
    return train.withColumn("source", lit("train")).unionByName(
        test.withColumn("source", lit("test"))
    )
