"""Filter and deduplicate posts, and split them into sentences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tonemill.functions import text
from tonemill.operators.frames import first_row_by

ENGLISH = ("en",)


def filter_by_language(
    posts: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Keep rows whose ``lang`` tag exactly matches one of ``languages``."""
    return posts.filter(col("lang").isin(*languages))


def filter_nonempty_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop rows with null or empty text."""
    return df.filter(text.is_non_empty(col(column)))


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate on ``post_id``, keeping the row with the earliest ``received_at``."""
    return first_row_by(posts, ["post_id"], ["received_at"])


def split_sentences(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``text`` into one row per ``sentence``, with a 1-based ``sentence_no``."""
    exploded = df.select(*keep, posexplode(text.sentences(col("text"))))
    return exploded.select(
        *keep,
        (col("pos") + 1).alias("sentence_no"),
        text.trim(col("col")).alias("sentence")
    )
