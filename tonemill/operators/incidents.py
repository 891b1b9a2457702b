"""Detect incidents (consecutive hours with complaint spikes) and extract their key phrases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from tonemill.functions.arrays import ngrams
from tonemill.functions.fractions import exact_product
from tonemill.functions.labels import NEGATIVE
from tonemill.functions.times import HOUR, period_start
from tonemill.operators.frames import explode_items, top_rows_by
from tonemill.operators.lemmas import Lemmatizer
from tonemill.operators.lookups import join_lookup
from tonemill.operators.polarity import hourly_polarity, negative_spikes
from tonemill.operators.topics import Topics
from tonemill.sources.scratch import materialize

_INCIDENT_COLUMNS = ["topic", "started_at", "ended_at", "n_negative", "n_before"]


def _merge_consecutive_spikes(spikes: DataFrame) -> DataFrame:
    """Merge consecutive spike hours into one row. The sort sees at most one row per topic and hour."""
    epoch_seconds = unix_seconds("hour_start")
    row_number = F.row_number().over(Window.partitionBy("topic").orderBy("hour_start"))
    spike_hours = spikes.filter("is_spike").withColumn(
        "run", epoch_seconds - row_number.cast("long") * HOUR
    )
    runs = spike_hours.groupBy("topic", "run").agg(
        F.min("hour_start").alias("started_at"),
        timestamp_seconds(F.max(epoch_seconds) + HOUR).alias("ended_at"),
        F.sum("n_negative").alias("n_negative"),
        min_by("n_before", "hour_start").alias("n_before"),
    )
    return runs.drop("run")


def find_incidents(
    archive: DataFrame,
    topics: Topics,
    lemmatizer: Lemmatizer,
    lookback_hours: int = 24,
    n_phrases: int = 5,
) -> DataFrame:
    """Return each topic's incidents with their complaint count, baseline count and key phrases.

    Key phrases are the bigrams whose counts most exceed the baseline from the preceding
    ``lookback_hours``. Posts are joined to incidents on topic and hour, and only matching posts are
    lemmatized.
    """
    negative_posts = archive.filter((col("label") == NEGATIVE) & col("dtm").isNotNull())
    complaints = topics.by_topic(negative_posts.select("label", "dtm", "text"))
    incidents = materialize(
        _merge_consecutive_spikes(
            negative_spikes(hourly_polarity(complaints), lookback_hours)
        )
    )

    first_hour = unix_seconds("started_at")
    last_hour = unix_seconds("ended_at") - HOUR
    hours = sequence(first_hour - lookback_hours * HOUR, last_hour, lit(HOUR))
    # An hour falls in at most one incident and in the lookback windows of a few others.
    incidents_by_hour = materialize(
        incidents.withColumn("hour", explode(hours))
        .groupBy("topic", timestamp_seconds("hour").alias("hour_start"))
        .agg(collect_list(struct(*_INCIDENT_COLUMNS[1:])).alias("incidents"))
    )
    bucketed = complaints.withColumn("hour_start", period_start(col("dtm"), HOUR))
    lemmatized = lemmatizer.with_words(
        join_lookup(bucketed, incidents_by_hour, ["topic", "hour_start"])
    )
    incident_posts = lemmatized.select("topic", "dtm", "words", inline("incidents"))
    bigrams = array_distinct(ngrams(col("words"), 2, 2))
    in_incident = col("dtm") >= col("started_at")
    counts = (
        explode_items(incident_posts, bigrams, "phrase", [*_INCIDENT_COLUMNS, "dtm"])
        .groupBy(*_INCIDENT_COLUMNS, "phrase")
        .agg(
            count_if(in_incident).alias("during"),
            count_if(~in_incident).alias("before"),
        )
    )

    # Scale the excess by n_before so that it is an integer and compares exactly.
    scaled_count = exact_product(col("during"), greatest("n_before", lit(1)))
    excess = scaled_count - exact_product(col("before"), col("n_negative"))
    above_baseline = counts.withColumn("excess", excess).filter(col("excess") > 0)
    top_phrases = top_rows_by(
        above_baseline, _INCIDENT_COLUMNS[:2], [desc("excess"), "phrase"], n_phrases
    )
    ranked_phrases = sort_array(collect_list(struct("rank", "phrase")))["phrase"]
    incident_phrases = top_phrases.groupBy(*_INCIDENT_COLUMNS[:2]).agg(
        ranked_phrases.alias("phrases")
    )
    enriched = incidents.join(incident_phrases, _INCIDENT_COLUMNS[:2], "left")
    return enriched.withColumn("phrases", coalesce("phrases", array()))
