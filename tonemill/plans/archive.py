"""Queries for archive maintenance and polarity analysis of stored labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.functions.labels import decode_label, label_heading
from tonemill.jobs import upkeep
from tonemill.operators import polarity
from tonemill.operators.frames import union_all
from tonemill.operators.notices import parse_notices
from tonemill.plans.inputs import Inputs


def archive_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill a copy of the archive by upserting stored posts on tracked topics."""
    inputs = Inputs(spark, folder, output)
    source = inputs.path("scored_archive")
    target = inputs.output("archive")
    return upkeep.backfill_archive(
        inputs.texts("posts"), inputs.topics, inputs.saved_model(), source, target
    )


def archive_rescore(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rescore a copy of the archive with a new model and summarize the label transitions."""
    inputs = Inputs(spark, folder, output)
    source = inputs.path("scored_archive")
    target = inputs.output("archive")
    return upkeep.rescore_archive(spark, inputs.saved_model(), source, target)


def archive_compact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the archive, deduplicated by post and partitioned by day."""
    inputs = Inputs(spark, folder, output)
    return upkeep.compact_archive(
        spark, inputs.path("scored_archive"), inputs.output("archive")
    )


def archive_apply_notices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply ``delete`` and ``scrub_geo`` notices from both feeds to a copy of the archive."""
    inputs = Inputs(spark, folder, output)
    notices = union_all(
        inputs.read("feed_notices"), parse_notices(inputs.texts("feed_lines"))
    )
    source = inputs.path("scored_archive")
    target = inputs.output("archive")
    return upkeep.apply_deletion_notices(
        notices,
        inputs.read("archive_authors"),
        source,
        target,
        inputs.output("unusable"),
    )


def label_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived label with its name, which is null for an unknown label."""
    name = label_heading(decode_label(col("label"))).alias("polarity")
    return Inputs(spark, folder).read("scored_archive").select("post_id", "label", name)


def topic_polarity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly label counts and net polarity of archived posts per tracked topic."""
    inputs = Inputs(spark, folder)
    labeled = polarity.filter_known_labels(inputs.texts("scored_archive"))
    return polarity.hourly_polarity(inputs.topics.by_topic(labeled))


def negative_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag hours when a topic's negative post count spikes above its trailing 24-hour mean."""
    return polarity.negative_spikes(topic_polarity_hourly(spark, folder))


def polarity_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Compute label counts and net polarity of archived posts per one-degree grid cell."""
    archive = Inputs(spark, folder).read("scored_archive")
    return polarity.polarity_by_place(polarity.filter_known_labels(archive))


def tag_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Count archived posts by label for each hashtag or account mention."""
    archive = Inputs(spark, folder).read("scored_archive")
    return polarity.polarity_by_tag(polarity.filter_known_labels(archive))
