"""Archive maintenance. Each job writes a new archive and leaves the source unchanged.

The target directory is published only once complete, so an interrupted job changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, when

from tonemill import schemas
from tonemill.functions.text import is_non_empty
from tonemill.models.classifier import Classifier
from tonemill.operators.frames import first_row_by
from tonemill.operators.lookups import join_lookup
from tonemill.operators.notices import (
    apply_notices,
    has_required_ids,
    filter_removal_notices,
)
from tonemill.operators.posts import deduplicate_posts
from tonemill.operators.topics import Topics
from tonemill.sources.archive import append_records, full_records, read_archive
from tonemill.sources.files import (
    Location,
    append_batch,
    publishing,
    read_batches,
    require_output_paths,
)
from tonemill.sources.parquet import repartition_if_needed
from tonemill.sources.scratch import materialize, scratch_scope


def backfill_archive(
    posts_df: DataFrame,
    topics: Topics,
    model_path: str,
    source_path: str,
    target_path: str,
) -> DataFrame:
    """Upsert stored posts that match tracked topics into an archive and return the result.

    A post's first delivery replaces all archived rows with its id, so reruns add no duplicates. The
    extra ``outcome`` column marks each row as 'kept', 'updated' or 'inserted'.
    """
    spark = posts_df.sparkSession
    model = Classifier.load(spark, model_path)
    archive_df = read_archive(spark, source_path)
    archived_ids_df = archive_df.select(
        "post_id", lit("updated").alias("outcome")
    ).distinct()
    # Deduplication has already partitioned the posts by the join key.
    incoming_df = deduplicate_posts(topics.tracked_posts(posts_df)).join(
        archived_ids_df, "post_id", "left"
    )
    with publishing(Location(spark, target_path)) as staging:
        upserts_df = full_records(
            model.score(incoming_df.fillna({"outcome": "inserted"})), "outcome"
        )
        append_records(upserts_df, staging.path)
        upserted_ids_df = read_archive(spark, staging.path).select("post_id")
        unchanged_df = join_lookup(
            archive_df, upserted_ids_df, ["post_id"], "left_anti"
        )
        append_records(unchanged_df.withColumn("outcome", lit("kept")), staging.path)
    return read_batches(spark, target_path, f"{schemas.ARCHIVE_SCHEMA}, outcome string")


def rescore_archive(
    spark: SparkSession, model_path: str, source_path: str, target_path: str
) -> DataFrame:
    """Relabel an archive with a model and return row counts for each label transition.

    Rows with empty text keep their label. The extra ``old_label`` column holds the previous label.
    """
    model = Classifier.load(spark, model_path)
    with publishing(Location(spark, target_path)) as staging:
        archive_df = repartition_if_needed(
            read_archive(spark, source_path), source_path
        )
        text = col("text")
        new_label = coalesce(
            when(is_non_empty(text), col("prediction").cast("double")), "label"
        )
        scored_df = model.predict(archive_df, model.featurizer.features(text))
        relabeled_df = scored_df.withColumns(
            {"old_label": col("label"), "label": new_label}
        )
        append_records(
            relabeled_df.select(*archive_df.columns, "old_label"), staging.path
        )

    labels_df = read_batches(spark, target_path, "old_label double, label double")
    transitions_df = (
        labels_df.groupBy("old_label", "label")
        .count()
        .toDF("old_label", "new_label", "n")
    )
    return transitions_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("old_label"))
    )


def compact_archive(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Rewrite an archive, deduplicated by post id and partitioned by day, and return it.

    Rows with a timestamp take precedence. Posts with no timestamp go to a separate partition.
    """
    order_by = [asc_nulls_last(name) for name in ("dtm", "label", "text", "loc")]
    deduplicated_df = first_row_by(
        read_archive(spark, source_path), ["post_id"], order_by
    )
    with publishing(Location(spark, target_path)) as staging:
        append_records(deduplicated_df, staging.path)
    return (
        spark.read.schema(f"{schemas.ARCHIVE_SCHEMA}, day date")
        .parquet(target_path)
        .drop("batch")
    )


def apply_deletion_notices(
    notices_df: DataFrame,
    authors_df: DataFrame,
    source_path: str,
    target_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Rewrite an archive without deleted posts and withdrawn locations, and return it.

    The data is physically absent from the new archive, but stays in the source until its owner
    deletes it. Notices missing a required id are written to ``quarantine_path``.
    """
    spark = notices_df.sparkSession
    require_output_paths(quarantine=quarantine_path)
    with scratch_scope(spark), publishing(Location(spark, target_path)) as staging:
        removals_df = materialize(filter_removal_notices(notices_df))
        append_records(
            apply_notices(read_archive(spark, source_path), removals_df, authors_df),
            staging.path,
        )
        append_batch(removals_df.filter(~has_required_ids()), quarantine_path)
    return read_archive(spark, target_path)
