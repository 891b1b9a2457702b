from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import at, to_sorted_rows, settings
from tonemill.functions.times import utc_day
from tonemill.sources.files import Location, append_batch, publishing, read_batches
from tonemill.sources.scratch import materialize, new_scratch_path, scratch_scope
from tonemill.sources.versions import UpdateId, IncrementalAggregateTable

EVENTS_SCHEMA = "time timestamp, n bigint"


def add_up(events):
    return events.groupBy("time").agg(F.sum("n").alias("n"))


def names(directory: Path) -> list[str]:
    return sorted(path.name for path in directory.iterdir() if path.is_dir())


def test_failed_write_removes_staging_directory(spark, tmp_path):
    with pytest.raises(KeyError), publishing(
        Location(spark, str(tmp_path / "out"))
    ) as staging:
        spark.range(3).write.parquet(staging.path)
        raise KeyError
    assert names(tmp_path) == []


def test_publish_fails_if_concurrent_writer_commits_first(spark, tmp_path):
    target = Location(spark, str(tmp_path / "out"))
    with pytest.raises(FileExistsError), publishing(target) as staging:
        spark.range(3).write.parquet(staging.path)
        spark.range(1).write.parquet(target.path)
    assert to_sorted_rows(read_batches(spark, target.path)) == [(0,)]


def test_named_appends_are_idempotent_and_reads_ignore_staging_data(spark, tmp_path):
    for batch_name in ("a", "a", None, None):
        append_batch(spark.range(1), str(tmp_path), batch_name)
    spark.range(5).write.parquet(str(tmp_path / "_draft-of-a-killed-job"))
    assert read_batches(spark, str(tmp_path)).count() == 3
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_merge_skips_replayed_updates(spark, table, tmp_path):
    for update_id in (
        UpdateId("a", 0),
        UpdateId("b", 0),
        UpdateId("a", 1),
        UpdateId("a", 0),
        UpdateId("b", 0),
    ):
        IncrementalAggregateTable(spark, str(tmp_path)).merge(
            update_id, table([(at(0), 1)], EVENTS_SCHEMA), add_up
        )
    assert to_sorted_rows(IncrementalAggregateTable(spark, str(tmp_path)).read()) == [
        (at(0), 3)
    ]


def test_merge_days_rewrites_only_affected_partitions(spark, table, tmp_path):
    def merge_batch(
        agg_table: IncrementalAggregateTable, batch_id: int, *days: int
    ) -> None:
        events = table([(at(days=day), 1) for day in days], EVENTS_SCHEMA)
        agg_table.merge_days(
            UpdateId("s", batch_id), events, add_up, utc_day(col("time"))
        )

    merge_batch(IncrementalAggregateTable(spark, str(tmp_path)), 0)
    agg_table = IncrementalAggregateTable(spark, str(tmp_path), keep=1)
    assert to_sorted_rows(agg_table.read()) == []
    for batch_id, days in enumerate([(0, 1), (1,), (1, 2), ()], start=1):
        merge_batch(agg_table, batch_id, *days)
    assert to_sorted_rows(agg_table.read()) == [
        (at(0), 1),
        (at(days=1), 3),
        (at(days=2), 1),
    ]
    assert names(tmp_path / "version=4") == ["day=2024-03-05", "day=2024-03-06"]
    # Versions 1 and 3 are both superseded, but version 1 is retained because another run wrote it.
    assert names(tmp_path) == ["version=1", "version=2", "version=4", "version=5"]


def test_scratch_tables_use_checkpoint_dir_and_scope_removes_only_its_own(
    spark, tmp_path
):
    (tmp_path / "someone-elses.txt").touch()
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    with settings(spark, {reject_core_confs_key: False}), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        unscoped_df = materialize(spark.range(0, 3, 1, 1))
        with scratch_scope(spark):
            materialize(spark.range(0, 3, 1, 1))
            assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert unscoped_df.count() == 3
    assert (tmp_path / "someone-elses.txt").exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")
