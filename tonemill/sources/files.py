"""Atomic directory writes on any file system that Spark can access.

The library never overwrites data. Output is written to a hidden staging directory next to its
target and then renamed, so an interrupted job leaves existing data intact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

DAY_PARTITION_PREFIX = "day="


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("A path is required, but none was given")
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.hadoop_path.getName()

    @property
    def parent(self) -> Location:
        qualified_path = self.file_system.makeQualified(self.hadoop_path)
        return Location(self.spark, qualified_path.getParent().toString())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the directory entries that start with ``prefix``."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, indent=1).encode())

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        self.file_system.mkdirs(target.parent.hadoop_path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop nests this directory inside it.
        if (target / self.name).exists():
            raise FileExistsError(
                f"{target.path} was written by another job at the same time"
            )


def require_output_paths(**paths: str | None) -> None:
    """Fail fast if a required output path is missing."""
    for purpose, path in paths.items():
        if not path:
            raise ValueError(f"The {purpose} folder is required, but none was given")


@contextmanager
def draft_folder(parent: Location) -> Iterator[Location]:
    """Yield a staging path that Spark's readers ignore, and delete anything left there on exit."""
    staging_dir = parent / f"_draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)


@contextmanager
def publishing(target: Location) -> Iterator[Location]:
    """Yield a staging directory and rename it to ``target`` if the block succeeds."""
    if target.exists():
        raise FileExistsError(f"{target.path} already exists")
    with draft_folder(target.parent) as staging_dir:
        yield staging_dir
        staging_dir.move_to(target)


def get_batch_dir(spark: SparkSession, table_path: str, name: str | None) -> Location:
    """Return a batch's directory within a table, generating a unique name if none is given."""
    return Location(spark, table_path) / f"batch={name or 'run-' + uuid.uuid4().hex}"


def append_batch(df: DataFrame, table_path: str, name: str | None = None) -> None:
    """Atomically append rows to a Parquet table as the subdirectory ``batch=<name>``.

    The write is skipped if the batch already exists, which makes replays idempotent. Without a
    name, every call appends.
    """
    target = get_batch_dir(df.sparkSession, table_path, name)
    if not target.exists():
        with publishing(target) as staging_dir:
            df.write.parquet(staging_dir.path)


def read_batches(
    spark: SparkSession, table_path: str, schema: str | None = None
) -> DataFrame:
    """Recursively read all Parquet files under a directory into one DataFrame."""
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(schema) if schema else reader).parquet(table_path)


def write_partitioned_by_day(
    df: DataFrame, day_col: Column, output_dir: Location, *sort_cols: str
) -> None:
    """Write Parquet partitioned by day, with each file sorted by ``sort_cols``.

    The rebalance hint lets Spark split a large day across tasks and write a small day as one file.
    """
    rebalanced_df = df.withColumn("day", day_col).hint("rebalance", "day")
    rebalanced_df.sortWithinPartitions("day", *sort_cols).write.partitionBy(
        "day"
    ).parquet(output_dir.path)


def collect_day_partitions(df: DataFrame, day_col: Column) -> set[str]:
    """Return the partition directory names that ``write_partitioned_by_day`` would create."""
    days = (
        df.select(day_col.alias("day")).distinct().selectExpr("string(day)").collect()
    )
    return {f"{DAY_PARTITION_PREFIX}{day}" for (day,) in days}
