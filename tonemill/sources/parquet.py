"""Batch and streaming Parquet reads, with enough parallelism for expensive per-row processing."""

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tonemill.sources.files import Location

# On-disk bytes of text that justify a separate task. Spark's minimum split size is much larger.
_BYTES_PER_TASK = 128 << 10
_MIN_SPLIT_BYTES = 4 << 20
_BATCH_BYTES_PER_CORE = 256 << 20


def get_batch_limit_options(
    spark: SparkSession, max_files: int | None = None
) -> dict[str, int]:
    """Return stream options that cap micro-batch size. The default cap scales with the cluster."""
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {
        "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
        * _BATCH_BYTES_PER_CORE
    }


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory."""
    reader = spark.readStream.schema(schema).options(
        **get_batch_limit_options(spark, files_per_batch)
    )
    source = Location(spark, path)
    if source.file_system.isFile(source.hadoop_path):
        # Spark only streams from directories and globs, so express the file name as a glob.
        source = source.parent / f"{{{source.name}}}"
    return reader.parquet(source.path)


def _iter_data_files(source: Location) -> Iterator:
    """Recursively yield the ``FileStatus`` of each file Spark would read. Globs yield nothing."""
    if not source.exists():
        return
    root = source.file_system.makeQualified(source.hadoop_path).toString()
    files = source.file_system.listFiles(source.hadoop_path, True)
    while files.hasNext():
        status = files.next()
        if not re.search("/[_.]", status.getPath().toString().removeprefix(root)):
            yield status


def _count_row_groups(source: Location, status) -> int:
    jvm = source.spark._jvm
    hadoop_conf = source.file_system.getConf()
    input_file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromStatus(
        status, hadoop_conf
    )
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(input_file)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition data read from ``path`` if too few row groups would leave most cores idle.

    A table with at least one file per core, which includes any large table, is returned unchanged.
    """
    source = Location(df.sparkSession, path)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    total_bytes = n_scan_tasks = 0
    for status in _iter_data_files(source):
        total_bytes += status.getLen()
        n_splits = math.ceil(status.getLen() / _MIN_SPLIT_BYTES)
        n_scan_tasks += (
            n_splits
            if n_splits <= 2
            else min(n_splits, _count_row_groups(source, status))
        )
        if 2 * n_scan_tasks > n_cores:
            return df
    n_partitions = min(n_cores, total_bytes // _BYTES_PER_TASK)
    return (
        df.repartition(n_partitions) if n_partitions >= 2 * max(n_scan_tasks, 1) else df
    )
