"""Helpers for running NumPy kernels on bounded-size chunks inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.llm.frames import unique_column_name
from tonemill.sources.files import Location
from tonemill.sources.scratch import ScratchDirectory, new_scratch_path

# Approximate input size per kernel call. A single text larger than this is passed whole.
CHUNK_BYTES = 1 << 19

# Spark's default batch is 16 times as large, and both the JVM and Python hold several copies of it.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

TextKernel = Callable[[list[bytes]], Sequence[Sequence]]
BatchKernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and lower the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for name, source in _iter_source_files(resources.files("tonemill"), "tonemill"):
            zip_file.writestr(name, source)
    # Executors added later also fetch the zip file, so it must outlive the caller's scratch scope.
    with ScratchDirectory(spark).active():
        zip_path = Location(spark, new_scratch_path(spark, "package") + ".zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(
        zip_path.file_system.makeQualified(zip_path.hadoop_path).toString()
    )
    _prepared_contexts.add(spark.sparkContext)


def map_batches(df: DataFrame, kernel: BatchKernel, schema: str) -> DataFrame:
    """Prepare the workers and apply a kernel from this package with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def as_bytes(column: str) -> Column:
    """Cast a string or binary column to binary, replacing null with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into consecutive slices of about ``chunk_bytes``, keeping each text intact."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = run_starts((np.cumsum(lengths) - lengths) // chunk_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def with_kernel_columns(
    df: DataFrame,
    column: str,
    kernel: TextKernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``kernel`` from the bytes of ``column``.

    Only the input column is serialized to Python, and no shuffle is required.
    """
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch, chunk_bytes):
                results = zip(kernel(batch[chunk].to_pylist()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    kernel_udf = arrow_udf(apply_kernel, return_type).asNondeterministic()
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(result_col, kernel_udf(as_bytes(column)))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in parallel arrays."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def positions_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal rows."""
    starts = run_starts(*keys)
    return np.arange(len(keys[0])) - np.repeat(
        starts, np.diff(starts, append=len(keys[0]))
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )
