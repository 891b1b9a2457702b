"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They survive the loss of any executor. Each application works in a subfolder of its own making,
which is removed when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tonemill.sources.files import Location

_run_dirs: dict[str, str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonemill-"))
    return sc.getCheckpointDir()


def _get_run_dir(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _run_dirs:
        run_dir = Location(spark, scratch_root) / f"tonemill-{uuid.uuid4().hex}"
        run_dir.file_system.mkdirs(run_dir.hadoop_path)
        run_dir.file_system.deleteOnExit(run_dir.hadoop_path)
        _run_dirs[scratch_root] = run_dir.path
    return _run_dirs[scratch_root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path in the scratch folder that does not exist yet."""
    return f"{_current_scope.get() or _get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A scratch directory that is retained until closed, regardless of the enclosing scope."""

    def __init__(self, spark: SparkSession):
        self._folder = Location(
            spark, f"{_get_run_dir(spark)}/scope-{uuid.uuid4().hex}"
        )

    @contextmanager
    def active(self) -> Iterator[None]:
        """Use this directory for intermediate results written within the block."""
        token = _current_scope.set(self._folder.path)
        try:
            yield
        finally:
            _current_scope.reset(token)

    def close(self) -> None:
        """Delete the directory and its contents."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in long runs."""
    with closing(ScratchDirectory(spark)) as scratch_dir, scratch_dir.active():
        yield


def materialize(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, for reuse and to truncate lineage."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=list(partition_cols))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for the duration of the block, then delete its files."""
    with closing(ScratchDirectory(rows.sparkSession)) as scratch_dir:
        with scratch_dir.active():
            materialized_df = materialize(rows)
        yield materialized_df
