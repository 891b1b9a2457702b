"""Shared test helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EPOCH = datetime(2024, 3, 4, tzinfo=UTC)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``EPOCH``, the start of all test timelines."""
    return EPOCH + timedelta(seconds=seconds, **timedelta_kwargs)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_shuffle_write_total(spark: SparkSession, unit: str) -> int:
    """Return a local session's cumulative shuffle write, in ``Bytes`` or ``Records``."""
    executor = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    return executor.metricRegistry().counter(f"shuffle{unit}Written").getCount()


def to_arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    """Convert tuples to an Arrow table using a Spark DDL schema."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def stored(folder: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table from ``folder`` as a list of dicts."""
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _order(value) -> tuple:
    if isinstance(value, list | tuple):
        non_float_keys = [_order(item) for item in value if not isinstance(item, float)]
        return (
            1,
            non_float_keys,
            [_order(item) for item in value if isinstance(item, float)],
        )
    if value is None or value != value:
        return (0,)
    return (
        1,
        type(value).__name__,
        round(value, 7) if isinstance(value, float) else value,
    )


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_order)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected``, ignoring order and allowing floating-point error."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row!r:.500}, wanted {expected_row!r:.500}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def assert_matches_sql(actual: DataFrame, statement: str, folder: str | Path) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(statement, folder)
    assert [(f.name, _normalize_type(f.type)) for f in actual_table.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected_table.schema
    ]
    assert_rows(actual_table, to_sorted_rows(expected_table))
