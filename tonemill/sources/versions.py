"""Versioned results, stored as immutable numbered directories.

Each version records which updates it contains, so an update that is replayed after a restart is
detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tonemill.operators.frames import union_all
from tonemill.sources.files import (
    DAY_PARTITION_PREFIX,
    Location,
    collect_day_partitions,
    publishing,
    write_partitioned_by_day,
)
from tonemill.sources.scratch import materialize

_VERSION_PREFIX = "version="
_METADATA_FILE = "_version.json"
_MIN_PARTS_TO_MERGE = 4

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UpdateId:
    """Identifies an update by its writer (``sender``) and an increasing per-writer number."""

    sender: str
    number: int = 0

    @property
    def name(self) -> str:
        return f"{self.sender}-{self.number:09d}"


@dataclass(frozen=True)
class Version:
    """Version metadata: its number, the last update applied per writer, and its data locations.

    ``days`` maps each day partition to the version that stores it. ``parts`` lists the number and
    size in bytes of each version whose rows make up this one, oldest first. ``settings`` holds the
    configuration used to produce the rows.
    """

    number: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    days: dict[str, int] = field(default_factory=dict)
    parts: list[list[int]] = field(default_factory=list)
    settings: dict[str, Any] = field(default_factory=dict)

    def contains(self, update_id: UpdateId) -> bool:
        return self.applied.get(update_id.sender, -1) >= update_id.number

    @property
    def part_numbers(self) -> list[int]:
        """The version numbers of the parts. A version that lists no parts is self-contained."""
        return [number for number, _ in self.parts] or [self.number] * (self.number > 0)

    @property
    def n_settled(self) -> int:
        """The number of oldest parts that the next update excludes from compaction.

        A part is compacted only once the total size of the newer parts reaches its own. The result
        is about twice as large, so each row is rewritten a logarithmic number of times.
        """
        sizes = [size for _, size in self.parts]
        start_indices = range(len(sizes) - _MIN_PARTS_TO_MERGE + 1)
        return next(
            (i for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])), len(sizes)
        )


def is_version_dir(path: Location) -> bool:
    """Return whether ``path`` is a version directory, which its writer may eventually delete."""
    return (path / _METADATA_FILE).exists()


class VersionStore:
    """Manages ``version=1``, ``version=2``, ... under a root directory, for one writer at a time.

    If ``keep`` is set, this instance deletes the versions it published once its latest ``keep``
    versions no longer reference them. Versions from other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("At least one version must be kept")
        self.root = Location(spark, root)
        self._keep = keep
        self._published: list[Version] = []

    def folder(self, number: int) -> Location:
        return self.root / f"{_VERSION_PREFIX}{number}"

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been published yet."""
        numbers = [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self.root.names(_VERSION_PREFIX)
        ]
        if not numbers:
            return Version()
        return Version(**(self.folder(max(numbers)) / _METADATA_FILE).read_json())

    def read(self, numbers: Iterable[int]) -> list[DataFrame]:
        return [
            self.root.spark.read.parquet(self.folder(number).path) for number in numbers
        ]

    @contextmanager
    def appending(
        self, previous: Version, update_id: UpdateId, df: DataFrame, combine: CombineFn
    ) -> Iterator[Location]:
        """Like ``publishing``, but first stage ``df``, compacted with any eligible parts."""
        parts_to_compact = self.read(previous.part_numbers[previous.n_settled :])
        with self.publishing(previous, update_id, previous.n_settled) as staging_dir:
            (
                combine(union_all(df, *parts_to_compact)) if parts_to_compact else df
            ).write.parquet(staging_dir.path)
            yield staging_dir

    @contextmanager
    def publishing(
        self, previous: Version, update_id: UpdateId, n_parts: int = 0
    ) -> Iterator[Location]:
        """Yield a staging directory and commit it as the next version if the block succeeds.

        The new version also references the first ``n_parts`` parts of ``previous``.
        """
        number = previous.number + 1
        with publishing(self.folder(number)) as staging_dir:
            yield staging_dir
            size_bytes = staging_dir.file_system.getContentSummary(
                staging_dir.hadoop_path
            ).getLength()
            version = Version(
                number,
                previous.applied | {update_id.sender: update_id.number},
                previous.days
                | dict.fromkeys(staging_dir.names(DAY_PARTITION_PREFIX), number),
                [*previous.parts[:n_parts], [number, size_bytes]],
                previous.settings,
            )
            (staging_dir / _METADATA_FILE).write_json(asdict(version))
        if self._keep:
            self._published.append(version)
            self._retire()

    def _retire(self) -> None:
        retained = self._published[-self._keep :]
        referenced = {
            n
            for version in retained
            for n in (*version.part_numbers, *version.days.values())
        }
        for version in self._published:
            if version.number not in referenced:
                version_dir = self.folder(version.number)
                version_dir.file_system.delete(version_dir.hadoop_path, True)
        self._published = [
            version for version in self._published if version.number in referenced
        ]


class IncrementalAggregateTable:
    """A persisted aggregate table that merges each partial result exactly once."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self._spark = spark
        self._versions = VersionStore(spark, root, keep)

    def read(self, combine: CombineFn | None = None) -> DataFrame:
        """Read the latest version. Tables written with ``append`` require the same ``combine``."""
        latest = self._versions.latest()
        if not latest.number:
            raise FileNotFoundError(
                f"Nothing has been stored in {self._versions.root.path} yet"
            )
        if latest.days:
            return self._spark.read.parquet(
                *(self._day_path(latest, day) for day in latest.days)
            )
        first_part, *other_parts = self._versions.read(latest.part_numbers)
        if other_parts and combine is None:
            raise ValueError(
                f"{self._versions.root.path} is stored in parts that must be combined"
            )
        return (
            combine(union_all(first_part, *other_parts)) if other_parts else first_part
        )

    def append(
        self, update_id: UpdateId, df: DataFrame, combine: CombineFn, **settings: Any
    ) -> None:
        """Append pre-aggregated rows as a new part, at a cost proportional to their size.

        The newest parts are periodically compacted with ``combine``. ``settings`` are stored with
        the table, and rows produced with different settings are rejected.
        """
        latest = self._versions.latest()
        path = self._versions.root.path
        if latest.days:
            raise ValueError(f"{path} is stored by day, so parts cannot be added to it")
        if latest.settings and latest.settings != settings:
            raise ValueError(
                f"{path} was made with {latest.settings}, and not with {settings}"
            )
        if not latest.contains(update_id):
            previous = replace(latest, settings=settings)
            with self._versions.appending(previous, update_id, df, combine):
                pass

    def replace(self, update_id: UpdateId, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        latest = self._versions.latest()
        if not latest.contains(update_id):
            with self._versions.publishing(latest, update_id) as staging_dir:
                df.write.parquet(staging_dir.path)

    def merge(self, update_id: UpdateId, df: DataFrame, combine: CombineFn) -> None:
        """Rewrite the table by applying ``combine`` to the union of its rows and ``df``."""
        latest = self._versions.latest()
        if latest.contains(update_id):
            return
        existing_paths = (
            [self._versions.folder(latest.number).path] if latest.number else []
        )
        with self._versions.publishing(latest, update_id) as staging_dir:
            combine(self._with_stored(df, existing_paths)).write.parquet(
                staging_dir.path
            )

    def merge_days(
        self, update_id: UpdateId, df: DataFrame, combine: CombineFn, day_col: Column
    ) -> None:
        """Like ``merge``, but read and rewrite only the day partitions affected by ``df``.

        This keeps the cost of an update independent of the table's history. ``combine`` must not
        merge rows across days.
        """
        latest = self._versions.latest()
        if latest.contains(update_id):
            return
        existing_paths = []
        if latest.days:
            df = materialize(df)
            affected_partitions = collect_day_partitions(df, day_col)
            existing_paths = [
                self._day_path(latest, name)
                for name in affected_partitions & latest.days.keys()
            ]
        merged_df = combine(self._with_stored(df, existing_paths))
        with self._versions.publishing(latest, update_id) as staging_dir:
            write_partitioned_by_day(merged_df, day_col, staging_dir)
            if not latest.days and not staging_dir.names(DAY_PARTITION_PREFIX):
                # A table with no partitions still needs one file to record its schema.
                merged_df.limit(0).write.mode("append").parquet(staging_dir.path)

    def _day_path(self, version: Version, day: str) -> str:
        return (self._versions.folder(version.days[day]) / day).path

    def _with_stored(self, df: DataFrame, paths: list[str]) -> DataFrame:
        if not paths:
            return df
        return union_all(df, self._spark.read.parquet(*paths))
