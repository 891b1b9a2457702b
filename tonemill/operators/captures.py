"""Match posts to captures, which are requests to follow an author for a fixed number of seconds.

Both tables can be heavily skewed by author, so posts are never joined directly to captures. Time is
bucketed into slots of one capture duration. A capture covers the rest of the slot it starts in and
carries over into the next slot up to the same offset. Each query then reduces to a slot lookup or a
window aggregation over the distinct offsets within one author's slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tonemill.functions.times import MICROS_PER_SECOND
from tonemill.operators.frames import union_all
from tonemill.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from tonemill.sources.scratch import materialize

DEFAULT_CAPTURE_SECONDS = 90

_SMALL_CAPTURE_THRESHOLD = 200
_SLOT_KEYS = ["author_id", "_slot"]
_INSTANT_KEYS = [*_SLOT_KEYS, "_at"]


class Captures:
    """End-exclusive capture intervals, given by ``capture_id``, ``author_id`` and ``started_at``."""

    def __init__(self, captures: DataFrame, seconds: int = DEFAULT_CAPTURE_SECONDS):
        if seconds < 1:
            raise ValueError("A capture must last at least one second")
        self._seconds = seconds
        self._length = seconds * MICROS_PER_SECOND
        requests = captures.select("capture_id", "author_id", "started_at")
        self._captures = self._timed(requests, "started_at")

    def during(self, posts: DataFrame, time_col: str) -> Captures:
        """Return the captures overlapping the posts' time range; a micro-batch overlaps few."""
        micros = unix_micros(time_col)
        lower, upper = posts.agg(F.min(micros) - self._length, F.max(micros)).first()
        bounds = (timestamp_micros(lit(bound)) for bound in (lower, upper))
        return Captures(
            self._captures.filter(col("started_at").between(*bounds)), self._seconds
        )

    def caught(self, posts: DataFrame, time_col: str = "created_at") -> DataFrame:
        """Return the posts that match any capture. Overlapping captures do not duplicate rows."""
        return self._caught(posts, time_col).select(*posts.columns)

    def with_first_capture(
        self, posts: DataFrame, time_col: str = "created_at"
    ) -> DataFrame:
        """Return matched posts with their earliest ``capture_id``, breaking ties by lowest ID."""
        matched = materialize(self._caught(posts, time_col))
        starts = (
            self._parts()
            .groupBy(*_INSTANT_KEYS, "_carried")
            .agg(F.min("capture_id").alias("_id"))
        )
        timeline = union_all(matched.select(*_INSTANT_KEYS).distinct(), starts)

        # The earliest capture is the next carry-over to end, or else the first to start in the slot.
        is_carryover = col("_carried")
        desc_window = Window.partitionBy(*_SLOT_KEYS).orderBy(
            desc("_at"), is_carryover.asc_nulls_first()
        )
        running_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        earliest_id = coalesce(
            last(when(is_carryover, col("_id")), ignorenulls=True).over(running_window),
            last(when(~is_carryover, col("_id")), ignorenulls=True).over(full_window),
        )
        capture_lookup = timeline.withColumn("capture_id", earliest_id).filter(
            is_carryover.isNull()
        )
        capture_lookup = materialize(
            capture_lookup.select(*_INSTANT_KEYS, "capture_id")
        )
        return join_lookup(matched, capture_lookup, _INSTANT_KEYS).select(
            "capture_id", *posts.columns
        )

    def summarize(self, posts: DataFrame) -> DataFrame:
        """Compute ``n_rows``, distinct ``n_posts``, ``first_at`` and ``last_at`` per capture."""
        matched = self._caught(
            posts.select("post_id", "author_id", "created_at"), "created_at"
        )
        # A row matches captures that start in its own slot at or before its offset, and captures
        # that start in the previous slot after its offset.
        replicated = self._also_in_neighbour(materialize(matched), "_next", step=-1)
        row_markers = replicated.select(
            *_INSTANT_KEYS, "_next", "created_at", lit(1).alias("n_rows")
        )
        markers = union_all(
            row_markers,
            _build_post_markers(replicated),
            self._captures.select(*_INSTANT_KEYS),
        )
        return self._captures.join(
            _aggregate_slot_markers(markers), _INSTANT_KEYS
        ).select("capture_id", "author_id", "n_rows", "n_posts", "first_at", "last_at")

    def _timed(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the slot start ``_slot`` and the offset ``_at`` within it, both in microseconds."""
        micros = unix_micros(time_col)
        offset = pmod(micros, lit(self._length))
        return df.withColumns({"_slot": micros - offset, "_at": offset})

    def _also_in_neighbour(self, df: DataFrame, flag_col: str, step: int) -> DataFrame:
        """Replicate each row into the slot ``step`` slots away, setting ``flag_col`` on the copy."""
        replicated = df.withColumn(flag_col, explode(lit([False, True])))
        shift = when(col(flag_col), step * self._length).otherwise(0)
        return replicated.withColumn("_slot", col("_slot") + shift)

    def _parts(self) -> DataFrame:
        return self._also_in_neighbour(self._captures, "_carried", step=1)

    def _reach(self, time_col: str) -> tuple[int, Column]:
        """Return the capture count and a scan filter on time range and, for few captures, author."""
        start = unix_micros("started_at")
        bound_exprs = F.min(start), F.max(start) + self._length
        count, *bounds = self._captures.agg(F.count("*"), *bound_exprs).first()
        since, until = (timestamp_micros(lit(bound)) for bound in bounds)
        scan_filter = (col(time_col) >= since) & (col(time_col) < until)
        if count <= _SMALL_CAPTURE_THRESHOLD:
            authors = {
                author for (author,) in self._captures.select("author_id").collect()
            }
            scan_filter &= col("author_id").isin(*authors)
        return count, scan_filter

    def _caught(self, posts: DataFrame, time_col: str) -> DataFrame:
        # All captures overlapping a slot merge into at most two intervals: a prefix and a suffix.
        is_carryover = col("_carried")
        offset = col("_at")
        until = F.max(when(is_carryover, offset))
        since = F.min(when(~is_carryover, offset))
        coverage = (
            self._parts()
            .groupBy(*_SLOT_KEYS)
            .agg(until.alias("_until"), since.alias("_since"))
        )
        n_captures, scan_filter = self._reach(time_col)
        size = 2 * n_captures * (8 * len(coverage.columns) + ROW_OVERHEAD_BYTES)
        candidates = self._timed(posts.filter(scan_filter), time_col)
        joined = join_lookup(candidates, coverage, _SLOT_KEYS, size=size)
        is_covered = (offset < col("_until")) | (offset >= col("_since"))
        return joined.filter(is_covered).drop("_until", "_since")


def _build_post_markers(replicated: DataFrame) -> DataFrame:
    """Build markers that count a post once per capture, even if it matches in both slots."""
    offset, is_next = col("_at"), col("_next")
    ranges = replicated.groupBy(*_SLOT_KEYS, "post_id").agg(
        F.max(when(~is_next, offset)).alias("up_to"),
        F.min(when(is_next, offset)).alias("after"),
    )
    second_range_start = when(col("after").isNotNull(), greatest("after", "up_to"))
    offsets = create_map(lit(False), "up_to", lit(True), second_range_start)
    markers = ranges.select(*_SLOT_KEYS, explode(offsets).alias("_next", "_at"))
    return markers.filter(offset.isNotNull()).withColumn("n_posts", lit(1))


def _aggregate_slot_markers(markers: DataFrame) -> DataFrame:
    """For each offset, aggregate same-slot markers at or after it and next-slot markers before it."""
    measures = {
        "n_rows": (F.sum, "n_rows"),
        "n_posts": (F.sum, "n_posts"),
        "first_at": (F.min, "created_at"),
        "last_at": (F.max, "created_at"),
    }
    slot_window = Window.partitionBy(*_SLOT_KEYS)
    suffix_window = slot_window.orderBy(desc("_at")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = slot_window.orderBy("_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sides = {
        "own": (~col("_next"), suffix_window),
        "next": (col("_next"), prefix_window),
    }

    offset_aggs, running_aggs = [], {}
    for side, (condition, window) in sides.items():
        for name, (agg_fn, source_col) in measures.items():
            offset_aggs.append(
                agg_fn(when(condition, col(source_col))).alias(f"{side}_{name}")
            )
            running_aggs[f"{side}_{name}"] = agg_fn(f"{side}_{name}").over(window)
    aggregated = (
        markers.groupBy(*_INSTANT_KEYS).agg(*offset_aggs).withColumns(running_aggs)
    )
    return aggregated.select(
        *_INSTANT_KEYS,
        (zeroifnull("own_n_rows") + zeroifnull("next_n_rows")).alias("n_rows"),
        (zeroifnull("own_n_posts") + zeroifnull("next_n_posts")).alias("n_posts"),
        least("own_first_at", "next_first_at").alias("first_at"),
        greatest("own_last_at", "next_last_at").alias("last_at"),
    )
