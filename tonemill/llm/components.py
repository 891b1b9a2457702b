"""Distributed connected components."""

from collections.abc import Iterator
from contextlib import closing
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tonemill.operators.lookups import join_lookup, measure
from tonemill.sources.scratch import ScratchDirectory, materialize


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to an interim ``component``: itself or a neighbour, by lowest hash."""
    endpoints = array("left", "right")
    candidates = edges.withColumn("node", explode(endpoints)).withColumn(
        "offer", explode(endpoints)
    )
    representative = min_by("offer", xxhash64(lit(iteration), "offer"))
    return materialize(
        candidates.groupBy("node").agg(representative.alias("component"))
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace node IDs in ``columns`` with their component IDs, leaving unmatched nodes as is."""
    size = measure(labels)
    for column in columns:
        lookup = labels.select(
            col("node").alias(column), col("component").alias("leader")
        )
        df = join_lookup(df, lookup, [column], "left", size)
        df = df.withColumn(column, coalesce("leader", column)).drop("leader")
    return df


def _contract(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield each iteration's component labels until no edges remain between components."""
    for iteration in count():
        labels = _choose_representatives(edges, iteration)
        yield labels
        cross_edges = _relabel_nodes(edges, labels, "left", "right").filter(
            col("left") != col("right")
        )
        canonical_edges = cross_edges.select(
            least("left", "right"), greatest("left", "right")
        )
        edges = materialize(canonical_edges.toDF("left", "right").distinct())
        if edges.isEmpty():
            return


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` ID of each ``node`` in a (``left``, ``right``) edge list.

    Uses randomised contraction: each iteration reseeds the hash and merges all nodes that choose
    the same representative. This removes a constant fraction of nodes in expectation, so even long
    chains converge quickly. A high-degree node's edges are partially aggregated before the shuffle
    and are never collected in one task. Each iteration is materialized to truncate the lineage.
    """
    with closing(ScratchDirectory(edges.sparkSession)) as scratch_dir:
        with scratch_dir.active():
            *label_history, components = _contract(
                materialize(edges.select("left", "right"))
            )
            for labels in reversed(label_history):
                components = materialize(
                    _relabel_nodes(labels, components, "component")
                )
        return materialize(components.select("node", "component"))
