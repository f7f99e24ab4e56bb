"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import checkpoint_root, materialize, ship_package

# Links that a task joins at a time; a graph with no more of them needs no shuffle.
TASK_LINKS = 1_000_000


def _stars(u: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
    """The same components as stars: each node but the smallest of its component, linked to that one."""
    nodes, places = np.unique(np.concatenate((u, v)), return_inverse=True)
    a, b = places[:len(u)], places[len(u):]
    labels = np.arange(len(nodes))
    while (labels[a] != labels[b]).any():
        merged = np.arange(len(nodes))
        np.minimum.at(merged, labels[a], labels[b])
        np.minimum.at(merged, labels[b], labels[a])
        while (merged[merged] != merged).any():
            merged = merged[merged]
        labels = merged[labels]
    hung = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[labels[hung]])], ["u", "v"])


def _joined_in_tasks(edges: DataFrame, task_links: int) -> DataFrame:
    """Fewer links with the same components: each task joins what it has, ``task_links`` or little more at a time."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([column.to_numpy() for column in batch.columns])
            size += batch.num_rows
            if size >= task_links:
                yield _stars(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield _stars(*map(np.concatenate, zip(*held)))

    return edges.mapInArrow(join, "u long, v long")


def _with_least(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with the smallest node among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _with_least(down)
    return (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(linked.select("u", F.col("m").alias("v"))).where("u != v").distinct())


def connected_components(edges: DataFrame, left: str, right: str, task_links: int = TASK_LINKS) -> DataFrame:
    """Label each node that has a link with the smallest node it can reach.

    Each task first joins the links it has, which leaves at most one per node. If
    all that is left is no more than ``task_links``, one more task of that size
    ends the work. Else two steps alternate, each a grouping and a join: hang a
    node's larger neighbours on its smallest one, then its smaller neighbours.
    Edges end as stars around each component's smallest node, after a number of
    rounds that grows with the logarithm of the graph. Each round's edges are
    checkpointed, so a lost executor costs one round. Edges with a null end and
    loops are ignored. Nodes are integers. Returns ``node`` and ``component``;
    the smallest node is included.
    """
    ship_package(edges.sparkSession)
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(left).cast("long").alias("u"), F.col(right).cast("long").alias("v")).where("u != v")
    edges = materialize(_joined_in_tasks(links, task_links))
    if edges.count() <= task_links:
        edges = materialize(_joined_in_tasks(edges.coalesce(1), task_links + 1))
    else:
        edges = _joined_by_rounds(edges.distinct())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _joined_by_rounds(edges: DataFrame) -> DataFrame:
    mark = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return edges
        mark = seen
        edges = materialize(_small_star(_large_star(edges)))
