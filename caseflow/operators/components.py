"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import checkpoint_root, materialize


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach: ``node``, ``component``.

    ``links`` has the nodes ``a`` and ``b``. Every round, each node that has a
    smaller neighbour is merged into the smallest one, and into where that goes
    itself; links then lead between what is left, so they become fewer each time.
    Rounds are checkpointed; a lost executor costs one. Links with a null end or
    from a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select("a", "b")
    links = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not links.isEmpty():
        first = links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        second = first.select(F.col("a").alias("to"), F.col("to").alias("then"))
        moves = materialize(first.join(second, "to").select(F.col("a").alias("old"), F.col("then").alias("new")))
        labels = materialize(labels.join(moves, F.col("component") == F.col("old"), "left")
                             .select("node", F.coalesce("new", "component").alias("component")))
        for end in ("a", "b"):
            links = links.join(moves, F.col(end) == F.col("old")).drop("old", end).withColumnRenamed("new", end)
        links = materialize(links.where("a != b").distinct())
    return labels
