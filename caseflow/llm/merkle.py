"""A dataset manifest: Merkle trees over the rows, so that any row can be proved or found changed.

Each group of rows (a source) has a tree of its own, and one more tree stands on
their roots. A level is a table with one row per node. Siblings meet in
self-joins of that table: a node computes the places of its siblings from its own
and joins them by equality. The first node of each run then emits the parent.
No task ever holds a group, however large, and no digest but the root visits the
driver. Every level is written, so a lost executor costs one level at most.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import run_folder

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"
#: Bits that ``monotonically_increasing_id`` keeps for the rows of a partition.
ROW_BITS = 33


class Trees(NamedTuple):
    """Written levels of trees. Each node has its ``tree``, ``place``, ``digest``, the ``size`` of its level of
    the tree and the digests of its siblings ``before`` and ``after`` it; leaves also have an ``id``."""

    folder: str
    id_type: str
    arity: int
    levels: int

    def level(self, spark: SparkSession, number: int) -> DataFrame:
        # the declared schema spares a job for each level read
        schema = f"tree string, place long, size long, digest string, id {self.id_type}, before string, after string"
        return spark.read.schema(schema).parquet(f"{self.folder}/level={number}")


class Manifest(NamedTuple):
    """The trees of the groups, the tree of their roots, and its root (null without rows)."""

    columns: tuple[str, ...]
    groups: Trees
    top: Trees | None
    root: str | None


def row_digest(columns: tuple[str, ...]) -> Column:
    """SHA-256 over each value's length in bytes, a colon and the value; a null is a dash."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def sibling_place(place: Column, shift: int, arity: int) -> Column:
    """The place of the node ``shift`` slots further on in the same run, beginning anew after the last slot."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1))
    slot = place % arity
    return place - slot + (slot + shift) % arity


def numbered(rows: DataFrame, folder: str, order: list[str]) -> DataFrame:
    """Add ``place``, counting each ``tree``'s rows from 0 in ``order``, and ``size``, their number.

    Rows are dealt out by ranges of tree and order. Each range only counts its
    rows per tree; sums of these few counts give every row its place.
    """
    spark = rows.sparkSession
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(folder))
    ranged = spark.read.parquet(folder).withColumn("range", F.shiftright("at", ROW_BITS))
    counts = ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = F.expr("sum(rows) over (partition by tree order by range) - rows")
    starts = counts.select("tree", "range", (before - F.col("first")).alias("start"),
                           F.expr("sum(rows) over (partition by tree)").alias("size"))
    return (ranged.join(starts, ["tree", "range"])
            .select(*rows.columns, (F.col("at") + F.col("start")).alias("place"), "size"))


def grow(nodes: DataFrame, folder: str, arity: int) -> Trees:
    """Write the level of ``nodes`` (``tree, place, size, digest, id``) and all levels above it."""
    spark = nodes.sparkSession
    trees = Trees(folder, dict(nodes.dtypes)["id"], arity, 0)
    most = nodes.agg(F.max("size")).first()[0]
    while most is not None:
        slot = F.col("place") % arity
        before, after = [], []
        joined = nodes
        for shift in range(1, arity):
            digest = F.col(f"digest{shift}")
            sibling = nodes.select("tree", F.col("place").alias(f"place{shift}"), F.col("digest").alias(f"digest{shift}"))
            joined = (joined.withColumn(f"place{shift}", sibling_place(F.col("place"), shift, arity))
                      .join(sibling, ["tree", f"place{shift}"], "left"))
            before.append(F.when(slot + shift >= arity, digest))
            after.append(F.when(slot + shift < arity, digest))
        joined.select("tree", "place", "size", "digest", "id", F.concat_ws("", *before).alias("before"),
                      F.concat_ws("", *after).alias("after")).write.parquet(f"{folder}/level={trees.levels}")
        trees = trees._replace(levels=trees.levels + 1)
        if most == 1:
            break
        most = -(-most // arity)
        nodes = (trees.level(spark, trees.levels - 1).where((F.col("size") > 1) & (slot == 0))
                 .select("tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"),
                         F.sha2(F.concat("digest", "after"), 256).alias("digest"), F.lit(None).cast(trees.id_type).alias("id")))
    return trees


def _roots(spark: SparkSession, trees: Trees) -> DataFrame:
    """``tree``, ``level`` and ``digest`` of each tree's last node."""
    return reduce(DataFrame.unionByName, [
        trees.level(spark, k).where("size = 1").select("tree", F.lit(k).alias("level"), "digest") for k in range(trees.levels)])


def write_manifest(docs: DataFrame, folder: str, columns: tuple[str, ...] = COLUMNS, group: str = "source",
                   arity: int = 3) -> Manifest:
    """Build the trees of ``docs`` in the new folder ``folder``, on storage that all executors share.

    ``columns`` are hashed into each row's leaf; the first names a row. Leaves of
    a group ascend by that column, nulls first and equal ones by digest, so
    neither the order nor the partitions of ``docs`` matter. Groups ascend by the
    bytes of their name, a null group first. Other columns are ignored.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(columns[0]).alias("id"), row_digest(columns).alias("digest"))
    groups = grow(numbered(leaves, f"{folder}/leaves", ["id", "digest"]), f"{folder}/groups", arity)
    if not groups.levels:
        return Manifest(columns, groups, None, None)
    roots = _roots(spark, groups).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    top = grow(numbered(roots, f"{folder}/roots", ["id"]), f"{folder}/top", arity)
    return Manifest(columns, groups, top, top.level(spark, top.levels - 1).first()["digest"])


def _paths(leaves: DataFrame, trees: Trees, ends: DataFrame) -> DataFrame:
    """``leaves`` with their ``path`` and ``subroot``, followed down from ``ends`` (``tree, level, path, subroot``).

    A path lists the digests beside each node, from the leaf to the last root.
    """
    above = None
    for level in reversed(range(trees.levels)):
        nodes = trees.level(leaves.sparkSession, level) if level else leaves
        over = ends.where(F.col("level") == level).select("tree", F.lit(-1).cast("long").alias("up"), "path", "subroot")
        if above is not None:
            over = over.unionByName(above.select("tree", F.col("place").alias("up"), "path", "subroot"))
        inner = F.col("size") > 1
        above = (nodes.withColumn("up", F.when(inner, F.floor(F.col("place") / trees.arity)).otherwise(F.lit(-1)))
                 .join(over, ["tree", "up"]).drop("up")
                 .withColumn("path", F.when(inner, F.concat(F.array(F.struct("before", "after")), "path")).otherwise(F.col("path"))))
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verified(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Prove every row of the manifest against ``docs`` as they are now.

    Returns one row per row of the manifest: its id, ``leaf``, ``subroot``
    (of its group), ``root``, ``proof_sha256`` (a digest of all siblings from leaf
    to root), ``folded_root`` (what the row's present content and those siblings
    give) and ``verified``, true if that is the root. A row that ``docs`` no longer
    hold has a null ``folded_root`` and is not verified. Where several rows share
    an id, a row is compared with one that equals it, or else with any of them.
    """
    spark, name = docs.sparkSession, manifest.columns[0]
    if not manifest.top:
        texts = [F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
        return docs.select(name, *texts, F.lit(False).alias("verified")).limit(0)
    groups, top = manifest.groups, manifest.top
    start = spark.range(1).select(F.lit("").alias("tree"), F.lit(top.levels - 1).alias("level"),
                                  F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"))
    roots = _paths(top.level(spark, 0), top, start)
    folder = run_folder(spark, "proofs")
    (_roots(spark, groups).drop("digest")
     .join(roots.select(F.col("id").alias("tree"), "path", F.col("digest").alias("subroot")), "tree").write.parquet(folder))
    ends = spark.read.parquet(folder)
    # the rows' present digests join before the paths, which are much wider
    now = docs.select(F.col(name).alias("now_id"), row_digest(manifest.columns).alias("now"))
    same = now.distinct().select(F.col("now_id").alias("same_id"), F.col("now").alias("same"))
    other = now.groupBy("now_id").agg(F.min("now").alias("now"))
    leaves = groups.level(spark, 0)
    leaves = (leaves.join(same, leaves["id"].eqNullSafe(F.col("same_id")) & (F.col("digest") == F.col("same")), "left")
              .join(other, leaves["id"].eqNullSafe(F.col("now_id")), "left")
              .select(*leaves.columns, F.coalesce("same", "now").alias("now")))
    proofs = _paths(leaves, groups, ends)
    beside = F.array_join(F.flatten(F.transform("path", lambda step: F.array(step["before"], step["after"]))), "")
    return proofs.select(F.col("id").alias(name), F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
                         F.sha2(beside, 256).alias("proof_sha256"), folded(F.col("now"), F.col("path")).alias("folded_root")
                         ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
