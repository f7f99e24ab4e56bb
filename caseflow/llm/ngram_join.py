"""Near-duplicate documents: a similarity join on word n-grams by prefix trees.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. No link between different texts is missed:

1. Documents with equal sets become one class, so copies cost nothing further.
2. All sets use one global order. Similar sets share some of their first n-grams
   in it, and more of them the further one looks (the prefix filter). A class
   that shares too few of them with all others together has no partner.
3. Of the shared early n-grams, each class may leave out the most frequent ones,
   as many as it must share but one. Chains of those left and a similar size
   group the classes, so a passage that many documents quote joins few of them.
4. Each group's texts go, once, to a task. It parts sets that have only frequent
   n-grams in common, stores the others in prefix trees and walks these per set.
   Groups too large for a task are dealt into parts, and each pair of parts gets
   a task.
5. The links found, at most one per class and task, are joined to components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.tries import linked_groups
from caseflow.llm.words import WHITE_SPACE, mix, shingles, text_slices, word_hashes
from caseflow.session import checkpoint_root, materialize, ship_package
from caseflow.sources.tables import read_table

# Bits of the bitmap that tells which ids a step needs, and of each of its blocks (4 KB, as Spark builds them).
FILTER_BITS = 1 << 26
BLOCK_BITS = 1 << 15


def _sets(texts: pa.ChunkedArray | pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, bounds in text_slices(texts):
        yield from shingles(*word_hashes(data, bounds, WHITE_SPACE), size)


def ngram_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: its number of n-grams and a 128-bit digest of the set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(1)):
                sizes, sums, others = [], [], []
                for found in shingles(*word_hashes(data, bounds, WHITE_SPACE), size):
                    sizes.append(len(found))
                    sums.append(found.sum(dtype=np.uint64))
                    others.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes, pa.int64()),
                     pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(others, np.uint64).view(np.int64))],
                    ["doc_id", "n_shingles", "digest", "second_digest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest long, second_digest long")


def _prefixes(docs: DataFrame, size: int, percent: int, spare: float) -> DataFrame:
    """Each text's early n-grams, one row each, with the digest of its set.

    These are the n-grams with the lowest hashes: just enough that any two sets
    with ``percent`` similarity have one in common, and then ``spare`` of the
    set's size more.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                sets = shingles(*word_hashes(data, bounds, WHITE_SPACE), size)
                prefixes = [found[:len(found) - -(-percent * len(found) // 100) + max(1, math.ceil(spare * len(found)))]
                            for found in sets]
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                sums = np.array([found.sum(dtype=np.uint64) for found in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sums.view(np.int64)), pa.ListArray.from_arrays(ends, np.concatenate(prefixes).view(np.int64))],
                    ["digest", "prefix"])

    return (docs.select("text").mapInArrow(cut, "digest long, prefix array<long>")
            .select("digest", F.explode("prefix").alias("ngram")))


def _candidate_groups(docs: DataFrame, sizes: DataFrame, size: int, percent: int, spare: float = 0.1) -> DataFrame:
    """Components that any two similar sets share, from prefixes alone; others are left out.

    Sets go by their ``digest``; ``sizes`` has those to group, with ``n_shingles``.
    """
    # one shuffle brings all holders of an n-gram together; most n-grams have one and go no further
    holders = Window.partitionBy("ngram")
    shared = (_prefixes(docs, size, percent, spare)
              .select("digest", "ngram", F.min("digest").over(holders).alias("least"), F.max("digest").over(holders).alias("most"))
              .where("least != most").select("digest", "ngram").distinct()
              .select("digest", "ngram", F.count(F.lit(1)).over(holders).alias("sets")))
    found = shared.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("sets", "ngram"))).alias("shared"))
    # how many n-grams of its longer prefix a set shares at least with any similar set;
    # the partner may be the smaller set, whose own longer prefix ends earlier
    needed = F.greatest(F.lit(1), F.floor(F.lit(spare * percent / 100) * F.col("n_shingles")))
    # similar sets fall into the same class of sizes or into neighbouring ones
    band = F.floor(F.log("n_shingles") / F.lit(math.log(100 / percent)))
    rarest = F.expr("slice(shared, 1, cast(size(shared) - needed + 1 as int)).ngram")
    postings = (found.join(sizes.select("digest", needed.alias("needed"), band.alias("band")), "digest")
                .where("size(shared) >= needed").select("digest", "band", F.explode(rarest).alias("ngram"))
                .select("digest", "ngram", F.explode(F.array("band", F.col("band") + 1)).alias("band")))
    centre = F.min("digest").over(Window.partitionBy("ngram", "band"))
    # sets that share many n-grams mostly have one centre for them all, so few links are left
    links = postings.select("digest", centre.alias("centre")).where("digest != centre").distinct()
    return connected_components(links, "digest", "centre").withColumnRenamed("node", "digest")


def _split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``doc_id`` may be among ``ids``, and rows whose ``doc_id`` surely is not.

    A bitmap of hashed ids, of at most 8 MB, goes to every task, so that texts
    need no shuffle to tell. The first part holds all rows with these ids and a
    few others, more of them the more ids there are.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    block, bit = F.floor(place / BLOCK_BITS), place % BLOCK_BITS
    blocks = materialize(ids.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = docs.join(F.broadcast(blocks), block == F.col("block"), "left")
    return marked.where(held).select(docs.columns), marked.where(~held).select(docs.columns)


def _links(docs: DataFrame, units: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each unit of work, as stars around a unit's groups' smallest ids."""
    def join(table: pa.Table) -> pa.Table:
        ids, wanted = table.column("doc_id").to_numpy(), table.column("digest").to_numpy().view(np.uint64)
        sets = list(_sets(table.column("text"), size))
        ours = [k for k, found in enumerate(sets) if found.sum(dtype=np.uint64) == wanted[k]]
        labels, ids = linked_groups([sets[k] for k in ours], percent), ids[ours]
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, labels, ids)
        return pa.table({"a": ids, "b": least[labels]})

    able, _ = _split_by_id(docs.select(F.col("doc_id").cast("long"), "text"), units)
    texts = able.join(units, "doc_id")
    return texts.groupBy("component", "first", "second").applyInArrow(join, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 85, task_ngrams: int = 1_000_000) -> DataFrame:
    """Label every document with the smallest id that a chain of links reaches.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without ASCII white space, A-Z read as a-z. A text with fewer than
    ``size`` words is one n-gram; one without words, or a null text, has none
    and links with nothing. Returns one row per id: ``doc_id``, ``n_shingles``
    (distinct n-grams) and ``component_id``. Where rows repeat an id with
    different texts, one text is used. Rows without an id give one row whose
    component is null. ``task_ngrams`` bounds what one part of a group holds.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    digests = F.struct("n_shingles", "digest", "second_digest")
    ids = materialize(ngram_sets(docs, size).groupBy("doc_id").agg(F.min(digests).alias("held")))
    classes = (ids.where("held.n_shingles > 0 and doc_id is not null").groupBy("held")
               .agg(F.min("doc_id").alias("class_id")))
    leaders = classes.select(F.col("class_id").alias("doc_id"), "held.n_shingles", "held.digest")

    members = materialize(_candidate_groups(docs, leaders, size, percent).join(leaders, "digest"))
    parts = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / task_ngrams).cast("int").alias("parts"))
    units = (members.join(parts, "component").withColumn("part", F.expr("cast(pmod(xxhash64(doc_id), parts) as int)"))
             .select("doc_id", "digest", "component", "part", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
             .select("doc_id", "digest", "component", F.least("part", "other").alias("first"),
                     F.greatest("part", "other").alias("second")))
    found = connected_components(_links(docs, units, size, percent), "a", "b").withColumnRenamed("node", "class_id")
    return (ids.join(classes, "held", "left").join(found, "class_id", "left")
            .select("doc_id", "held.n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Documents without their near duplicates: the smallest id of each component stays, once.

    Texts link when their sets of five-word n-grams are at least 80 % similar.
    Rows without an id cannot be told apart by it and all stay.
    """
    labels = materialize(near_duplicates(docs, size=5, percent=80).where("doc_id is not null"))
    repeated = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count().where("count > 1").select("doc_id")
    # only rows that may have to go are shuffled with their texts
    unsure, kept = _split_by_id(docs.where("doc_id is not null"),
                                labels.where("doc_id != component_id").select("doc_id").unionByName(repeated))
    first = labels.where("doc_id = component_id").select("doc_id")
    return (kept.unionByName(unsure.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
            .unionByName(docs.where("doc_id is null")))
