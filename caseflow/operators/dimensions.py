"""Dimension maintenance: names to stable surrogate ids.

Names are exact (no trimming, case folding or Unicode normalisation; the empty
string is a name, null is not). A new name gets the dimension's largest id plus
its place among the new names in order of first arrival, and existing ids never
change.

The four name fields are unpivoted into ``(dimension, name, arrival)`` rows and
reduced to each name's first arrival with one aggregate. ``min`` combines
map-side, so a name holding a third of all records costs no more than any
other. Only the distinct new names reach the numbering window, which is
partitioned by dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.arrivals import arrival_order, distinct_arrivals, with_keys
from caseflow.operators.rejection import rejected_pages, without_refused_pages
from caseflow.schemas import ARRIVAL, DIMENSION_ID_COLUMNS, DIMENSIONS, RECORD_FIELDS
from caseflow.session import materialize
from caseflow.sources import tables


def accepted_arrivals(records: DataFrame, refused: DataFrame | None = None,
                      distinct: bool = True) -> DataFrame:
    """Arrivals with a usable key (``key``) on pages not refused.

    With ``distinct`` false, a page landed twice keeps both copies: the copies
    are identical, so first-arrival minima and last-arrival ``max_by`` come out
    the same, and the load skips a full-width shuffle of the largest table.

    Refused pages that are not given are listed first, so that Spark knows how
    few they are and sends them to the records instead of shuffling both.
    """
    arrivals = with_keys(distinct_arrivals(records, RECORD_FIELDS) if distinct else records.select(*ARRIVAL, *RECORD_FIELDS))
    if refused is None:
        refused = materialize(rejected_pages(records))
    return without_refused_pages(arrivals.where(F.col("key").isNotNull()), refused)


def name_first_arrivals(accepted: DataFrame) -> DataFrame:
    """``dimension, name, first`` (arrival struct) per distinct non-null name."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in DIMENSIONS
    ]))
    return (accepted.select(arrival_order().alias("arrival"), cells.alias("cell"))
            .select("cell.dimension", "cell.name", "arrival")
            .where(F.col("name").isNotNull())
            .groupBy("dimension", "name")
            .agg(F.min("arrival").alias("first")))


def distinct_members(members: DataFrame) -> DataFrame:
    """One row per ``(dimension, id)``; copies collapse."""
    return members.select("dimension", "id", "name").dropDuplicates(["dimension", "id"])


def number_new_names(first_arrivals: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Ids for new names: the dimension's offset plus first-arrival rank."""
    rank = F.row_number().over(Window.partitionBy("dimension").orderBy("first", "name"))
    numbered = first_arrivals.withColumn("rank", rank)
    if offsets is None:
        return numbered.withColumn("id", F.col("rank").cast("bigint"))
    return (numbered.join(offsets, "dimension", "left")
            .withColumn("id", (F.coalesce(F.col("max_id"), F.lit(0)) + F.col("rank")).cast("bigint"))
            .drop("max_id"))


def dimension_build(records: DataFrame) -> DataFrame:
    """The four dimensions from the fetched records alone."""
    firsts = name_first_arrivals(accepted_arrivals(records, distinct=False))
    return number_new_names(firsts).select("dimension", "id", "name")


def new_members(members: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """New names (not yet members) with their ids and first arrival."""
    current = distinct_members(members)
    offsets = current.groupBy("dimension").agg(F.max("id").alias("max_id"))
    unseen = first_arrivals.join(current.select("dimension", "name"), ["dimension", "name"], "left_anti")
    return number_new_names(unseen, offsets)


def dimension_extend(members: DataFrame, records: DataFrame) -> DataFrame:
    """All members, old and new, with ``is_new`` marking the added ones."""
    firsts = name_first_arrivals(accepted_arrivals(records, distinct=False))
    added = new_members(members, firsts).select("dimension", "id", "name", F.lit(True).alias("is_new"))
    old = distinct_members(members).withColumn("is_new", F.lit(False))
    return old.unionByName(added)


def encode_names(df: DataFrame, members: DataFrame) -> DataFrame:
    """Replace the four name columns by ids of the exactly matching members.

    A null name gives a null id. Dimensions are small and joined by size
    (broadcast), so the record side is not shuffled.
    """
    out = df
    for dim in DIMENSIONS:
        lookup = (members.where(F.col("dimension") == F.lit(dim))
                  .select(F.col("name").alias(f"__{dim}_name"), F.col("id").alias(DIMENSION_ID_COLUMNS[dim]))
                  .dropDuplicates([f"__{dim}_name"]))
        out = (out.join(lookup, out[dim] == lookup[f"__{dim}_name"], "left")
               .drop(dim, f"__{dim}_name"))
    return out


def dimension_build_job(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_build(tables.request_records(spark, folder))


def dimension_extend_job(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_extend(tables.dimension_members(spark, folder), tables.request_records(spark, folder))
