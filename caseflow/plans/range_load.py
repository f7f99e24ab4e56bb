"""A warehouse whose fact table is kept in ranges of keys, so that a load rewrites only those it touches.

Each range is a folder of its own. The table ``fact_ranges`` lists, for each range,
the folder that holds its current rows. A load into a new target writes the ranges of
its batch there and a new list; all other ranges stay where they are. Nothing is ever
changed or removed, so the warehouse before the load stays readable, and needs to be
kept. The list is written last: a load that breaks off leaves none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.rejection import rejected_pages
from caseflow.operators.upsert import apply_latest
from caseflow.plans.warehouse import creation_window, prepare_batch
from caseflow.schemas import FACT_SCHEMA
from caseflow.session import materialize, run_folder
from caseflow.sources import tables
from caseflow.streaming.page_stream import KEY_RANGE_SPAN

RANGES_SCHEMA = "key_range long, span long, path string"


def _range_of(span: int) -> Column:
    return F.floor(F.col("unique_key") / F.lit(span)).cast("long")


def key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The ranges of a warehouse: ``key_range``, ``span`` (keys in each) and the ``path`` of its rows."""
    return spark.read.schema(RANGES_SCHEMA).parquet(tables.table_path(folder, "fact_ranges"))


def _rows(ranges: DataFrame) -> DataFrame:
    paths = [r["path"] for r in ranges.select("path").collect()]  # one per range
    spark = ranges.sparkSession
    return spark.read.schema(FACT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FACT_SCHEMA)


def ranged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact table, one row per key."""
    return _rows(key_ranges(spark, folder))


def _write(fact: DataFrame, target: str, span: int, others: DataFrame | None = None) -> None:
    """Write the ranges of ``fact``, each by one task, and the list of them and ``others``."""
    path = tables.table_path(target, "ranged_requests")
    (fact.withColumn("key_range", _range_of(span)).repartition("key_range").sortWithinPartitions("key_range", "unique_key")
     .write.partitionBy("key_range").mode("errorifexists").parquet(path))
    written = (fact.sparkSession.read.schema("key_range long").parquet(path).distinct()
               .select("key_range", F.lit(span).cast("long").alias("span"), F.concat(F.lit(f"{path}/key_range="), "key_range").alias("path")))
    ranges = written if others is None else written.unionByName(others)
    ranges.coalesce(1).write.mode("errorifexists").parquet(tables.table_path(target, "fact_ranges"))


def split_into_ranges(stored: DataFrame, members: DataFrame, target: str, span: int = KEY_RANGE_SPAN) -> None:
    """Write a warehouse in ranges of ``span`` keys into the new folder ``target``; one row per key is kept."""
    members.write.mode("errorifexists").parquet(tables.table_path(target, "dimension_members"))
    _write(stored.dropDuplicates(["unique_key"]), target, span)


def load_ranges(spark: SparkSession, folder: str, records: DataFrame, target: str) -> DataFrame:
    """Load ``records`` over the warehouse ``folder`` into the new folder ``target``; return the whole fact table.

    Only ranges that hold a key of the batch are read and written.
    """
    ranges = key_ranges(spark, folder)
    span = ranges.agg(F.max("span")).first()[0] or KEY_RANGE_SPAN
    refused = materialize(rejected_pages(records))
    members, batch = prepare_batch(tables.dimension_members(spark, folder), records, refused)
    members.write.mode("errorifexists").parquet(tables.table_path(target, "dimension_members"))
    refused.write.mode("errorifexists").parquet(tables.table_path(target, "rejected_pages"))
    touched = batch.select(_range_of(span).alias("key_range")).distinct()
    _write(apply_latest(_rows(ranges.join(touched, "key_range", "left_semi")), batch), target, span,
           ranges.join(touched, "key_range", "left_anti"))
    return ranged_requests(spark, target)


def ranged_window_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored warehouse in ranges, after loading March 2026 again."""
    split, target = run_folder(spark, "ranges"), run_folder(spark, "ranges")
    split_into_ranges(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder), split)
    return load_ranges(spark, split, creation_window(tables.request_records(spark, folder), "2026-03-01", "2026-03-31"), target)
