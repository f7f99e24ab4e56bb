"""Fetched records as arrivals, and their per-record casts.

A record's place in the load is its arrival ``(run_id, page, position)``. A page
landed twice repeats all its rows exactly, so one row per arrival is kept. As
the copies are identical, the columns a job needs are projected first and the
projection is deduplicated; only those columns cross the shuffle. Rows are dealt
by arrival and sorted, which needs no hash table: copies are rare, so a table
would hold all that a task reads, before the shuffle and again after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions import coords, dates, keys
from caseflow.schemas import ARRIVAL, RECORD_FIELDS
from caseflow.sources import tables

# Fields of a record besides its key.
VALUE_FIELDS = ["created_date", "closed_date", "resolution_description", "incident_zip",
                "latitude", "longitude", "agency", "complaint_type", "descriptor", "borough"]


def arrival_order() -> Column:
    """A sortable struct of the arrival, for ``min``/``max``/``max_by``."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def distinct_arrivals(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per arrival ``(run_id, page, position)`` with ``columns`` (default all)."""
    if columns is not None:
        records = records.select(*ARRIVAL, *[c for c in columns if c not in ARRIVAL])
    equal = Window.partitionBy(*ARRIVAL, *[c for c in records.columns if c not in ARRIVAL]).orderBy("position")
    return (records.repartition(*ARRIVAL).withColumn("__copy", F.row_number().over(equal))
            .where(F.col("__copy") == 1).drop("__copy"))


def with_keys(records: DataFrame) -> DataFrame:
    """Add ``key`` (BIGINT or null) cast from the key text."""
    return records.withColumn("key", keys.usable_key(F.col("unique_key")))


def request_key_cast(records: DataFrame) -> DataFrame:
    """Key text, integer key and usability per distinct arrival."""
    return (distinct_arrivals(records, ["unique_key"])
            .select(*ARRIVAL, F.col("unique_key").alias("key_text"),
                    keys.usable_key(F.col("unique_key")).alias("unique_key"))
            .withColumn("usable", F.col("unique_key").isNotNull()))


def timestamp_normalize(records: DataFrame) -> DataFrame:
    """Both date texts rewritten into the stored form, per distinct arrival."""
    return distinct_arrivals(records, ["created_date", "closed_date"]).select(
        *ARRIVAL,
        dates.normalize_timestamp(F.col("created_date")).alias("created_date"),
        dates.normalize_timestamp(F.col("closed_date")).alias("closed_date"))


def coordinate_cast(records: DataFrame) -> DataFrame:
    """Numeric coordinates and whether both texts could be read."""
    return distinct_arrivals(records, ["latitude", "longitude"]).select(
        *ARRIVAL,
        coords.coordinate(F.col("latitude")).alias("latitude"),
        coords.coordinate(F.col("longitude")).alias("longitude"),
        (coords.coordinate_readable(F.col("latitude"))
         & coords.coordinate_readable(F.col("longitude"))).alias("coordinates_ok"))


def cleaned_columns(key: Column) -> list[Column]:
    """The typed, cleaned columns of a record (names and free text verbatim)."""
    return [
        key.alias("unique_key"),
        dates.normalize_timestamp(F.col("created_date")).alias("created_date"),
        dates.normalize_timestamp(F.col("closed_date")).alias("closed_date"),
        F.col("resolution_description"),
        F.col("incident_zip"),
        coords.coordinate(F.col("latitude")).alias("latitude"),
        coords.coordinate(F.col("longitude")).alias("longitude"),
        F.col("agency"), F.col("complaint_type"), F.col("descriptor"), F.col("borough"),
    ]


def clean_records(records: DataFrame) -> DataFrame:
    """Typed records with usable keys; ``fatal`` marks ones the warehouse refuses.

    A record is fatal when its creation text is null or empty or a coordinate
    text cannot be read.
    """
    keyed = with_keys(distinct_arrivals(records, RECORD_FIELDS)).where(F.col("key").isNotNull())
    fatal = ((F.col("created_date").isNull()) | (F.col("created_date") == "")
             | ~(coords.coordinate_readable(F.col("latitude")) & coords.coordinate_readable(F.col("longitude"))))
    return keyed.select(*ARRIVAL, *cleaned_columns(F.col("key")), fatal.alias("fatal"))


def window_bounds_micros(start: Column, end: Column) -> tuple[Column, Column]:
    """Inclusive creation window in epoch micros: start 00:00:00 to end 23:59:59."""
    low = dates.readable_micros(F.concat(start, F.lit("T00:00:00")))
    high = dates.readable_micros(F.concat(end, F.lit("T23:59:59")))
    return low, high


def in_window(created_us: Column, start: Column, end: Column) -> Column:
    low, high = window_bounds_micros(start, end)
    return created_us.isNotNull() & (created_us >= low) & (created_us <= high)


def created_window_filter(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Arrivals created inside the window their own run asked for.

    ``load_runs`` has one small row per run and is joined by size (broadcast).
    """
    arrivals = (distinct_arrivals(records, ["unique_key", "created_date"])
                .withColumn("created_us", dates.readable_micros(F.col("created_date"))))
    windows = runs.select("run_id", "window_start", "window_end")
    return (arrivals.join(windows, "run_id")
            .where(in_window(F.col("created_us"), F.col("window_start"), F.col("window_end")))
            .select(*ARRIVAL, "unique_key", "created_date"))


def source_window_count(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Per run: arrivals received and those created inside the run's window.

    Arrivals are counted per run first; the run table is joined to the counts,
    so runs without records still get a row with zeros.
    """
    windows = runs.select("run_id", "window_start", "window_end")
    arrivals = (distinct_arrivals(records, ["created_date"])
                .select("run_id", dates.readable_micros(F.col("created_date")).alias("created_us"))
                .join(windows, "run_id"))
    counts = (arrivals.groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("fetched"),
                   F.count_if(in_window(F.col("created_us"), F.col("window_start"), F.col("window_end")))
                   .alias("records_in_window")))
    return (windows.join(counts, "run_id", "left")
            .select("run_id", "window_start", "window_end",
                    F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                    F.coalesce("records_in_window", F.lit(0)).cast("bigint").alias("records_in_window")))


def request_key_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_key_cast(tables.request_records(spark, folder))


def timestamp_normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    return timestamp_normalize(tables.request_records(spark, folder))


def coordinate_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    return coordinate_cast(tables.request_records(spark, folder))


def clean_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_records(tables.request_records(spark, folder))


def created_window_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return created_window_filter(tables.request_records(spark, folder), tables.load_runs(spark, folder))


def source_window_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_window_count(tables.load_runs(spark, folder), tables.request_records(spark, folder))
