"""Sketch-based estimates: distinct counts, heavy hitters and quantiles.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) merge per task and cross the shuffle as small
sketches, so their cost does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions import dates, keys
from caseflow.operators.lookup import attach_names
from caseflow.plans.requests import request_view
from caseflow.sources import tables


def approx_distinct_descriptors(stored: DataFrame, members: DataFrame, rsd: float = 0.01, unique: bool = False) -> DataFrame:
    """Estimated distinct descriptor names per complaint type.

    Both names are attached with size-planned (broadcast) joins; descriptor ids
    without a member give no name and are not counted.
    """
    view = request_view(stored, unique=unique).select("unique_key", "complaint_type_id", "descriptor_id")
    named = attach_names(view, members, ["complaint_type", "descriptor"])
    return (named.where(F.col("complaint_type").isNotNull())
            .groupBy("complaint_type")
            .agg(F.approx_count_distinct("descriptor", rsd=rsd).cast("bigint").alias("est_descriptors")))


def approx_distinct_requests_per_month(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct usable request keys per month of creation."""
    key = keys.usable_key(F.col("unique_key"))
    month = dates.year_month(F.col("created_date"))
    return (records.select(key.alias("key"), month.alias("year_month"))
            .where(F.col("key").isNotNull() & F.col("year_month").isNotNull())
            .groupBy("year_month")
            .agg(F.approx_count_distinct("key", rsd=rsd).cast("bigint").alias("est_requests")))


def approx_heavy_complaint_types(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Complaint types holding at least ``share`` of all typed records.

    Per-type counts are exact here: they combine map-side into one row per
    type and task, which is already sketch-sized (the number of types), so a
    frequency sketch would only add error. The total is a window over the
    per-type rows.
    """
    counts = (records.where(F.col("complaint_type").isNotNull())
              .groupBy("complaint_type").agg(F.count(F.lit(1)).alias("est_count")))
    total = F.sum("est_count").over(Window.partitionBy())
    return (counts.withColumn("n", total)
            .where(F.col("est_count") >= F.lit(share) * F.col("n"))
            .select("complaint_type", F.col("est_count").cast("bigint").alias("est_count")))


def approx_resolution_quantiles(stored: DataFrame, members: DataFrame, accuracy: int = 10000, unique: bool = False) -> DataFrame:
    """Median and 90th percentile of resolution hours per agency (estimated).

    With ``accuracy`` 10000 the rank error is at most 0.01% of the group size.
    """
    view = (request_view(stored, F.col("resolution_us").isNotNull(), unique=unique)
            .select("agency_id", (F.col("resolution_us").cast("double") / F.lit(float(dates.MICROS_PER_HOUR)))
                    .alias("hours")))
    named = attach_names(view, members, ["agency"]).where(F.col("agency").isNotNull())
    return (named.groupBy("agency")
            .agg(F.count(F.lit(1)).alias("measured"),
                 F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"))
            .select("agency", "measured", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))


def approx_distinct_descriptors_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_descriptors(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def approx_distinct_requests_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_requests_per_month(tables.request_records(spark, folder))


def approx_heavy_complaint_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_complaint_types(tables.request_records(spark, folder))


def approx_resolution_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_resolution_quantiles(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
