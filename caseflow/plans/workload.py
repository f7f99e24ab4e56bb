"""Workload and resolution reports by agency, complaint type and ZIP code.

Each report aggregates the request view by dimension *id* first (a partial and a
final hash aggregate around one small shuffle), attaches names to the few
aggregated rows, and re-aggregates by name from exact sums, so results do not
depend on how ids map to names or on partitioning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import dates
from caseflow.functions.rounding import round_half_up
from caseflow.operators.lookup import attach_names
from caseflow.plans.requests import duration_sums, hours, mean_hours, request_view
from caseflow.sources import tables


def _by_name(view: DataFrame, members: DataFrame, dims: list[str], extra_keys: list[str],
             aggs: list) -> DataFrame:
    """Aggregate by ids (+ extra keys), attach names, drop ids."""
    ids = [f"{d}_id" for d in dims]
    grouped = view.groupBy(*ids, *extra_keys).agg(*aggs)
    return attach_names(grouped, members, dims).drop(*ids)


def agency_workload(stored: DataFrame, members: DataFrame, top: int = 15, unique: bool = False) -> DataFrame:
    """The ``top`` busiest agencies with closures, closure rate and mean hours.

    Closed means ``closed_date`` is present, readable or not; the mean covers
    requests with both dates readable, negative durations included. Rate and
    mean are rounded to two places, halves away from zero. Ties in the request
    count are broken by agency name.
    """
    view = request_view(stored, unique=unique)
    cells = _by_name(view, members, ["agency"], [], [
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("is_closed")).alias("closed_requests"),
        *duration_sums(),
    ])
    per_agency = (cells.where(F.col("agency").isNotNull())
                  .groupBy("agency")
                  .agg(F.sum("total_requests").alias("total_requests"),
                       F.sum("closed_requests").alias("closed_requests"),
                       F.sum("sum_us").alias("sum_us"),
                       F.sum("measured").alias("measured")))
    return (per_agency
            .select(
                "agency",
                F.col("total_requests").cast("bigint").alias("total_requests"),
                F.col("closed_requests").cast("bigint").alias("closed_requests"),
                round_half_up(F.lit(100.0) * F.col("closed_requests") / F.col("total_requests"))
                .alias("resolution_rate_pct"),
                round_half_up(mean_hours("sum_us", "measured")).alias("avg_resolution_hours"),
            )
            .orderBy(F.desc("total_requests"), F.asc("agency"))
            .limit(top))


def resolution_difficulty(stored: DataFrame, members: DataFrame, min_closed: int = 100,
                          top: int = 15, unique: bool = False) -> DataFrame:
    """The ``top`` complaint types with the longest mean resolution, in days.

    Only closed requests (closed text present) with a named complaint type
    count; a type needs at least ``min_closed`` of them. Mean, least and
    greatest days are over requests with both dates readable, rounded to two
    places (halves away from zero); ordering uses the rounded mean, nulls last,
    then the name.
    """
    view = request_view(stored, F.col("is_closed"), unique=unique)
    cells = _by_name(view, members, ["complaint_type"], [], [
        F.count(F.lit(1)).alias("total_requests"),
        *duration_sums(),
        F.min("resolution_us").alias("min_us"),
        F.max("resolution_us").alias("max_us"),
    ])
    per_type = (cells.where(F.col("complaint_type").isNotNull())
                .groupBy("complaint_type")
                .agg(F.sum("total_requests").alias("total_requests"),
                     F.sum("sum_us").alias("sum_us"),
                     F.sum("measured").alias("measured"),
                     F.min("min_us").alias("min_us"),
                     F.max("max_us").alias("max_us"))
                .where(F.col("total_requests") >= min_closed))
    day = F.lit(float(dates.MICROS_PER_DAY))
    return (per_type
            .select(
                "complaint_type",
                F.col("total_requests").cast("bigint").alias("total_requests"),
                round_half_up(mean_hours("sum_us", "measured") / F.lit(24.0)).alias("avg_resolution_days"),
                round_half_up(F.col("min_us").cast("double") / day).alias("min_resolution_days"),
                round_half_up(F.col("max_us").cast("double") / day).alias("max_resolution_days"),
            )
            .orderBy(F.desc_nulls_last("avg_resolution_days"), F.asc("complaint_type"))
            .limit(top))


def agency_complaint_matrix(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Requests and closures for every named (agency, complaint type) pair."""
    view = request_view(stored, unique=unique)
    cells = _by_name(view, members, ["agency", "complaint_type"], [], [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_closed")).alias("closed_requests"),
    ])
    return (cells.where(F.col("agency").isNotNull() & F.col("complaint_type").isNotNull())
            .groupBy("agency", "complaint_type")
            .agg(F.sum("requests").cast("bigint").alias("requests"),
                 F.sum("closed_requests").cast("bigint").alias("closed_requests")))


def agency_monthly_workload(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Monthly volume, closures, closure percentage and mean hours per agency."""
    view = request_view(stored, F.col("request_date").isNotNull(), unique=unique)
    cells = _by_name(view, members, ["agency"], ["year_month"], [
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("is_closed")).alias("closed_requests"),
        *duration_sums(),
    ])
    return (cells.where(F.col("agency").isNotNull())
            .groupBy("agency", "year_month")
            .agg(F.sum("total_requests").alias("total_requests"),
                 F.sum("closed_requests").alias("closed_requests"),
                 F.sum("sum_us").alias("sum_us"),
                 F.sum("measured").alias("measured"))
            .select("agency", "year_month",
                    F.col("total_requests").cast("bigint").alias("total_requests"),
                    F.col("closed_requests").cast("bigint").alias("closed_requests"),
                    (F.lit(100.0) * F.col("closed_requests") / F.col("total_requests")).alias("closed_pct"),
                    mean_hours("sum_us", "measured").alias("avg_resolution_hours")))


def agency_resolution_trend(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Per agency and month: measured requests and mean, least, greatest hours."""
    view = request_view(stored, F.col("request_date").isNotNull() & F.col("resolution_us").isNotNull(), unique=unique)
    cells = _by_name(view, members, ["agency"], ["year_month"], [
        *duration_sums(),
        F.min("resolution_us").alias("min_us"),
        F.max("resolution_us").alias("max_us"),
    ])
    return (cells.where(F.col("agency").isNotNull())
            .groupBy("agency", "year_month")
            .agg(F.sum("sum_us").alias("sum_us"),
                 F.sum("measured").alias("measured"),
                 F.min("min_us").alias("min_us"),
                 F.max("max_us").alias("max_us"))
            .select("agency", "year_month",
                    F.col("measured").cast("bigint").alias("measured"),
                    mean_hours("sum_us", "measured").alias("avg_resolution_hours"),
                    hours("min_us").alias("min_resolution_hours"),
                    hours("max_us").alias("max_resolution_hours")))


def resolution_within_hours(stored: DataFrame, members: DataFrame, within_hours: float = 24, unique: bool = False) -> DataFrame:
    """Per complaint type: measurable closures and the share within ``within_hours``."""
    view = request_view(stored, F.col("resolution_us").isNotNull(), unique=unique)
    limit_us = F.lit(float(within_hours) * dates.MICROS_PER_HOUR)
    cells = _by_name(view, members, ["complaint_type"], [], [
        F.count(F.lit(1)).alias("measured"),
        F.count_if(F.col("resolution_us") <= limit_us).alias("within"),
    ])
    return (cells.where(F.col("complaint_type").isNotNull())
            .groupBy("complaint_type")
            .agg(F.sum("measured").cast("bigint").alias("measured"),
                 F.sum("within").cast("bigint").alias("within"))
            .withColumn("within_pct", F.lit(100.0) * F.col("within") / F.col("measured")))


def agency_sla_breaches(stored: DataFrame, members: DataFrame, target_hours: float = 72,
                        unique: bool = False) -> DataFrame:
    """Per agency and creation month: measurable closures and those that took
    longer than ``target_hours`` (a service-level target), with their share.

    Only requests with both dates readable count (negative durations are
    within target); null agencies and unreadable creation dates are left out.
    """
    view = request_view(stored, F.col("request_date").isNotNull() & F.col("resolution_us").isNotNull(), unique=unique)
    limit_us = F.lit(float(target_hours) * dates.MICROS_PER_HOUR)
    cells = _by_name(view, members, ["agency"], ["year_month"], [
        F.count(F.lit(1)).alias("measured"),
        F.count_if(F.col("resolution_us") > limit_us).alias("breaches"),
    ])
    return (cells.where(F.col("agency").isNotNull())
            .groupBy("agency", "year_month")
            .agg(F.sum("measured").cast("bigint").alias("measured"),
                 F.sum("breaches").cast("bigint").alias("breaches"))
            .withColumn("breach_pct", F.lit(100.0) * F.col("breaches") / F.col("measured")))


def zip_workload(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Requests, closures and mean hours per five-digit incident ZIP code."""
    zip5 = F.substring("incident_zip", 1, 5)
    view = request_view(stored, zip5.rlike("^[0-9]{5}$"), unique=unique).withColumn("zip5", zip5)
    return (view.groupBy("zip5")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("is_closed")).alias("closed_requests"),
                 *duration_sums())
            .select("zip5", "requests", "closed_requests",
                    mean_hours("sum_us", "measured").alias("avg_resolution_hours")))


def latest_creation_micros(stored: DataFrame) -> int | None:
    """The latest readable creation time, UTC epoch microseconds.

    One scalar from a single aggregate job (partial max per task, then one
    row), so nothing but that value reaches the driver.
    """
    row = stored.agg(F.max(dates.readable_micros(F.col("created_date"))).alias("t")).first()
    return None if row is None else row["t"]


def _as_of_micros(stored: DataFrame, as_of: datetime | None) -> Column:
    if as_of is not None:
        return F.unix_micros(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z").cast("timestamp"))
    return F.lit(latest_creation_micros(stored)).cast("bigint")


def open_backlog_by_agency(stored: DataFrame, members: DataFrame,
                           as_of: datetime | None = None, unique: bool = False) -> DataFrame:
    """Open requests per agency (null agency kept), oldest creation, mean age.

    ``as_of`` (UTC wall clock) defaults to the latest readable creation time;
    only that scalar is computed ahead of the report.
    """
    view = request_view(stored, ~F.col("is_closed"), unique=unique)
    aged = view.withColumn("age_us", _as_of_micros(stored, as_of) - F.col("created_us"))
    cells = _by_name(aged, members, ["agency"], [], [
        F.count(F.lit(1)).alias("open_requests"),
        F.min("created_us").alias("oldest_us"),
        *duration_sums("age_us"),
    ])
    return (cells.groupBy("agency")
            .agg(F.sum("open_requests").cast("bigint").alias("open_requests"),
                 F.min("oldest_us").alias("oldest_us"),
                 F.sum("sum_us").alias("sum_us"),
                 F.sum("measured").alias("measured"))
            .select("agency", "open_requests",
                    dates.micros_to_timestamp(F.col("oldest_us")).alias("oldest_created"),
                    (mean_hours("sum_us", "measured") / F.lit(24.0)).alias("mean_age_days")))


# Age bands of open requests: (upper bound in days, exclusive; label).
AGE_BANDS = [(1.0, "<1d"), (7.0, "1-7d"), (30.0, "7-30d"), (90.0, "30-90d")]
OLDEST_BAND = ">=90d"


def open_request_aging(stored: DataFrame, members: DataFrame,
                       as_of: datetime | None = None, unique: bool = False) -> DataFrame:
    """Open requests per agency and age band (``<1d`` ... ``>=90d``)."""
    view = request_view(stored, ~F.col("is_closed") & F.col("created_us").isNotNull(), unique=unique)
    age_us = _as_of_micros(stored, as_of) - F.col("created_us")
    band = F.lit(OLDEST_BAND)
    for upper, label in reversed(AGE_BANDS):
        band = F.when(age_us < F.lit(int(upper * dates.MICROS_PER_DAY)), F.lit(label)).otherwise(band)
    banded = view.withColumn("band", band)
    cells = _by_name(banded, members, ["agency"], ["band"], [F.count(F.lit(1)).alias("open_requests")])
    return (cells.groupBy("agency", "band")
            .agg(F.sum("open_requests").cast("bigint").alias("open_requests")))


def agency_workload_job(spark: SparkSession, folder: str) -> DataFrame:
    return agency_workload(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def resolution_difficulty_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolution_difficulty(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def agency_complaint_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return agency_complaint_matrix(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def agency_monthly_workload_job(spark: SparkSession, folder: str) -> DataFrame:
    return agency_monthly_workload(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def agency_resolution_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return agency_resolution_trend(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def resolution_within_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolution_within_hours(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def agency_sla_breaches_job(spark: SparkSession, folder: str) -> DataFrame:
    return agency_sla_breaches(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def zip_workload_job(spark: SparkSession, folder: str) -> DataFrame:
    return zip_workload(tables.stored_requests(spark, folder))


def open_backlog_by_agency_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_backlog_by_agency(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def open_request_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_request_aging(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))

