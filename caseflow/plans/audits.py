"""Per-request views and data-quality audits of the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions import calendar, dates
from caseflow.operators.lookup import attach_names
from caseflow.plans.requests import hours, request_view
from caseflow.schemas import DIMENSIONS
from caseflow.sources import tables


def star_denormalize(stored: DataFrame, members: DataFrame) -> DataFrame:
    """Each stored request with its four dimension names in place of ids.

    The fact side joins four dimension tables; each is small and planned as a
    broadcast hash join, so the request rows are not shuffled for the lookups.
    Copies of a row are identical, so they collapse with ``distinct`` (a hash
    aggregate on the whole row).
    """
    view = stored.distinct()
    named = attach_names(view, members, DIMENSIONS)
    return named.select("unique_key", "created_date", "closed_date", "resolution_description",
                        "incident_zip", "latitude", "longitude", *DIMENSIONS)


def request_durations(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Closure flag and signed resolution time in hours and days per request."""
    return (request_view(stored, unique=unique)
            .select("unique_key", "is_closed",
                    hours("resolution_us").alias("resolution_hours"))
            .withColumn("resolution_days", F.col("resolution_hours") / F.lit(24.0)))


def request_calendar_fields(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Weekday, hour (UTC) and written date, month and month start per request."""
    view = request_view(stored, F.col("created_us").isNotNull(), unique=unique)
    utc_day = dates.utc_date(F.col("created_us"))
    return view.select(
        "unique_key",
        calendar.weekday_number_from_sunday(utc_day).cast("int").alias("weekday_number"),
        calendar.weekday_name(utc_day).alias("weekday_name"),
        dates.utc_hour(F.col("created_us")).alias("hour"),
        "request_date",
        F.date_format("request_date", "yyyy-MM").alias("year_month"),
        calendar.month_start(F.col("request_date")).alias("month_start"),
    )


def stored_date_audit(stored: DataFrame) -> DataFrame:
    """Stored date values not in the canonical form, and whether they read."""
    view = stored.select("unique_key", "created_date", "closed_date").distinct()
    cells = view.select("unique_key", F.explode(F.array(
        F.struct(F.lit("created_date").alias("column_name"), F.col("created_date").alias("value")),
        F.struct(F.lit("closed_date").alias("column_name"), F.col("closed_date").alias("value")),
    )).alias("cell")).select("unique_key", "cell.column_name", "cell.value")
    return (cells.where(F.col("value").isNotNull() & ~dates.is_canonical(F.col("value")))
            .withColumn("readable", dates.readable_micros(F.col("value")).isNotNull()))


def negative_duration_audit(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Requests whose readable closing time precedes their creation time."""
    view = request_view(stored, F.col("resolution_us") < 0, unique=unique)
    return (attach_names(view, members, ["agency"])
            .select("unique_key", "agency", "created_date", "closed_date",
                    hours("resolution_us").alias("resolution_hours")))


def descriptor_top_per_type(stored: DataFrame, members: DataFrame, top: int = 3, unique: bool = False) -> DataFrame:
    """The ``top`` descriptors of each complaint type by request count.

    Ties are broken by descriptor name; the empty descriptor is a name.
    """
    view = request_view(stored, unique=unique)
    per_id = view.groupBy("complaint_type_id", "descriptor_id").agg(F.count(F.lit(1)).alias("requests"))
    per_name = (attach_names(per_id, members, ["complaint_type", "descriptor"])
                .where(F.col("complaint_type").isNotNull() & F.col("descriptor").isNotNull())
                .groupBy("complaint_type", "descriptor")
                .agg(F.sum("requests").cast("bigint").alias("requests")))
    order = Window.partitionBy("complaint_type").orderBy(F.desc("requests"), F.asc("descriptor"))
    return (per_name.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("complaint_type", F.col("rank").cast("int").alias("rank"), "descriptor", "requests"))


def star_denormalize_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_denormalize(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def request_durations_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_durations(tables.stored_requests(spark, folder))


def request_calendar_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_calendar_fields(tables.stored_requests(spark, folder))


def stored_date_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return stored_date_audit(tables.stored_requests(spark, folder))


def negative_duration_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return negative_duration_audit(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def descriptor_top_per_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return descriptor_top_per_type(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
