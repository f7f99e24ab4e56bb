"""Borough reports: complaint mix, summaries, shares, daily trend, coordinates.

The borough-by-complaint-type cells are the base of three reports; they are
aggregated by ids, named, filtered and re-aggregated by name, carrying exact
microsecond sums so every mean is independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions import calendar, dates
from caseflow.functions.rounding import round_half_even
from caseflow.operators.lookup import attach_names
from caseflow.plans.requests import duration_sums, mean_hours, request_view
from caseflow.sources import tables

# Placeholder borough the comparison reports leave out (compared exactly).
UNSPECIFIED_BOROUGH = "Unspecified"


def _borough_type_cells(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    view = request_view(stored, unique=unique)
    by_ids = view.groupBy("borough_id", "complaint_type_id").agg(
        F.count(F.lit(1)).alias("request_count"), *duration_sums())
    named = attach_names(by_ids, members, ["borough", "complaint_type"])
    return (named
            .where(F.col("borough").isNotNull() & (F.col("borough") != F.lit(UNSPECIFIED_BOROUGH))
                   & F.col("complaint_type").isNotNull())
            .groupBy("borough", "complaint_type")
            .agg(F.sum("request_count").cast("bigint").alias("request_count"),
                 F.sum("sum_us").alias("sum_us"),
                 F.sum("measured").alias("measured")))


def borough_complaints(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Requests and unrounded mean hours per (borough, complaint type).

    Null names and the borough ``Unspecified`` are left out; the mean is over
    requests with both dates readable, negative durations included.
    """
    return (_borough_type_cells(stored, members, unique=unique)
            .select("borough", "complaint_type", "request_count",
                    mean_hours("sum_us", "measured").alias("avg_resolution_hours")))


def borough_top_complaints(stored: DataFrame, members: DataFrame, top: int = 3, unique: bool = False) -> DataFrame:
    """The ``top`` complaint types of each borough by request count.

    Ties are broken by complaint type name; Spark plans the rank filter as a
    per-partition group limit ahead of the window, so only ``top`` rows per
    borough and task reach the final sort.
    """
    order = Window.partitionBy("borough").orderBy(F.desc("request_count"), F.asc("complaint_type"))
    return (borough_complaints(stored, members, unique=unique)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("borough", F.col("rank").cast("int").alias("rank"), "complaint_type",
                    "request_count", "avg_resolution_hours"))


def borough_summary(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Total requests and the mean of complaint-type means per borough.

    Each complaint type weighs the same whatever its volume; cells without a
    mean are skipped. Rounded to two places, halves to even.
    """
    return (borough_complaints(stored, members, unique=unique)
            .groupBy("borough")
            .agg(F.sum("request_count").cast("bigint").alias("total_requests"),
                 F.avg("avg_resolution_hours").alias("avg_resolution_hours"))
            .select("borough", "total_requests",
                    round_half_even(F.col("avg_resolution_hours")).alias("avg_resolution_hours")))


def borough_percent_share(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Each named borough's requests and percentage of all named requests.

    ``Unspecified`` counts as a borough here. The grand total is a window over
    the per-borough rows (one row per borough), not over requests.
    """
    view = request_view(stored, unique=unique)
    per_id = view.groupBy("borough_id").agg(F.count(F.lit(1)).alias("requests"))
    per_name = (attach_names(per_id, members, ["borough"])
                .where(F.col("borough").isNotNull())
                .groupBy("borough").agg(F.sum("requests").cast("bigint").alias("requests")))
    total = F.sum("requests").over(Window.partitionBy())
    return per_name.select("borough", "requests",
                           round_half_even(F.lit(100.0) * F.col("requests") / total).alias("pct"))


def borough_daily_trend(stored: DataFrame, members: DataFrame, rows: int = 7, unique: bool = False) -> DataFrame:
    """Daily counts per borough with a trailing mean over ``rows`` rows.

    Days without requests have no row, so the frame counts rows, not calendar
    days. The window is partitioned by borough over one row per day.
    """
    view = request_view(stored, F.col("request_date").isNotNull(), unique=unique)
    per_id = view.groupBy("borough_id", "request_date").agg(F.count(F.lit(1)).alias("daily_count"))
    per_name = (attach_names(per_id, members, ["borough"])
                .where(F.col("borough").isNotNull() & (F.col("borough") != F.lit(UNSPECIFIED_BOROUGH)))
                .groupBy("borough", "request_date")
                .agg(F.sum("daily_count").cast("bigint").alias("daily_count")))
    frame = Window.partitionBy("borough").orderBy("request_date").rowsBetween(-(rows - 1), 0)
    return per_name.withColumn("ma_7", F.avg("daily_count").over(frame))


def borough_weekday_profile(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Requests per borough and UTC weekday (Monday = 1), with the weekday's
    share of the borough's requests, for staffing by area.

    Null boroughs and ``Unspecified`` are left out, as in the other borough
    comparisons; only requests with a readable creation time count. Shares are
    unrounded; weekdays without requests have no row.
    """
    view = request_view(stored, F.col("created_us").isNotNull(), unique=unique)
    day = calendar.weekday_number_from_monday(dates.utc_date(F.col("created_us")))
    per_id = view.groupBy("borough_id", day.alias("day_number")).agg(F.count(F.lit(1)).alias("requests"))
    per_name = (attach_names(per_id, members, ["borough"])
                .where(F.col("borough").isNotNull() & (F.col("borough") != F.lit(UNSPECIFIED_BOROUGH)))
                .groupBy("borough", "day_number")
                .agg(F.sum("requests").cast("bigint").alias("requests")))
    borough_total = F.sum("requests").over(Window.partitionBy("borough"))
    names = F.element_at(F.array(*[F.lit(n) for n in calendar.WEEKDAY_NAMES_FROM_MONDAY]), F.col("day_number"))
    return per_name.select("borough", F.col("day_number").cast("int").alias("day_number"), names.alias("day"),
                           "requests", (F.lit(100.0) * F.col("requests") / borough_total).alias("share_pct"))


def coordinate_quality_summary(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Per borough (null as its own row): requests carrying usable coordinates."""
    view = request_view(stored, unique=unique)
    usable = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
              & ~F.isnan("latitude") & ~F.isnan("longitude"))
    per_id = view.groupBy("borough_id").agg(F.count(F.lit(1)).alias("requests"),
                                            F.count_if(usable).alias("with_coordinates"))
    return (attach_names(per_id, members, ["borough"])
            .groupBy("borough")
            .agg(F.sum("requests").cast("bigint").alias("requests"),
                 F.sum("with_coordinates").cast("bigint").alias("with_coordinates"))
            .withColumn("pct", F.lit(100.0) * F.col("with_coordinates") / F.col("requests")))


def borough_complaints_job(spark: SparkSession, folder: str) -> DataFrame:
    return borough_complaints(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def borough_top_complaints_job(spark: SparkSession, folder: str) -> DataFrame:
    return borough_top_complaints(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def borough_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return borough_summary(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def borough_percent_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return borough_percent_share(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def borough_daily_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return borough_daily_trend(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def borough_weekday_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return borough_weekday_profile(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def coordinate_quality_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return coordinate_quality_summary(tables.stored_requests(spark, folder),
                                      tables.dimension_members(spark, folder))
