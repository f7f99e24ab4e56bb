"""Demand over time: daily, monthly, weekday and hourly series.

Every series is aggregated first, so the windows that follow (moving averages,
running totals, month-over-month change, anomaly baselines) run over one row
per day or month. Those windows are unpartitioned by nature, which is safe: the
number of calendar days bounds their input, whatever the number of requests.

``request_date`` is the date written in the first ten characters of the
creation text (no offset shift); weekday and hour come from the UTC creation
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions import calendar, dates
from caseflow.functions.rounding import round_half_even
from caseflow.operators.lookup import attach_names
from caseflow.plans.requests import request_view
from caseflow.sources import tables


def daily_counts(stored: DataFrame, unique: bool = False) -> DataFrame:
    """``request_date, daily_count`` for dates with at least one request."""
    return (request_view(stored, F.col("request_date").isNotNull(), unique=unique)
            .groupBy("request_date")
            .agg(F.count(F.lit(1)).alias("daily_count")))


def _by_date(rows_before: int, rows_after: int = 0):
    return Window.orderBy("request_date").rowsBetween(rows_before, rows_after)


def daily_trend(stored: DataFrame, short_rows: int = 7, long_rows: int = 30, unique: bool = False) -> DataFrame:
    """Daily counts with trailing means over 7 and 30 rows (not calendar days)."""
    return (daily_counts(stored, unique=unique)
            .select("request_date", "daily_count",
                    F.date_format("request_date", "yyyy-MM").alias("year_month"),
                    F.avg("daily_count").over(_by_date(-(short_rows - 1))).alias("ma_7"),
                    F.avg("daily_count").over(_by_date(-(long_rows - 1))).alias("ma_30")))


def monthly_volume(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Total requests per month with data, with the month's first day."""
    return (daily_counts(stored, unique=unique)
            .groupBy(F.date_format("request_date", "yyyy-MM").alias("month"))
            .agg(F.sum("daily_count").cast("bigint").alias("total_requests"))
            .withColumn("month_date", F.to_date(F.concat(F.col("month"), F.lit("-01")))))


def recent_months(stored: DataFrame, months: int = 12, unique: bool = False) -> DataFrame:
    """The monthly totals of the latest ``months`` months that have data."""
    return (monthly_volume(stored, unique=unique)
            .orderBy(F.desc("month")).limit(months)
            .orderBy("month"))


def month_over_month_change(stored: DataFrame) -> DataFrame:
    """Each month's total beside the previous month with data, and the change."""
    order = Window.orderBy("month")
    return (monthly_volume(stored)
            .select("month", "total_requests",
                    F.lag("total_requests").over(order).alias("prev_total"))
            .withColumn("change_pct",
                        F.lit(100.0) * (F.col("total_requests") - F.col("prev_total")) / F.col("prev_total")))


def month_of_year_profile(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Requests per calendar month pooled over years, and the mean per year."""
    return (daily_counts(stored, unique=unique)
            .groupBy(F.month("request_date").cast("int").alias("month_number"))
            .agg(F.sum("daily_count").cast("bigint").alias("total_requests"),
                 F.countDistinct(F.year("request_date")).cast("bigint").alias("years"))
            .withColumn("mean_per_year", F.col("total_requests") / F.col("years")))


def cumulative_daily_requests(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Daily counts with the running total over this and all earlier dates."""
    running = Window.orderBy("request_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily_counts(stored, unique=unique)
            .withColumn("running_total", F.sum("daily_count").over(running).cast("bigint")))


def anomaly_days(stored: DataFrame, baseline_rows: int = 28, sigmas: float = 3.0, unique: bool = False) -> DataFrame:
    """Days whose count exceeds mean + ``sigmas`` x sd of the preceding rows.

    The baseline is exactly the ``baseline_rows`` preceding rows of the daily
    series (the day itself excluded); days with fewer preceding rows are not
    flagged. The deviation is the population standard deviation.
    """
    before = _by_date(-baseline_rows, -1)
    return (daily_counts(stored, unique=unique)
            .select("request_date", "daily_count",
                    F.row_number().over(Window.orderBy("request_date")).alias("row_number"),
                    F.avg("daily_count").over(before).alias("baseline_mean"),
                    F.stddev_pop("daily_count").over(before).alias("baseline_sd"))
            .where((F.col("row_number") > baseline_rows)
                   & (F.col("daily_count") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd")))
            .drop("row_number"))


def _readable_creations(stored: DataFrame, unique: bool = False) -> DataFrame:
    return request_view(stored, F.col("created_us").isNotNull(), unique=unique)


def _weekday_from_monday() -> Column:
    return calendar.weekday_number_from_monday(dates.utc_date(F.col("created_us")))


def _weekday_names(number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in calendar.WEEKDAY_NAMES_FROM_MONDAY]), number)


def weekday_profile(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Seven rows, Monday to Sunday: requests (null when none) and share.

    The seven days come from a seven-row range left-joined to the counts, so a
    day without requests keeps its row with nulls rather than zeros.
    """
    days = stored.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("day_number"))
    counts = (_readable_creations(stored, unique=unique)
              .groupBy(_weekday_from_monday().alias("day_number"))
              .agg(F.count(F.lit(1)).alias("requests")))
    total = F.sum("requests").over(Window.partitionBy())
    return (days.join(counts, "day_number", "left")
            .select(_weekday_names(F.col("day_number")).alias("day"), "day_number", "requests",
                    round_half_even(F.lit(100.0) * F.col("requests") / total).alias("percentage")))


def hourly_profile(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Requests by UTC hour of creation, hours with requests only."""
    return (_readable_creations(stored, unique=unique)
            .groupBy(dates.utc_hour(F.col("created_us")).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("requests")))


def weekday_hour_matrix(stored: DataFrame, unique: bool = False) -> DataFrame:
    """Requests per (weekday, hour) cell with requests; Monday is day 1."""
    counts = (_readable_creations(stored, unique=unique)
              .groupBy(_weekday_from_monday().alias("day_number"),
                       dates.utc_hour(F.col("created_us")).alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("requests")))
    return counts.select("day_number", _weekday_names(F.col("day_number")).alias("day"), "hour_of_day", "requests")


def complaint_type_monthly_trend(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Monthly requests per complaint type and its share of the month's typed requests."""
    view = request_view(stored, F.col("request_date").isNotNull(), unique=unique)
    per_id = view.groupBy("complaint_type_id", "year_month").agg(F.count(F.lit(1)).alias("requests"))
    per_name = (attach_names(per_id, members, ["complaint_type"])
                .where(F.col("complaint_type").isNotNull())
                .groupBy("complaint_type", "year_month")
                .agg(F.sum("requests").cast("bigint").alias("requests")))
    month_total = F.sum("requests").over(Window.partitionBy("year_month"))
    return per_name.withColumn("share_pct", F.lit(100.0) * F.col("requests") / month_total)


def daily_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_trend(tables.stored_requests(spark, folder))


def monthly_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_volume(tables.stored_requests(spark, folder))


def recent_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return recent_months(tables.stored_requests(spark, folder))


def month_over_month_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return month_over_month_change(tables.stored_requests(spark, folder))


def month_of_year_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return month_of_year_profile(tables.stored_requests(spark, folder))


def cumulative_daily_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_daily_requests(tables.stored_requests(spark, folder))


def anomaly_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_days(tables.stored_requests(spark, folder))


def weekday_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_profile(tables.stored_requests(spark, folder))


def hourly_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_profile(tables.stored_requests(spark, folder))


def weekday_hour_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_hour_matrix(tables.stored_requests(spark, folder))


def complaint_type_monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return complaint_type_monthly_trend(tables.stored_requests(spark, folder),
                                        tables.dimension_members(spark, folder))
