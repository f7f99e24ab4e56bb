"""Which creation dates to fetch again, since a request's closing only arrives that way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import dates
from caseflow.plans.warehouse import warehouse_load_job
from caseflow.sources import tables


def refetch_plan(fact: DataFrame, runs: DataFrame) -> DataFrame:
    """Per creation date with open requests: how many, and when a run last fetched the whole date.

    ``fact`` has one row per request. A run covers a date of its window if it
    started after the date had ended. ``days_since_fetch`` counts back from the
    start of the latest run. Runs are few: each is laid out into the dates of its
    window, so dates and runs meet by equality.
    """
    open_dates = (fact.where(F.col("closed_date").isNull())
                  .select(dates.utc_date(dates.readable_micros(F.col("created_date"))).alias("request_date"))
                  .where("request_date is not null").groupBy("request_date").agg(F.count(F.lit(1)).alias("open_requests")))
    days = F.sequence(F.col("window_start").cast("date"), F.col("window_end").cast("date"))
    ended_us = (F.unix_date("request_date") + 1).cast("long") * F.lit(dates.MICROS_PER_DAY)
    covered = (runs.select("started_at", F.explode(F.when(F.col("window_start") <= F.col("window_end"), days)).alias("request_date"))
               .where(F.unix_micros("started_at") >= ended_us)
               .groupBy("request_date").agg(F.count(F.lit(1)).alias("fetches"), F.max("started_at").alias("last_fetched_at")))
    latest = runs.agg(F.max("started_at").alias("latest"))
    since = (F.unix_micros("latest") - F.unix_micros("last_fetched_at")) / F.lit(float(dates.MICROS_PER_DAY))
    return (open_dates.join(covered, "request_date", "left").crossJoin(F.broadcast(latest))  # one row
            .select("request_date", "open_requests", F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
                    "last_fetched_at", since.alias("days_since_fetch")))


def refetch_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The plan after loading all fetched records, from the runs that fetched any."""
    fetched = tables.load_runs(spark, folder).join(tables.request_records(spark, folder).select("run_id").distinct(), "run_id", "left_semi")
    return refetch_plan(warehouse_load_job(spark, folder), fetched)
