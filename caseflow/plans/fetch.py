"""The whole job from the remote service to the reports: fetch a window, load it, analyse it.

The service changes while it is read, and a load reads its input several times. So
the fetched records are landed as a table first, once, as a run of their own.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.export import analysis_run
from caseflow.plans.warehouse import run_load
from caseflow.schemas import DIMENSION_MEMBERS_SCHEMA, FACT_SCHEMA, RECORD_FIELDS
from caseflow.sources import tables
from caseflow.sources.paged_api import count_in_window, read_paged_requests

LOOK_BACK_DAYS = 7


class Fetched(NamedTuple):
    """What a fetch brought: its window, the records received and how many the service had announced, if it said so."""

    start: str
    end: str
    records: int
    announced: int | None

    def __str__(self) -> str:
        known = "an unknown number" if self.announced is None else f"{self.announced}"
        return f"{self.records} of {known} records created from {self.start} to {self.end}"


def default_window(today: date | None = None) -> tuple[str, str]:
    """Today (UTC) and the seven days before it."""
    end = today or datetime.now(timezone.utc).date()
    return str(end - timedelta(days=LOOK_BACK_DAYS)), str(end)


def land(received: DataFrame, target: str, run_id: int = 1) -> DataFrame:
    """Write records as ``page, position`` and the source's fields came in, as the records of one run; read them back."""
    (received.select(F.lit(run_id).cast("long").alias("run_id"), "page", "position", F.current_timestamp().alias("fetched_at"), *RECORD_FIELDS)
     .write.mode("errorifexists").parquet(tables.table_path(target, "request_records")))
    return tables.request_records(received.sparkSession, target)


def load_and_report(records: DataFrame, target: str) -> DataFrame:
    """Load ``records`` into an empty warehouse in ``target`` and write every report into its folder ``reports``."""
    spark = records.sparkSession
    fact = run_load(spark, spark.createDataFrame([], FACT_SCHEMA), spark.createDataFrame([], DIMENSION_MEMBERS_SCHEMA), records, target)
    analysis_run(fact, tables.dimension_members(spark, target), f"{target}/reports")
    return fact


def fetch_load_report(spark: SparkSession, url: str, target: str, start: str | None = None, end: str | None = None,
                      token: str | None = None, **options) -> tuple[DataFrame, Fetched]:
    """Fetch the requests created from ``start`` to ``end``, load them into the new folder ``target`` and report.

    Without dates, the window is ``default_window``; with one of them, it spans as
    many days from it. ``options`` are those of the paged source, such as
    ``page_size``. The service is asked for the window's record count first; if
    it cannot say, the job goes on without. Returns the fact table and what was
    fetched.
    """
    if start and not end:
        end = str(date.fromisoformat(start) + timedelta(days=LOOK_BACK_DAYS))
    elif end and not start:
        start = str(date.fromisoformat(end) - timedelta(days=LOOK_BACK_DAYS))
    elif not start:
        start, end = default_window()
    announced = count_in_window(url, start, end, token)
    if token:
        options["token"] = token
    records = land(read_paged_requests(spark, url, start, end, **options), target)
    fetched = Fetched(start, end, records.count(), announced)
    return load_and_report(records, target), fetched
