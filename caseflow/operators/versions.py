"""Every state a request has had, with the time it held.

Arrivals of a request are few, one per run whose window holds it, so a window per
key in arrival order finds where its state changes. Pages landed twice repeat
their rows; the copies stand side by side there and are counted once, which spares
the shuffle that would drop them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.arrivals import VALUE_FIELDS, cleaned_columns
from caseflow.operators.dimensions import accepted_arrivals
from caseflow.operators.rejection import rejected_pages
from caseflow.schemas import ARRIVAL
from caseflow.session import materialize
from caseflow.sources import tables
from caseflow.sources.json_pages import decode_pages


def versions(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs of equal states per ``unique_key``, from cleaned arrivals that may repeat.

    Consecutive arrivals that agree in all fields form one version; a state that
    returns later is a new one. A version holds from the start of the run that
    first brought it to the start of the next one's.
    """
    by_arrival = Window.partitionBy("unique_key").orderBy(*ARRIVAL)
    arrival, state = F.struct(*ARRIVAL), F.struct(*VALUE_FIELDS)
    marked = (arrivals
              .withColumn("is_copy", F.lag(arrival).over(by_arrival).eqNullSafe(arrival))
              .withColumn("changes", F.row_number().over(by_arrival).eqNullSafe(1) | ~F.lag(state).over(by_arrival).eqNullSafe(state))
              .withColumn("version", F.count_if("changes").over(by_arrival.rowsBetween(Window.unboundedPreceding, 0))))
    found = (marked.groupBy("unique_key", "version")
             .agg(F.count_if(~F.col("is_copy")).alias("arrivals"), F.min("run_id").alias("run_id"), F.first(state).alias("state")))
    started = runs.groupBy(F.col("run_id").alias("started_run")).agg(F.min("started_at").alias("valid_from"))
    dated = found.join(started, found["run_id"] == started["started_run"], "left")
    by_version = Window.partitionBy("unique_key").orderBy("version")
    return dated.select(
        "unique_key", "version", "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"),
        F.lead("version").over(by_version).isNull().alias("is_current"), "arrivals", "state.*")


def request_version_history(records: DataFrame, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """The versions of every request in fetched records and landed pages.

    Records without a usable key and pages that the warehouse refuses have no part.
    """
    refused = materialize(rejected_pages(records, pages))
    decoded = decode_pages(pages, keep_duplicates=True)
    received = [accepted_arrivals(rows, refused.where(F.col("source") == source), distinct=False)
                .select(*ARRIVAL, *cleaned_columns(F.col("key"))) for rows, source in ((records, "records"), (decoded, "pages"))]
    return versions(received[0].unionByName(received[1]), runs)


def request_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_version_history(tables.request_records(spark, folder), tables.request_pages(spark, folder),
                                   tables.load_runs(spark, folder))
