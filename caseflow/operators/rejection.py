"""Whole-page refusal.

The warehouse refuses a whole page when one of its records has a usable key but
no creation date, or a coordinate that cannot be read. Such pages are
listed (a quarantine output) and none of their records is applied: no
dimension member and no fact row comes from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import coords, keys
from caseflow.operators.arrivals import distinct_arrivals
from caseflow.session import materialize, run_folder
from caseflow.sources import tables
from caseflow.sources.json_pages import decode_pages

PAGE = ["run_id", "page"]

# The fields page refusal looks at.
REFUSAL_FIELDS = ["unique_key", "created_date", "latitude", "longitude"]


def missing_created(created: Column) -> Column:
    return created.isNull() | (created == "")


def fatal_record(df: DataFrame) -> Column:
    """True for a record with a usable key that the warehouse cannot store."""
    usable = keys.usable_key(F.col("unique_key")).isNotNull()
    return usable & (missing_created(F.col("created_date"))
                     | ~coords.coordinate_readable(F.col("latitude"))
                     | ~coords.coordinate_readable(F.col("longitude")))


def refused_pages(arrivals: DataFrame, source: str) -> DataFrame:
    """Refused pages of one source, from its distinct arrivals.

    Only fatal records reach the aggregation, so it is small; the reason is
    that of the page's first fatal record.
    """
    reason = F.when(missing_created(F.col("created_date")), F.lit("created_date")).otherwise(F.lit("coordinate"))
    return (arrivals.where(fatal_record(arrivals))
            .groupBy(*PAGE)
            .agg(F.min("position").alias("first_position"),
                 F.count(F.lit(1)).alias("fatal_records"),
                 F.min_by(reason, F.col("position")).alias("reason"))
            .select(F.lit(source).alias("source"), *PAGE,
                    F.col("first_position").cast("int").alias("first_position"),
                    "fatal_records", "reason"))


def rejected_pages(records: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Refused pages of the decoded records and, if given, of landed pages."""
    out = refused_pages(distinct_arrivals(records, REFUSAL_FIELDS), "records")
    if pages is not None:
        out = out.unionByName(refused_pages(decode_pages(pages), "pages"))
    return out


def without_refused_pages(arrivals: DataFrame, refused: DataFrame) -> DataFrame:
    """Arrivals not on a refused page (left-anti join on the page).

    The refused-page list is usually tiny and is then broadcast by size;
    should many pages be refused, the join falls back to a shuffle.
    """
    return arrivals.join(refused.select(*PAGE), PAGE, "left_anti")


def quarantine(refused: DataFrame, records: DataFrame, pages: DataFrame, target: str) -> None:
    """Keep what was refused, whole, in ``target``: fetched records and landed pages.

    Both are written as received, so that they can be mended and loaded again.
    """
    for source, received in (("records", records), ("pages", pages)):
        of_source = refused.where(F.col("source") == source).select(*PAGE)
        received.join(of_source, PAGE, "left_semi").write.mode("errorifexists").parquet(f"{target}/{source}")


def rejected_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """List the refused pages and keep their content in a quarantine folder."""
    records, pages = tables.request_records(spark, folder), tables.request_pages(spark, folder)
    refused = materialize(rejected_pages(records, pages))
    quarantine(refused, records, pages, run_folder(spark, "quarantine"))
    return refused
