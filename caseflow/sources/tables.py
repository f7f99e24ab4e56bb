"""Readers for the warehouse tables and the landed source data.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. The readers pass
an explicit schema, so the scan never infers types and a text field stays text
even when a file happens to hold only digits. Column pruning and filter pushdown
reach the Parquet scan because nothing here forces a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow import schemas

_SCHEMAS = {
    "request_records": schemas.REQUEST_RECORDS_SCHEMA,
    "request_pages": schemas.REQUEST_PAGES_SCHEMA,
    "dimension_members": schemas.DIMENSION_MEMBERS_SCHEMA,
    "stored_requests": schemas.FACT_SCHEMA,
    "load_runs": schemas.LOAD_RUNS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Only the declared columns are returned: a snapshot partitioned by key
    range (written by stream compaction) reads like any other.
    """
    schema = _SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(folder, name))
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def stored_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_requests")


def dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dimension_members")


def request_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_records")


def request_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_pages")


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_runs")


# The warehouse's own tables: the four dimensions (in one table) and the facts.
WAREHOUSE_TABLES = ["dimension_members", "stored_requests"]


def create_tables(spark: SparkSession, folder: str) -> list[str]:
    """Create the warehouse tables in ``folder`` where they do not exist yet.

    Each missing table is written empty with its declared schema; an existing
    table is left exactly as it is (write mode ``ignore``). Returns the paths.
    """
    paths = []
    for name in WAREHOUSE_TABLES:
        path = table_path(folder, name)
        spark.createDataFrame([], _SCHEMAS[name]).write.mode("ignore").parquet(path)
        paths.append(path)
    return paths
