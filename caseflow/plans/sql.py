"""Caller SQL with positional parameters over the warehouse tables.

The warehouse is exposed under the original schema's names: the fact view
``service_requests`` (one row per key) and the dimension views ``agency``,
``complaint_type``, ``descriptor`` and ``borough`` (``id, name``). Statements
go to ``spark.sql`` with their parameters bound as literals (``?`` markers),
so values are never spliced into SQL text, and Catalyst plans the statement
like any DataFrame query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.lookup import members_of
from caseflow.schemas import DIMENSIONS
from caseflow.sources import tables

# An example statement: one borough's requests by month of creation.
BOROUGH_MONTHS = """
SELECT substr(created_date, 1, 7) AS month, count(*) AS requests
FROM service_requests
WHERE borough_id IN (SELECT id FROM borough WHERE name = ?)
GROUP BY ALL
"""


def register_warehouse_views(stored: DataFrame, members: DataFrame) -> None:
    """Register the fact and dimension views on the session of ``stored``."""
    stored.dropDuplicates(["unique_key"]).createOrReplaceTempView("service_requests")
    for dim in DIMENSIONS:
        members_of(members, dim).createOrReplaceTempView(dim)


def run_sql(spark: SparkSession, statement: str, params: Sequence | None = None) -> DataFrame:
    """Run ``statement`` with positional ``params`` (``?`` markers)."""
    return spark.sql(statement, args=list(params or []))


def parameterized_sql(stored: DataFrame, members: DataFrame, statement: str = BOROUGH_MONTHS,
                      params: Sequence | None = ("MIDISLAND",)) -> DataFrame:
    """Run a caller's statement with positional parameters over the warehouse views."""
    register_warehouse_views(stored, members)
    return run_sql(stored.sparkSession, statement, params)


def parameterized_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    return parameterized_sql(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))

