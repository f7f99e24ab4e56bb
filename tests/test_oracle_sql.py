"""Each query that has reference SQL gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import pytest

import caseflow
from tests.compare import assert_same_rows

TABLES = ["stored_requests", "dimension_members", "request_records", "request_pages", "load_runs"]
MODULES = ["caseflow.plans.workload", "caseflow.plans.boroughs", "caseflow.plans.time_series",
           "caseflow.plans.audits", "caseflow.operators.checks", "caseflow.operators.arrivals",
           "caseflow.operators.history", "caseflow.operators.rejection", "caseflow.operators.dimensions",
           "caseflow.operators.upsert", "caseflow.plans.warehouse", "caseflow.sources.json_pages"]

SQL_FILES = sorted(Path(caseflow.__file__).parent.rglob("*.sql"))


def job_for(name):
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        if hasattr(module, f"{name}_job"):
            return getattr(module, f"{name}_job")
    raise LookupError(name)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_sql(spark, request, which, sql_file):
    folder = request.getfixturevalue(which)
    expected = duckdb_rows(folder, sql_file.read_text())
    actual = [tuple(r) for r in job_for(sql_file.stem)(spark, folder).collect()]
    assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6)
