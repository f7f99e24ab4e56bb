"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os

import pytest

from caseflow.operators.arrivals import clean_records
from caseflow.operators.dimensions import accepted_arrivals
from caseflow.operators.history import load_summary
from caseflow.plans import boroughs, time_series, workload
from caseflow.schemas import REQUEST_RECORDS_SCHEMA
from caseflow.sources import json_pages, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


REPORTS = [
    lambda s, m: workload.agency_workload(s, m),
    lambda s, m: workload.resolution_difficulty(s, m),
    lambda s, m: boroughs.borough_complaints(s, m),
    lambda s, m: boroughs.borough_top_complaints(s, m),
    lambda s, m: time_series.daily_trend(s),
    lambda s, m: time_series.weekday_profile(s),
]


@pytest.mark.parametrize("report", REPORTS)
def test_reports_run_without_python(spark, folder, report):
    df = report(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_scan_reads_only_needed_columns(spark, folder):
    df = workload.agency_workload(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
    df.collect()
    text = plan_text(df)
    assert "struct<unique_key:bigint,created_date:string,closed_date:string,agency_id:bigint>" in text
    assert "resolution_description" not in text


def test_dimension_lookup_is_broadcast(spark, folder):
    df = workload.agency_workload(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df)


def test_hot_keys_are_combined_map_side(spark, folder):
    df = boroughs.borough_complaints(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in physical and "partial_sum" in physical


def test_top_per_group_limits_before_the_window(spark, folder):
    df = boroughs.borough_top_complaints(tables.stored_requests(spark, folder),
                                         tables.dimension_members(spark, folder))
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_load_summary_shuffles_no_page_bodies(spark, folder):
    df = load_summary(tables.request_records(spark, folder), tables.request_pages(spark, folder))
    assert "first(body" not in plan_text(df)


def test_copies_of_records_are_found_without_a_table_of_all_rows(spark, folder):
    df = clean_records(tables.request_records(spark, folder))
    text = plan_text(df)
    assert "Aggregate" not in text and text.count("Exchange") == 1
    assert "Sort" not in text[text.index("Exchange"):]


def test_few_refused_pages_do_not_shuffle_large_tables_of_records(spark):
    values = {"run_id": "1L", "page": "id div 1000", "position": "int(id % 1000)", "unique_key": "string(id + 1)",
              "created_date": "if(id = 5, null, '2025-01-01T00:00:00')"}
    records = spark.range(20_000).selectExpr(*[
        f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in REQUEST_RECORDS_SCHEMA.fields])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        accepted = accepted_arrivals(records, distinct=False)
        assert "BroadcastHashJoin" in plan_text(accepted) and "Exchange hashpartitioning" not in plan_text(accepted)
        assert accepted.count() == 19_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_pages_are_parsed_once(spark):
    pages = spark.range(3).selectExpr("id as run_id", "id as page", "current_timestamp() as landed_at",
                                      """if(id = 1, '[]', '[{"unique_key":"7"},{"unique_key":8}]') as body""")
    decoded = json_pages.decode_pages(pages, keep_duplicates=True)
    assert plan_text(decoded).count("from_json(") == 1
    assert sorted((r["page"], r["position"], r["unique_key"]) for r in decoded.collect()) == [
        (0, 0, "7"), (0, 1, "8"), (2, 0, "7"), (2, 1, "8")]
