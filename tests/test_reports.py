"""Written reports, quarantined pages, and filters that run before copies are dropped."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from caseflow.operators import rejection
from caseflow.plans import audits, export, time_series, workload
from caseflow.schemas import REQUEST_PAGES_SCHEMA, REQUEST_RECORDS_SCHEMA
from caseflow.sources import tables


def test_analysis_writes_every_report(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    stored, members = tables.stored_requests(spark, folder), tables.dimension_members(spark, folder)
    listed = {r["report"]: r["rows"] for r in export.analysis_run(stored, members, scratch).collect()}
    assert listed == {name: df.count() for name, df in export.all_reports(stored, members).items()}
    assert spark.read.parquet(f"{scratch}/daily_trend").schema.names == time_series.daily_trend(stored).columns
    published = ["agency_workload", "resolution_difficulty", "borough_summary", "monthly_volume"]
    for (name, header, _), report in zip(export.EXPORTS, published):
        lines = Path(scratch, name).read_text().splitlines()
        assert lines[0] == ",".join(header) and len(lines) == 1 + listed[report]
    with pytest.raises(FileExistsError):
        export.write_reports(stored, members, scratch)


def test_refused_pages_are_kept_whole(spark, scratch):
    # made-up records and pages; page 1 of each source holds a record without a creation date
    texts = [None] * 8
    records = spark.createDataFrame([(1, 0, 0, None, "1", "2024-01-01", None, *texts), (1, 1, 0, None, "2", None, None, *texts),
                                     (1, 1, 1, None, "3", "2024-01-01", None, *texts)], REQUEST_RECORDS_SCHEMA)
    good, bad = '[{"unique_key":"4","created_date":"2024-01-01"}]', '[{"unique_key":"5"}]'
    pages = spark.createDataFrame([(2, 0, None, good), (2, 1, None, bad)], REQUEST_PAGES_SCHEMA)
    refused = rejection.rejected_pages(records, pages)
    rejection.quarantine(refused, records, pages, f"{scratch}/kept")
    assert {r["unique_key"] for r in spark.read.parquet(f"{scratch}/kept/records").collect()} == {"2", "3"}
    assert [r["body"] for r in spark.read.parquet(f"{scratch}/kept/pages").collect()] == [bad]


@pytest.mark.parametrize("report", [
    audits.negative_duration_audit, workload.resolution_difficulty, workload.agency_resolution_trend,
    workload.agency_sla_breaches, workload.resolution_within_hours, workload.open_backlog_by_agency,
    workload.open_request_aging, lambda stored, members: workload.zip_workload(stored)])
def test_filters_run_before_copies_are_dropped(spark, data_root, report):
    folder = os.path.join(data_root, "sf0.001")
    df = report(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle = next(k for k, line in enumerate(lines) if "hashpartitioning(unique_key" in line)
    below = [line for line in lines[shuffle:] if "Filter" in line]
    assert below and any(word in below[0] for word in ("closed_date", "incident_zip"))
