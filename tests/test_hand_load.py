"""A small hand-worked load and the reports over its result.

The records below are made up for the test: two pages of one run, with a bad
key, a missing key, a record that is later reopened, an unreadable closing
date, an offset-free fraction and a negative duration.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from caseflow.operators.rejection import rejected_pages
from caseflow.plans import time_series, workload
from caseflow.schemas import DIMENSION_MEMBERS_SCHEMA, FACT_SCHEMA, REQUEST_PAGES_SCHEMA, REQUEST_RECORDS_SCHEMA

FETCHED = datetime(2024, 1, 11, 2, 0)

# (page, position, key, created, closed, agency, complaint_type, borough)
RECORDS = [
    (0, 0, "1", "2024-01-07T10:00:00.000", "2024-01-07T12:00:00.000", "A", "Noise", "NORTH"),
    (0, 1, "2", "2024-01-07T23:30:00", None, "A", "Noise", "NORTH"),
    (0, 2, "3", "2024-01-08T00:00:00", "2024-01-08T06:00:00", "OLD", "Leak", "NORTH"),
    (0, 3, "abc", "2024-01-08T01:00:00", None, "GHOST", "Noise", "NORTH"),
    (0, 4, "4", "2024-01-08T09:00:00", "not-a-date", "B", "Leak", "Unspecified"),
    (1, 0, "2", "2024-01-07T23:30:00", "2024-01-08T03:30:00", "A", "Noise", "NORTH"),
    (1, 1, "3", "2024-01-08T00:00:00", None, "B", "Leak", "NORTH"),
    (1, 2, "5", "2024-01-10T08:00:00", "2024-01-10T20:00:00", "A", "Leak", "NORTH"),
    (1, 3, "6", "2024-01-10T09:00:00.250", "2024-01-10T08:00:00.250", None, "Noise", "SOUTH"),
    (1, 4, None, "2024-01-10T10:00:00", None, "GHOST", "Noise", "SOUTH"),
]


def hand_records(spark):
    rows = [(1, page, pos, FETCHED, key, created, closed, None, None, "40.5", "-73.9", agency, ctype, "D", borough)
            for page, pos, key, created, closed, agency, ctype, borough in RECORDS]
    return spark.createDataFrame(rows, REQUEST_RECORDS_SCHEMA)


def made_up_requests(spark, rows):
    """Stored requests built for one test: (key, created, closed, agency_id, type_id)."""
    full = [(k, c, x, None, None, None, None, a, t, None, None) for k, c, x, a, t in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_moving_averages_count_rows_not_days(spark):
    days = [("2024-01-01", 2), ("2024-01-02", 4), ("2024-01-20", 6), ("2024-02-01", 8)]
    rows, key = [], 0
    for day, n in days:
        for _ in range(n):
            key += 1
            rows.append((key, f"{day}T12:00:00+00:00", None, None, None))
    stored = made_up_requests(spark, rows)
    trend = [(r["ma_7"], r["ma_30"]) for r in time_series.daily_trend(stored).orderBy("request_date").collect()]
    assert trend == [(2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (5.0, 5.0)]
    months = sorted((r["month"], r["total_requests"]) for r in time_series.monthly_volume(stored).collect())
    assert months == [("2024-01", 12), ("2024-02", 8)]


def test_threshold_and_ties(spark):
    members = spark.createDataFrame(
        [(1, "complaint_type", "Busy"), (2, "complaint_type", "Quiet")]
        + [(i, "agency", f"AG{i:02d}") for i in range(1, 17)], DIMENSION_MEMBERS_SCHEMA)
    rows, key = [], 0
    for _ in range(100):
        key += 1
        rows.append((key, "2024-01-01T00:00:00", "2024-01-01T01:00:00", 1 + key % 16, 1))
    for i in range(149):
        key += 1
        rows.append((key, "2024-01-01T00:00:00", "2024-01-01T05:00:00" if i < 99 else None, 1 + key % 16, 2))
    key += 1
    rows.append((key, "2024-01-01T00:00:00", None, 1 + key % 16, 2))
    for _ in range(6):
        key += 1
        rows.append((key, "2024-01-01T00:00:00", None, 1 + key % 16, None))
    stored = made_up_requests(spark, rows)
    difficulty = [r["complaint_type"] for r in workload.resolution_difficulty(stored, members).collect()]
    assert difficulty == ["Busy"]
    agencies = [r["agency"] for r in workload.agency_workload(stored, members).collect()]
    assert agencies == [f"AG{i:02d}" for i in range(1, 16)]


def test_csv_lines_format(spark):
    from caseflow.plans.export import csv_lines
    # made-up report rows with a comma, a quote, a null and whole-number doubles
    report = spark.createDataFrame(
        [("B, Inc", 2, 6.0, date(2024, 1, 1)), ('Say "hi"', 5, None, None), ("plain", 3, 0.1 + 0.2, date(2024, 2, 1))],
        "name string, n bigint, x double, d date")
    lines = csv_lines(report, "f.csv", ["name", "N", "X", "D"], ["name", "n", "x", "d"],
                      [F.desc("n"), F.asc("name")]).orderBy("line_number").collect()
    assert [(r["line_number"], r["line"]) for r in lines] == [
        (1, "name,N,X,D"),
        (2, '"Say ""hi""",5,,'),
        (3, "plain,3,0.30000000000000004,2024-02-01"),
        (4, '"B, Inc",2,6.0,2024-01-01'),
    ]
