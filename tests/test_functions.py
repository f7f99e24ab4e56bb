"""Column functions on hand-made values, including malformed ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from caseflow.functions import coords, dates, keys
from caseflow.functions.rounding import round_half_even, round_half_up


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_usable_key(spark):
    values = [" 12 ", "007", "12.0", "", None, "N/A", "+5", "-3", "1_000", "99999999999999999999", "\t42\n"]
    got = [r[0] for r in one_column(spark, values).select(keys.usable_key(F.col("v"))).collect()]
    assert got == [12, 7, None, None, None, None, 5, -3, None, None, 42]


def test_normalize_timestamp(spark):
    values = ["2024-01-07T10:00:00.000", "2024-01-10T09:00:00.250", "2024-01-07T10:00:00",
              "2024-01-07 10:00:00", "2024-01-07T10:00:00Z", "", None, "2024-02-30T10:00:00",
              "2024-01-07T10:00:00.1234567", "unknown", "2024-01-07T10:00:00.000001"]
    got = [r[0] for r in one_column(spark, values).select(dates.normalize_timestamp(F.col("v"))).collect()]
    assert got == ["2024-01-07T10:00:00+00:00", "2024-01-10T09:00:00.250000+00:00", "2024-01-07T10:00:00+00:00",
                   "2024-01-07 10:00:00", "2024-01-07T10:00:00Z", None, None, "2024-02-30T10:00:00",
                   "2024-01-07T10:00:00.1234567", "unknown", "2024-01-07T10:00:00.000001+00:00"]


def test_readable_micros_forms(spark):
    values = ["2024-01-07T23:30:00-05:00", "2024-01-08T04:30:00Z", "2024-01-08 04:30:00",
              "2024-01-08T04:30", "2024-01-08", "2024-01-08T04:30:00+00:00", "unknown", "N/A",
              "2024-13-01T00:00:00", "12:34:56", "2024", None]
    got = [r[0] for r in one_column(spark, values).select(dates.readable_micros(F.col("v"))).collect()]
    base = 1704688200000000  # 2024-01-08 04:30:00 UTC, in epoch microseconds
    assert got[:4] == [base, base, base, base]
    assert got[4] == base - (4 * 3600 + 30 * 60) * 1_000_000
    assert got[5] == base
    assert got[6:] == [None] * 6


def test_durations_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T01:00:00", "2024-03-10T04:00:00")], "a string, b string")
        hours = df.select(dates.micros_to_hours(dates.readable_micros(F.col("b"))
                                                - dates.readable_micros(F.col("a")))).first()[0]
        assert hours == 3.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_written_date_and_month(spark):
    values = ["2024-01-07T23:30:00-05:00", "2024-01-07 junk", "07/01/2024", None, "2024-02-30T00:00:00"]
    rows = one_column(spark, values).select(dates.written_date(F.col("v")), dates.year_month(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [(date(2024, 1, 7), "2024-01"), (date(2024, 1, 7), "2024-01"),
                                        (None, None), (None, None), (None, None)]


def test_coordinates(spark):
    inf = float("inf")
    want = {"0": (0.0, True), "": (None, True), "nan": (None, True), "NaN": (None, True), "+nan": (None, False),
            "abc": (None, False), " 40.5 ": (40.5, True), "-73.9e0": (-73.9, True), None: (None, True),
            "1d": (None, False), "inf": (inf, True), "-INF": (-inf, True), " +Inf": (inf, True),
            "infinity": (None, False), " ": (None, False), "N/A": (None, False)}
    rows = one_column(spark, list(want)).select(
        "v", coords.coordinate(F.col("v")), coords.coordinate_readable(F.col("v"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == want


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (-0.125,), (2.675,), (-0.001,)], "x double")
    rows = df.select(round_half_up(F.col("x")), round_half_even(F.col("x"))).collect()
    assert [tuple(r) for r in rows] == [(0.13, 0.12), (0.14, 0.14), (-0.13, -0.12), (2.68, 2.68), (0.0, 0.0)]


def test_late_pages_against_brute_force(spark):
    from datetime import datetime, timedelta

    from caseflow.operators.history import late_page_arrivals
    from caseflow.schemas import REQUEST_PAGES_SCHEMA
    start = datetime(2026, 5, 1, 4, 0)
    # made-up landing times: pages land a minute apart, except a few that land late
    delays = {3: 95, 7: 30, 12: 400, 40: 2}
    rows = []
    for run in (1, 2):
        for page in range(60):
            landed = start + timedelta(minutes=page + delays.get(page, 0) * run)
            rows.append((run, page, landed, "[]"))
    rows.append((1, 3, start + timedelta(minutes=200), "[]"))   # landed twice; the earlier landing counts
    pages = spark.createDataFrame(rows, REQUEST_PAGES_SCHEMA)
    got = sorted(tuple(r) for r in late_page_arrivals(pages, block_pages=8, bucket_seconds=600).collect())
    first = {}
    for run, page, landed, _ in rows:
        first[(run, page)] = min(landed, first.get((run, page), landed))
    want = []
    for (run, page), landed in first.items():
        n = sum(1 for (r2, p2), l2 in first.items() if r2 == run and p2 > page and l2 < landed)
        if n:
            want.append((run, page, landed, n))
    assert got == sorted(want)
