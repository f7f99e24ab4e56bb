"""Properties: idempotent and splittable loads, layout and time-zone independence,
agreeing totals, and the key rule against a plain-Python statement of it."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.functions import keys
from caseflow.plans import time_series, workload
from caseflow.sources import tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_results_ignore_partitioning_and_session_zone(spark, small):
    stored, members = tables.stored_requests(spark, small), tables.dimension_members(spark, small)
    expected = workload.agency_workload(stored, members).collect()
    weekdays = time_series.weekday_profile(stored).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for layout in (stored.repartition(1), stored.repartition(7, "agency_id")):
            assert_same_rows(workload.agency_workload(layout, members).collect(), expected)
            assert_same_rows(time_series.weekday_profile(layout).collect(), weekdays)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_series_totals_agree(spark, small):
    stored = tables.stored_requests(spark, small)
    daily = time_series.daily_trend(stored).agg(F.sum("daily_count")).first()[0]
    monthly = time_series.monthly_volume(stored).agg(F.sum("total_requests")).first()[0]
    assert daily == monthly
    weekdays = time_series.weekday_profile(stored).agg(F.sum("requests")).first()[0]
    hours = time_series.hourly_profile(stored).agg(F.sum("requests")).first()[0]
    cells = time_series.weekday_hour_matrix(stored).agg(F.sum("requests")).first()[0]
    assert weekdays == hours == cells


def python_key(text):
    """The key rule in plain Python: strip white space, sign and ASCII digits, 64 bits."""
    if text is None:
        return None
    stripped = text.strip()
    body = stripped[1:] if stripped[:1] in "+-" else stripped
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    value = int(stripped)
    return value if -2 ** 63 <= value < 2 ** 63 else None


KEY_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" \t+-0123456789.eE_aN/", max_size=12),
    st.integers(min_value=-2 ** 64, max_value=2 ** 64).map(str),
    st.integers(min_value=0, max_value=10 ** 6).map(lambda n: f"  {n:08d} "),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(KEY_TEXT, min_size=1, max_size=40))
def test_key_rule_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = [r[0] for r in df.select(keys.usable_key(F.col("k"))).collect()]
    assert got == [python_key(v) for v in values]


def test_command_line_load_and_report(spark, small, tmp_path):
    from caseflow.__main__ import main
    target = str(tmp_path / "warehouse")
    out = str(tmp_path / "report")
    assert main(["load", small, target], spark=spark) == 0
    assert main(["report", "agency_workload", target, "--unique", "--out", out], spark=spark) == 0
    written = spark.read.parquet(out).collect()
    expected = workload.agency_workload(tables.stored_requests(spark, target),
                                        tables.dimension_members(spark, target)).collect()
    assert_same_rows(written, expected)


def test_sketch_estimates_within_bounds(spark, data_root):
    import math

    from caseflow.functions import dates
    from caseflow.operators.lookup import attach_names
    from caseflow.plans import approximate
    from caseflow.plans.requests import request_view
    folder = os.path.join(data_root, "sf0.01")
    stored, members = tables.stored_requests(spark, folder), tables.dimension_members(spark, folder)
    records = tables.request_records(spark, folder)

    estimated = {r[0]: r[1] for r in approximate.approx_distinct_descriptors(stored, members).collect()}
    named = attach_names(request_view(stored), members, ["complaint_type", "descriptor"])
    exact = {r[0]: r[1] for r in named.where(F.col("complaint_type").isNotNull()).groupBy("complaint_type")
             .agg(F.countDistinct("descriptor")).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[k] - v) <= math.ceil(0.05 * v) for k, v in exact.items())

    per_month = {r[0]: r[1] for r in approximate.approx_distinct_requests_per_month(records).collect()}
    usable = records.select(keys.usable_key(F.col("unique_key")).alias("k"),
                            dates.year_month(F.col("created_date")).alias("m"))
    exact_months = {r[0]: r[1] for r in usable.where(F.col("k").isNotNull() & F.col("m").isNotNull())
                    .groupBy("m").agg(F.countDistinct("k")).collect()}
    assert per_month.keys() == exact_months.keys()
    assert all(abs(per_month[m] - v) <= 0.02 * v for m, v in exact_months.items())

    heavy = {r[0]: r[1] for r in approximate.approx_heavy_complaint_types(records).collect()}
    counts = {r[0]: r[1] for r in records.where(F.col("complaint_type").isNotNull())
              .groupBy("complaint_type").count().collect()}
    n = sum(counts.values())
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= heavy.keys()
    assert all(counts[t] >= 0.009 * n and abs(heavy[t] - counts[t]) <= 0.001 * n for t in heavy)
