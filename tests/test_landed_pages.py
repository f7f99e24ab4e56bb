"""Landed pages: exact decoding, and streams over one file or a folder of part files.

All page bodies here are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from caseflow.functions.dates import normalize_timestamp
from caseflow.sources.json_pages import decode_pages

PAGES = "run_id long, page long, landed_at timestamp, body string"


def decoded(spark, body: str) -> list[tuple]:
    rows = decode_pages(spark.createDataFrame([(1, 0, None, body)], PAGES)).collect()
    return [(r["position"], r["unique_key"], r["latitude"], r["descriptor"]) for r in rows]


@pytest.mark.parametrize(("body", "rows"), [
    ('[{"unique_key": 7, "latitude": 40.10, "descriptor": "at \\"x\\": 5, 1e3"}]', [(0, "7", "40.10", 'at "x": 5, 1e3')]),
    ('\n [{"unique_key":"1","latitude":-7.50},{"descriptor":"b"}] ', [(0, "1", "-7.50", None), (1, None, None, "b")]),
    ("[]", []),
])
def test_decoding(spark, body, rows):
    assert decoded(spark, body) == rows


@pytest.mark.parametrize("body", ['[{"unique_key":"1"}] oops', '[{"unique_key":"1"}][{"unique_key":"2"}]', '{"unique_key":"1"}',
                                  "[1]", '[{"unique_key":"1"', ""])
def test_other_bodies_fail(spark, body):
    with pytest.raises(Exception, match="(?i)malformed|not an object|parse"):
        decoded(spark, body)


def test_date_with_a_line_break_is_left_alone(spark):
    dates = spark.createDataFrame([("2024-01-07T10:00:00\n",), ("2024-01-07T10:00:00",)], "d string")
    got = [r[0] for r in dates.select(normalize_timestamp(F.col("d"))).collect()]
    assert got == ["2024-01-07T10:00:00\n", "2024-01-07T10:00:00+00:00"]
