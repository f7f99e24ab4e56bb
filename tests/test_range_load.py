"""Loads that rewrite only the key ranges they touch, against loads that write the whole table."""

from __future__ import annotations

import os

from caseflow.plans.range_load import load_ranges, split_into_ranges
from caseflow.schemas import DIMENSION_MEMBERS_SCHEMA, FACT_SCHEMA, REQUEST_RECORDS_SCHEMA
from caseflow.sources import tables


def test_empty_warehouse_and_empty_batch(spark, scratch):
    split_into_ranges(spark.createDataFrame([], FACT_SCHEMA), spark.createDataFrame([], DIMENSION_MEMBERS_SCHEMA), f"{scratch}/none")
    record = (1, 0, 0, None, "-7", "2024-03-01T00:00:00", *[None] * 5, "A", *[None] * 3)
    one = load_ranges(spark, f"{scratch}/none", spark.createDataFrame([record], REQUEST_RECORDS_SCHEMA), f"{scratch}/one")
    assert [r["unique_key"] for r in one.collect()] == [-7]
    same = load_ranges(spark, f"{scratch}/one", spark.createDataFrame([], REQUEST_RECORDS_SCHEMA), f"{scratch}/same")
    assert same.collect() == one.collect()
