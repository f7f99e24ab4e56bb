"""The whole pipeline on small tables, and each stage on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_keep_their_columns_and_drop_what_they_should(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    own = ["found", "found_id", "entities", "tokens", "cell", "probability", "drawn", "sampled", "row"]
    docs = docs.withColumns({name: F.lit(name) for name in own})
    counts.append(docs.count())
    for _, stage in STAGES:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        counts.append(docs.count())
        assert docs.select(own).distinct().collect() == [tuple(own)]
    assert counts == sorted(counts, reverse=True) and counts[1] > counts[2] > counts[3] == counts[4] > counts[5] > 0


def test_empty_table(spark, data_root, scratch):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert run(spark, scratch).count() == 0
