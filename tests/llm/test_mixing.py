"""Raking against its targets, and sampling on rows made up for the test."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caseflow.llm.mixing import MARGINALS, mix, rake, sample


def targets_by_hand(held: dict, keep: float, power: float) -> dict:
    """Raise one factor until the targets, none above what is held, sum to the wanted total (by bisection)."""
    low, high = 0.0, 1e9
    for _ in range(200):
        factor = (low + high) / 2
        found = {key: min(v, factor * v ** power) for key, v in held.items()}
        low, high = (low, factor) if sum(found.values()) > keep * sum(held.values()) else (factor, high)
    return found


@pytest.mark.parametrize(("keep", "power"), [(0.3, 0.5), (0.8, 0.7)])
def test_kept_tokens_meet_all_marginals(spark, keep, power):
    rows = [(s, lang, t, 1 + size + 7 * k) for k, (s, size) in enumerate([("hot", 5000), ("b", 900), (None, 40), ("tiny", 1)])
            for lang in ("en", None) for t in ("prose", "tables")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    found, gap = rake(cells, keep, power)
    got = found.collect()
    assert gap < 2e-3 and all(r["kept"] <= r["tokens"] for r in got)
    for k, name in enumerate(MARGINALS):
        held, kept = defaultdict(int), defaultdict(float)
        for row in rows:
            held[row[k]] += row[3]
        for row in got:
            kept[row[name]] += row["kept"]
        assert kept == pytest.approx(targets_by_hand(held, keep, power), rel=3e-3)


def test_targets_out_of_reach_are_told(spark):
    """Each source has one language of its own, but languages and sources have different targets."""
    rows = [(k, "word " * (400 if k % 10 else 1), f"s{k % 7}", "en" if k % 7 else "fr") for k in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    with pytest.warns(UserWarning, match="cannot meet"):
        mix(docs, keep=0.3, power=0.2)


def test_sample(spark):
    rows = [(k, f"word number{k} here", "hot" if k % 4 else "rare", "en", 3, "clash") for k in range(4000)]
    rows += [(5000, None, None, None, None, None), (5001, " ", "hot", "en", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, cells string")
    docs = docs.withColumns({c: F.lit("own") for c in ("tokens", "cell", "drawn", "chance", "row")})
    got = mix(docs).collect()
    assert len(got) == len(rows) and not any(r["sampled"] for r in got if r["doc_id"] >= 5000)
    drawn = [r["source"] for r in got if r["sampled"]]
    assert len(drawn) == pytest.approx(3200, rel=0.03)
    assert drawn.count("rare") / 1000 > drawn.count("hot") / 3000
    kept = sample(docs)
    assert kept.columns == docs.columns and kept.count() == len(drawn) and kept.first()["tokens"] == "own"
    assert sample(docs.where("doc_id < 0")).collect() == []
