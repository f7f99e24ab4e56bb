"""Quality counts against plain Python, and host verdicts on rows made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from caseflow.llm.quality_rules import prior_strength, quality_verdicts


def by_hand(text: str | None) -> tuple:
    text = text or ""
    words, lines = re.findall("[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen = Counter(runs)
    repeated = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    want = sorted((r["doc_id"] or -1, *by_hand(r["text"])) for r in docs.select("doc_id", "text").collect())
    got = quality_verdicts(docs).collect()
    assert sorted((r[0] or -1, *r[1:7]) for r in got) == want
    assert not any(r["base_failed"] and r["kept"] for r in got)


def test_host_verdicts(spark):
    good, bad = " ".join(f"w{k}" for k in range(40)), "too short"
    rows = [(k, good, "fine") for k in range(50)] + [(100 + k, bad if k else good, "poor") for k in range(50)]
    rows += [(200, good, "new"), (201, bad, "new"), (300, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality_verdicts(docs).collect()}
    assert kept[0] and not kept[100] and kept[200] and not kept[201] and kept[300]
    assert quality_verdicts(docs.where("doc_id < 0")).collect() == []


def test_hosts_of_one_document_are_drawn_to_the_overall_rate(spark):
    good, bad = " ".join(f"w{k}" for k in range(40)), " ".join(f"w{k}####" for k in range(40))
    docs = spark.createDataFrame([(k, bad if k % 10 < 3 else good, f"host{k}") for k in range(1000)],
                                 "doc_id long, text string, source string")
    got = quality_verdicts(docs).collect()
    assert all(r["kept"] and r["host_rate"] == pytest.approx(0.3, abs=1e-3) for r in got)


def test_prior_recovers_how_much_hosts_differ():
    """Failures drawn from beta distributions of a known strength, for hosts of 1 to 2,000 documents."""
    draw = random.Random(5)
    for strength in (2.0, 10.0, 50.0):
        sizes = [1 + k % 40 for k in range(6000)] + [2000] * 3
        failed = []
        for size in sizes:
            rate = draw.betavariate(0.3 * strength, 0.7 * strength)
            failed.append(sum(draw.random() < rate for _ in range(size)))
        got = prior_strength(len(sizes), sum(sizes), sum(n * n for n in sizes), sum(failed),
                             sum(x * x / n for x, n in zip(failed, sizes)))
        assert got == pytest.approx(strength, rel=0.2)


def test_host_rates_equal_plain_python(spark):
    good = " ".join(f"w{k}" for k in range(40))
    rows = [(1000 * h + k, "short" if (k * 7 + h) % 10 < h else good, f"h{h}") for h in range(10) for k in range(3 * h + 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    held = Counter(r[2] for r in rows)
    failed = Counter(r[2] for r in rows if r[1] == "short")
    total, every = sum(held.values()), sum(failed.values())
    mean = every / total
    chance = (sum(held[h] * (failed[h] / held[h] - mean) ** 2 for h in held) / (mean * (1 - mean)) - (len(held) - 1))
    strength = max(1.0, (total - sum(n * n for n in held.values()) / total - (len(held) - 1)) / chance - 1)
    for row in quality_verdicts(docs).collect():
        h = row["host"]
        assert row["host_rate"] == pytest.approx((failed[h] + mean * strength) / (held[h] + strength))
