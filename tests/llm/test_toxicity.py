"""Toxic passages: stretches against all sub-sequences, accuracy on texts not learned from, odd rows.

The insults in these texts are made-up words.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm.toxicity import best_stretches, learn, toxic_passages, toxicity_job, word_scores


def by_comparison(scores: list[float]) -> list[tuple[int, int]]:
    """Take the best stretch (of equal ones the shortest, then the first), then search what lies left and right of it."""
    def search(low: int, high: int) -> list[tuple[int, int]]:
        found = [(-sum(scores[a:b]), b - a, a) for a in range(low, high) for b in range(a + 1, high + 1)]
        if not found or min(found)[0] >= 0:
            return []
        _, length, start = min(found)
        return [*search(low, start), (start, start + length), *search(start + length, high)]

    return search(0, len(scores))


def test_stretches_equal_repeated_search():
    draw = random.Random(2)
    for _ in range(400):
        # eighths of sums that never tie
        scores = [draw.randrange(-9, 8) + draw.randrange(1 << 20) / (1 << 24) for _ in range(draw.randrange(14))]
        got = best_stretches(np.array(scores))
        assert [(a, b) for a, b, _ in got] == by_comparison(scores)
        assert all(total == pytest.approx(sum(scores[a:b])) for a, b, total in got)


def test_rare_words_have_no_score():
    toxic, other = np.array([100, 0, 1, 0, 300]), np.array([0, 100, 0, 0, 3000])
    scores = word_scores(toxic, other)
    assert scores[0] > 1 and scores[1] < 0 and scores[2] == scores[3] == 0


def test_accuracy_on_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = (toxicity_job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
             .groupBy("toxic").agg(F.avg("predicted"), F.avg("score")).collect())
    caught = {r["toxic"]: r[1] for r in found}
    assert caught[1] > 0.85 and caught[0] < 0.02


def made_up_texts() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(8)
    plain, bad = [f"word{k}" for k in range(200)], ["glorp", "snurk", "vlim"]
    docs, labels = [], []
    for k in range(400):
        words = draw.choices(plain, k=80)
        if k % 4 == 0:
            words[30:33] = bad
        docs.append((k, " ".join(words), "clash"))
        labels.append((k, int(k % 4 == 0)))
    return docs, labels


def test_passages_and_odd_rows(spark):
    docs, labels = made_up_texts()
    odd = [(1000, None, ""), (1001, "", ""), (1002, "...", None), (None, "GLORP, snurk vlim!", ""), (1004, "word1 " * 90_000 + "glorp snurk vlim " * 5, "")]
    known = spark.createDataFrame(docs, "doc_id long, text string, score string")
    model = learn(known, spark.createDataFrame([*labels, (0, 1), (5000, 1), (None, 1), (7000, None)], "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in toxic_passages(spark.createDataFrame(docs[:40] + odd, known.schema), model).collect()}
    assert len(got) == 45
    for k, toxic in labels[:40]:
        assert (got[k]["score"] >= 0.5) == bool(toxic)
        assert bool(got[k]["passages"]) == bool(toxic)
    assert all("glorp snurk vlim" in r["passages"][0]["text"] for r in (got[0], got[1004]))
    assert got[None]["score"] > 0.5 > got[1000]["score"] == got[1001]["score"] == got[1002]["score"]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none, one = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert all(r["score"] < 0.01 for r in toxic_passages(docs, learn(docs, none)).collect())
    assert all(r["score"] > 0.99 for r in toxic_passages(docs, learn(docs, one)).collect())
    assert toxic_passages(docs.limit(0), learn(docs.limit(0), none)).collect() == []
