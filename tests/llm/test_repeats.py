"""Periodic runs against a search of every period, on words made up for the test."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from caseflow.llm import words as text_words
from caseflow.llm.repeats import find_runs, periodic_runs, run_report


def by_search(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(draw: random.Random, most: int) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(most))]
    if words and draw.random() < 0.6:
        period, start = draw.randrange(1, 9), draw.randrange(len(words))
        words = [w if k < start else words[min(start + (k - start) % period, len(words) - 1)] for k, w in enumerate(words)]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_equals_search_of_every_period(seed):
    draw = random.Random(seed)
    for _ in range(150):
        rows = [made_up_words(draw, 70) for _ in range(draw.choice([1, 2, 4]))]
        rows += draw.sample(rows, 1)  # copies share a grammar
        bounds = np.cumsum([0, *map(len, rows)])
        got = periodic_runs(np.array(sum(rows, []), np.int64), bounds)
        want = [(start + at, start + at + length, period) for row, at in zip(rows, bounds.tolist())
                for start, length, period in by_search(row)]
        assert [tuple(r) for r in got.tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


def test_long_runs():
    tail = np.random.default_rng(3).integers(0, 5000, 9000)
    for words, want in ((np.zeros(200_000, np.int64), [0, 200_000, 1]), (np.tile(tail, 5), [0, 45_000, 9000])):
        assert periodic_runs(words, np.array([0, len(words)])).tolist() == [want]


def test_reports_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(text_words, "SLICE_BYTES", 500)
    draw = random.Random(5)
    texts = [draw.choice([" ", "\n", "\t ", "  "]).join(f"w{w}" for w in made_up_words(draw, 60)) for _ in range(150)]
    texts += ["", None, " \n", "x " * 6, "x " * 5, "a b " * 9, texts[0]]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)] + [(None, "y " * 8, None)],
                                 "doc_id int, text string, runs string").repartition(3)

    def want(text: str | None) -> tuple:
        words = (text or "").encode().split()
        runs = by_search(words)
        kept = [True] * len(words)
        for start, length, period in runs:
            kept[start + period:start + length] = [False] * (length - period)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        collapsed = b" ".join(w for w, k in zip(words, kept) if k)
        return (len(runs), *best, runs and 1000 * best[1] // best[2] or None,
                hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest())

    got = {r[0]: tuple(r)[1:] for r in run_report(docs).collect()}
    assert got == {**{k: want(t) for k, t in enumerate(texts)}, None: want("y " * 8)}


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
