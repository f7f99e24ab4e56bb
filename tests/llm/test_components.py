"""Connected components of made-up links, against merging them one by one."""

from __future__ import annotations

import random

import pytest

from caseflow.llm import components


@pytest.mark.parametrize(("task_links", "most_steps"), [(1_000_000, 2), (20, 30)])
def test_equals_merging_one_by_one(spark, monkeypatch, task_links, most_steps):
    steps, materialize = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df: steps.append(1) or materialize(df))
    draw = random.Random(3)
    links = [(k, k + 1) for k in range(100, 160)] + [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(150)]
    links += [(7, 7), (None, 8), (9, None), (-5, 2**40), (2**40, -5)]
    draw.shuffle(links)
    want = {}
    for a, b in links:
        if a != b and None not in (a, b):
            joined = {want.setdefault(a, a), want.setdefault(b, b)}
            want = {node: min(joined) if label in joined else label for node, label in want.items()}
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(4), "a", "b", task_links)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and dict(got) == want
    assert len(steps) <= most_steps
