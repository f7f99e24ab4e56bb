"""The similarity join against a comparison of all pairs, on rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from caseflow.llm import ngram_join, tries
from caseflow.llm.ngram_join import keep_one_per_group, near_duplicates
from caseflow.llm.tries import linked_groups

SCHEMA = "doc_id long, text string, component long, digest string"


def ngrams(text: str | None) -> frozenset:
    fold = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", fold)
    return frozenset(tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()


def by_all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {row[0]: ngrams(row[1]) for row in rows}
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in sets}


def varied_rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    shared = " ".join(draw.choices(words, k=30))
    rows = []
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([3, 5, 40, 120, 300]))
        for _ in range(draw.choice([1, 2, 9])):
            copy = [draw.choice(words) if draw.random() < draw.choice([0, 0.01, 0.04]) else w for w in base]
            rows.append(" ".join(copy) + (f"\n{shared}" if draw.random() < 0.3 else ""))
    rows += ["", "   \n", None, "One", "one", "one two", "É a b c", "é a b c", "one two three four", "ONE TWO THREE FOUR"]
    draw.shuffle(rows)
    return [(7 * k + 3, text, -1, "clash") for k, text in enumerate(rows)]


@pytest.mark.parametrize("task_ngrams", [1_000_000, 900])
def test_equals_all_pairs(spark, task_ngrams):
    rows = varied_rows(task_ngrams)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates(docs, task_ngrams=task_ngrams).collect()}
    assert got == by_all_pairs(rows)


def test_tree_equals_all_pairs_of_sets():
    draw = np.random.default_rng(5)
    for _ in range(60):
        base = draw.choice(10_000, 40, replace=False)
        sets = [np.unique(np.concatenate((draw.choice(base, draw.integers(25, 40), replace=False),
                                          draw.integers(0, 10_000, draw.integers(0, 4))))) for _ in range(25)]
        labels = np.arange(len(sets))
        for a in range(len(sets)):
            for b in range(a):
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    labels[labels == labels[a]] = labels[b]
        got = linked_groups(sets, 85)
        assert len(set(zip(labels, got))) == len(set(labels)) == len(set(got))


def test_sets_that_share_only_frequent_members_are_not_compared(monkeypatch):
    compared = []

    class Counted(tries.SetTrie):
        def similar(self, k, percent):
            compared.append(len(self.paths))
            return super().similar(k, percent)

    monkeypatch.setattr(tries, "SetTrie", Counted)
    common = np.arange(10)
    sets = [np.concatenate((common, np.arange(100 * k, 100 * k + 30))) for k in range(1, 400)]
    sets.append(np.concatenate((common, np.arange(101, 130))))
    got = linked_groups(sets, 85)
    assert got[0] == got[-1] and len(set(got)) == 399
    assert sum(compared) < 10


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g h"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, "other"), (3, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {(1, 1), (2, 1), (3, 3), (None, None)}
    kept = sorted(keep_one_per_group(docs).collect(), key=str)
    assert [tuple(r) for r in kept] == [(1, text), (3, "x y z"), (None, text), (None, "other")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    assert keep_one_per_group(empty).collect() == []


def test_one_of_two_texts_that_are_82_percent_similar_stays(spark):
    words = [f"w{k}" for k in range(1215)]
    docs = spark.createDataFrame([(1, " ".join(words[:1000])), (2, " ".join(words)), (3, "another text")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in keep_one_per_group(docs).collect()) == [1, 3]


def test_a_large_group_of_near_copies_needs_few_links(spark, monkeypatch):
    """However many n-grams two texts share, in however many partitions, they need one link."""
    links, components = [], ngram_join.connected_components
    monkeypatch.setattr(ngram_join, "connected_components", lambda edges, *ends: links.append(edges.count()) or components(edges, *ends))
    words = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(words[:k] + ["other"] + words[k + 1:])) for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {0}
    assert links[0] < 10 * len(rows)


def test_only_texts_with_a_partner_are_shuffled(spark):
    docs = spark.range(20_000).selectExpr("id - 5 as doc_id", "'text' as text")
    wanted = docs.where("doc_id % 100 = 0").select("doc_id")
    able, others = ngram_join._split_by_id(docs, wanted)
    able, others = ({r["doc_id"] for r in part.collect()} for part in (able, others))
    assert {r["doc_id"] for r in wanted.collect()} <= able and len(able) < 250
    assert not able & others and len(able | others) == 20_000
