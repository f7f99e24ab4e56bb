"""Passage search against a word-by-word comparison, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from caseflow.llm.phrase_index import contamination, find_passages, without_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_comparison(text: str | None, items: list[tuple]) -> tuple:
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        held = words(passage)
        for k in range(max(1, len(held) - 9) if held else 0):
            window = held[k:k + 10]
            for at in range(len(doc) - len(window) + 1):
                if doc[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    ids = ",".join(sorted(found))
    return len(doc), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


def made_up_tables():
    draw = random.Random(11)
    pool = [f"w{k}" for k in range(60)] + ["Été", "x1", "Ω", "THE"]
    items = [(k, " ".join(draw.choices(pool, k=draw.choice([1, 4, 10, 11, 30])))) for k in range(2, 14)]
    items += [(20, None), (21, "..."), (22, items[0][1])]
    docs = []
    for k in range(60):
        text = " ".join(draw.choices(pool, k=draw.choice([0, 3, 40, 200])))
        for _ in range(draw.choice([0, 1, 2])):
            passage = (draw.choice(items)[1] or "").replace(" ", draw.choice([", ", "\n", "--"]))
            text += " " + passage[draw.choice([0, 0, 9]):] + draw.choice(["", " and so on"])
        docs.append((k, text, 5))
    return docs + [(100, None, 5), (101, "", 5)], items


def test_equals_comparison(spark):
    docs, items = made_up_tables()
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words int").repartition(3)
    passages = spark.createDataFrame(items, "item_id int, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in contamination(table, passages).collect()}
    assert got == {doc: by_comparison(text, items) for doc, text, _ in docs}
    kept = {r["doc_id"] for r in without_passages(table, passages).collect()}
    long_items = [(k, text) for k, text in items if len(words(text)) >= 10]  # shorter ones drop nothing
    assert kept == {doc for doc, text, _ in docs if not by_comparison(text, long_items)[4]}


def test_blocks_of_items_give_the_same_passages(spark):
    docs, items = made_up_tables()
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words int")
    passages = spark.createDataFrame(items, "item_id int, text string")
    whole, parts = (sorted(find_passages(table, passages, block_bytes=size).collect(), key=str) for size in (1 << 20, 200))
    assert whole == parts


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one x two three four"), (3, "four x three y one two")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")

    def found(slop: int) -> set:
        return {r["doc_id"] for r in find_passages(docs, items, slop=slop).where("item_id is not null").collect()}

    assert found(0) == {1}
    assert found(1) == {1, 2}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    one = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    assert contamination(none, items).collect() == []
    assert {tuple(r)[:4] for r in contamination(one, items).collect()} == {(1, 2, 0, 0), (None, 1, 0, 0)}
    assert without_passages(one, items).count() == 2


def test_short_items_drop_no_documents(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "the answer is Paris"), (2, f"so {passage} it is"), (3, "Paris " * 12)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "Paris"), ("b", passage), ("c", "")], "item_id string, text string")
    assert sorted(r["doc_id"] for r in without_passages(docs, items).collect()) == [1, 3]
