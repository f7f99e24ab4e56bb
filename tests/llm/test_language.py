"""Cross-parsing against a search for the longest phrases, and accuracy on texts not learned from."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from caseflow.llm.language import BLOCK, identify_languages, languages, letters, phrase_counts, reference_texts, with_language


def by_search(text: bytes, reference: bytes) -> int:
    phrases = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in reference:
            size += 1
        at, phrases = at + size, phrases + 1
    return phrases


def test_phrases_are_the_longest_ones():
    draw = random.Random(3)
    references = tuple("".join(draw.choices(kind, k=400)).encode() for kind in ("aab c", "abbéc ", "xyz"))
    texts = ["".join(draw.choices("abcxé ?", k=size)).encode() for size in (0, 1, 2, 50, 700, BLOCK, 3 * BLOCK + 5)]
    got = phrase_counts(texts, references)
    for text, row in zip(texts, got.tolist()):
        parts = [text[k:k + BLOCK] for k in range(0, len(text), BLOCK)]
        assert row == [sum(by_search(part, reference) for part in parts) for reference in references]


def test_letters():
    assert letters("Ab!!\tÉ, 12x\n\x00Ω") == "ab é x ω".encode()


def test_defined_results(spark):
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "the"), (5, "漢字"), (None, "das ist"), (6, "the " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = {"de": letters("das ist nicht das haus"), "en": letters("the house is not the one")}
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, known).collect()}
    assert [got[k][0] for k in (1, 2, 3, 4, 5, None, 6)] == ["und", "und", "und", "en", "de", "de", "en"]
    assert got[5][1] < 0.05 and all(0 <= score <= 1 for _, score in got.values())
    assert {r["lang_pred"] for r in identify_languages(docs, {}).collect()} == {"und"}


def test_tables_without_labels_or_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    assert languages(spark.createDataFrame([], schema)).collect() == []
    unlabelled = spark.createDataFrame([(1, "some text", None, "clash")], schema)
    assert [r["lang_pred"] for r in languages(unlabelled).collect()] == ["und"]


def test_accuracy_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = languages(docs).where("held_out").join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    kept = with_language(docs)
    assert kept.schema == docs.schema and kept.count() == docs.count()


def test_a_rare_label_does_not_weaken_the_others(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    rare = spark.createDataFrame([(-k, "ez egy rövid magyar szöveg", "hu") for k in range(1, 3)], docs.schema)
    labelled = docs.unionByName(rare)
    alone, beside = reference_texts(docs, 64, 1 << 15), reference_texts(labelled, 64, 1 << 15)
    assert beside.pop("hu") and beside == alone and min(map(len, alone.values())) > 1 << 14
    found = languages(labelled).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some text", None), (2, "12 !?", None), (3, None, None), (None, "текст", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(with_language(docs).collect(), key=lambda r: r["text"]) == [rows[0], rows[3]]
