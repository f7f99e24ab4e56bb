"""Benchmark passages in training documents, found in a positional inverted index.

The index is split by document: each task stores, for the few megabytes of text
it holds, where every benchmark term occurs. A benchmark passage is a list of
terms at fixed offsets. Its rarest term gives the candidate places, and the
postings of the other terms, moved by their offsets, thin them out. No document
text is shuffled, and a frequent term costs nothing where a rarer one is absent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.words import PUNCTUATION, text_slices, word_hashes
from caseflow.session import ship_package
from caseflow.sources.tables import read_table


class Phrases:
    """Every window of ``size`` consecutive words of some items, as term numbers.

    An item with fewer words is one window, or none if ``short`` is false; one
    without words has none.
    """

    def __init__(self, texts: list[str | None], size: int, short: bool = True):
        found, owners = [], []
        for start, end, data, bounds in text_slices(pa.array(texts, pa.string())):
            hashes, rows = word_hashes(data, bounds, PUNCTUATION)
            for item in range(start, end):
                words = hashes[rows[item - start]:rows[item - start + 1]]
                for k in range(max(int(short and len(words) > 0), len(words) - size + 1)):
                    found.append(words[k:k + size])
                    owners.append(item)
        self.items = np.array(owners, np.int64)
        self.lengths = np.array([len(w) for w in found], np.int64)
        self.terms = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]))
        self.windows = np.full((len(found), size), -1, np.int64)
        for k, words in enumerate(found):
            self.windows[k, :len(words)] = np.searchsorted(self.terms, words)


class Postings:
    """Sorted word positions of each term in a run of documents."""

    def __init__(self, hashes: np.ndarray, terms: np.ndarray):
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        positions = np.flatnonzero(terms[place] == hashes)
        numbers = place[positions]
        order = np.argsort(numbers, kind="stable")
        self.positions, self.words = positions[order], len(hashes) + 1
        self.counts = np.bincount(numbers, minlength=len(terms))
        self.starts = np.concatenate(([0], np.cumsum(self.counts)))
        self.keys = numbers[order] * self.words + self.positions

    def near(self, terms: np.ndarray, positions: np.ndarray, slop: int) -> np.ndarray:
        """Whether each term occurs at most ``slop`` words from its position."""
        low = terms * self.words + np.maximum(positions - slop, 0)
        place = np.searchsorted(self.keys, low)
        held = self.keys[np.minimum(place, len(self.keys) - 1)]
        return (place < len(self.keys)) & (held <= terms * self.words + np.minimum(positions + slop, self.words - 1))


def occurrences(index: Postings, rows: np.ndarray, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur, and the word where each occurrence starts.

    With ``slop`` 0 these are exact phrases, else places where every term lies
    within ``slop`` words of its place in the phrase.
    """
    inside = phrases.windows >= 0
    counts = np.where(inside, index.counts[phrases.windows], np.iinfo(np.int64).max)
    able = np.flatnonzero(counts.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
    if not len(able) or not len(index.keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    offsets = np.argsort(counts[able], axis=1, kind="stable")
    rarest = phrases.windows[able, offsets[:, 0]]
    held = index.counts[rarest]
    window = np.repeat(np.arange(len(able)), held)
    place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held) + np.repeat(index.starts[rarest], held)
    start = index.positions[place] - offsets[window, 0]
    length = phrases.lengths[able]
    row = np.searchsorted(rows, index.positions[place], side="right") - 1
    fits = (start >= rows[row]) & (start + length[window] <= rows[row + 1])
    window, start = window[fits], start[fits]
    for k in range(1, phrases.windows.shape[1]):
        offset = offsets[window, k]
        term = phrases.windows[able[window], offset]
        kept = (term < 0) | index.near(np.maximum(term, 0), start + offset, slop)
        window, start = window[kept], start[kept]
    return able[window], start


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 0,
                  block_bytes: int = 16 << 20, short: bool = True) -> DataFrame:
    """Every stretch of a document that an item's windows of ``size`` words cover.

    Returns ``doc_id``, ``item_id`` (text), ``first_word`` and ``end_word``
    (word numbers in the document, the end not included) and ``n_words``. Each
    document also has one row without an item that carries its ``n_words``.
    Words are runs of ASCII letters, digits and all non-ASCII characters, A-Z
    read as a-z; a null text has none. An item of fewer than ``size`` words is
    looked for as a whole, unless ``short`` is false. Items go to the tasks in blocks of about
    ``block_bytes``, one pass over the documents for each, so no broadcast
    grows with the number of items.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null")
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-held // block_bytes) or 1
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = np.array([r["item_id"] for r in rows], object)
        sent = spark.sparkContext.broadcast(Phrases([r["text"] for r in rows], size, short))
        passages = texts.mapInArrow(_search(sent, names, slop, with_documents=block == 0),
                                    "doc_id long, item_id string, first_word long, end_word long, n_words long")
        found = passages if found is None else found.unionByName(passages)
    return found


def _search(sent, names: np.ndarray, slop: int, with_documents: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        for batch in batches:
            ids = batch.column(0)
            for first, end, data, bounds in text_slices(batch.column(1)):
                hashes, rows = word_hashes(data, bounds, PUNCTUATION)
                sizes = np.diff(rows)
                if with_documents:
                    nothing = pa.nulls(end - first, pa.int64())
                    yield _passages(ids.slice(first, end - first), pa.nulls(end - first, pa.string()), nothing,
                                    nothing, pa.array(sizes, pa.int64()))
                if not len(phrases.terms) or not len(hashes):
                    continue
                window, start = occurrences(Postings(hashes, phrases.terms), rows, phrases, slop)
                item, stop = phrases.items[window], start + phrases.lengths[window]
                row = np.searchsorted(rows, start, side="right") - 1
                order = np.lexsort((start, row, item))
                item, row, start, stop = item[order], row[order], start[order], stop[order]
                fresh = np.ones(len(item), bool)
                fresh[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (start[1:] > stop[:-1])
                heads = np.flatnonzero(fresh)
                if len(heads):
                    row, last = row[heads], np.maximum.reduceat(stop, heads)
                    yield _passages(ids.take(pa.array(row + first)), pa.array(names[item[heads]], pa.string()),
                                    pa.array(start[heads] - rows[row]), pa.array(last - rows[row]), pa.array(sizes[row]))
    return search


def _passages(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), ["doc_id", "item_id", "first_word", "end_word", "n_words"])


def covered_words(spans: Column) -> Column:
    """How many words a sorted array of (first_word, end_word) covers, overlaps once."""
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("until"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        (seen["covered"] + F.greatest(F.lit(0), span["end_word"] - F.greatest(span["first_word"], seen["until"])))
        .alias("covered"), F.greatest(seen["until"], span["end_word"]).alias("until")), lambda seen: seen["covered"])


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document: how many of its words lie in a passage of some item, and of which items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the item ids, sorted as text and joined with commas), ``contaminated``
    and ``item_ids``. Rows that repeat an id give one row, as do rows without
    an id: the longest text's ``n_words`` with the passages of all. Without
    items no document is contaminated.
    """
    span = F.when(F.col("item_id").isNotNull(), F.struct("first_word", "end_word"))
    return (find_passages(docs, items, size).groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), covered_words(F.sort_array(F.collect_list(span))).alias("n_hit"),
                 F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "item_ids"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the whole ``benchmark`` table in the whole ``documents`` table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no ten consecutive words of any item; rows without an id are searched together.

    Items of fewer words drop nothing: a short answer also occurs in texts that
    have never seen the benchmark.
    """
    found = find_passages(docs, items, short=False).where("item_id is not null").select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
