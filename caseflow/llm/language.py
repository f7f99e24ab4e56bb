"""Language of a text by cross-parsing it against labelled text.

Each language has a reference text. A document is cut, from the left, into the
longest phrases that occur anywhere in the reference; the language whose
reference explains it with the fewest phrases wins. A suffix automaton of the
reference answers "does this phrase occur" one byte at a time. Its transitions
are laid out as a table, so numpy moves thousands of text blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.words import text_slices
from caseflow.session import ship_package
from caseflow.sources.tables import read_table

BLOCK = 1024
# Letters count as they are read in lower case; other ASCII characters only part words.
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_DROPPED = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def letters(text: str) -> bytes:
    """Lower-case letters in UTF-8 with single spaces for white space; digits and punctuation are gone."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_SPACED, _DROPPED).split())


def suffix_automaton(text: bytes, symbols: np.ndarray) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``text``.

    ``symbols`` numbers the bytes from 1; 0 stands for bytes no reference has.
    Where no transition exists, the table leads to where the same symbol leads
    from the start. The two lowest bits count the phrases that end on the way:
    the one before the symbol and, if no phrase starts with it, the symbol.
    """
    links, lengths, moves, last = [-1], [0], [{}], 0
    for symbol in symbols[np.frombuffer(text, np.uint8)].tolist():
        state = len(moves)
        links.append(0)
        lengths.append(lengths[last] + 1)
        moves.append({})
        at, last = last, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = links[at]
        if at < 0:
            continue
        there = moves[at][symbol]
        if lengths[there] != lengths[at] + 1:
            copy = len(moves)
            links.append(links[there])
            lengths.append(lengths[at] + 1)
            moves.append(dict(moves[there]))
            links[there] = copy
            while at >= 0 and moves[at].get(symbol) == there:
                moves[at][symbol] = copy
                at = links[at]
            there = copy
        links[state] = there
    width = int(symbols.max()) + 1
    table = np.full((len(moves), width), 2, np.int32)
    table[0] = 1
    for symbol, state in moves[0].items():
        table[:, symbol] = 4 * width * state + 1
    counts = [len(m) for m in moves]
    rows = np.repeat(np.arange(len(moves)), counts)
    table[rows, [s for m in moves for s in m]] = 4 * width * np.array([t for m in moves for t in m.values()])
    return table.ravel()


@lru_cache(maxsize=1)
def _parsers(references: tuple[bytes, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    symbols = np.zeros(256, np.int32)
    used = np.unique(np.frombuffer(b"".join(references), np.uint8))
    symbols[used] = np.arange(1, len(used) + 1)
    return symbols, [suffix_automaton(text, symbols) for text in references]


def phrase_counts(texts: list[bytes], references: tuple[bytes, ...]) -> np.ndarray:
    """Phrases that each reference needs for each text: one row per text.

    A text is parsed in blocks of ``BLOCK`` bytes, each from its own start, so
    one long text takes no longer than as many short ones.
    """
    symbols, tables = _parsers(references)
    sizes = np.array([len(t) for t in texts])
    blocks = np.maximum(1, -(-sizes // BLOCK))
    lengths = np.full(blocks.sum(), BLOCK)
    ends = np.cumsum(blocks)
    lengths[ends - 1] = sizes - (blocks - 1) * BLOCK
    data = symbols[np.frombuffer(b"".join(texts), np.uint8)]
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    counts = np.zeros((len(tables), len(lengths)), np.int64)
    states = np.zeros((len(tables), len(lengths)), np.int32)
    for step, lanes in enumerate(active.tolist()):
        symbol = data[starts[:lanes] + step]
        for k, table in enumerate(tables):
            found = table[states[k, :lanes] + symbol]
            counts[k, :lanes] += found & 3
            states[k, :lanes] = found >> 2
    by_block = np.empty_like(counts)
    by_block[:, order] = counts + (states > 0)
    return np.add.reduceat(by_block, ends - blocks, axis=1).T


def reference_texts(labelled: DataFrame, documents: int, size: int) -> dict[str, bytes]:
    """For each language at most ``size`` bytes of letters, from at most ``documents`` of its texts.

    Ids are dealt into as many parts, and the lowest of each part gives its
    whole text, until ``size`` is reached. A language with little text does not
    shorten the references of the others.
    """
    able = labelled.where("lang is not null and text is not null and doc_id is not null")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(documents))
    chosen = (able.groupBy("lang", part.alias("part")).agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    rows = (able.join(chosen.distinct(), "doc_id").select("lang", "doc_id", F.substring("text", 1, size).alias("text"))
            .distinct().collect())
    texts: dict[str, bytes] = {}
    for row in sorted(rows):
        cleaned = letters(row["text"])
        if cleaned and len(texts.get(row["lang"], b"")) < size:
            texts[row["lang"]] = (texts.get(row["lang"], b"") + b" " + cleaned)[:size]
    return {lang: texts[lang] for lang in sorted(texts)}


def identify_languages(docs: DataFrame, references: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, from its whole text.

    Phrase counts are normalised by what a phrase costs to name: the logarithm
    of the reference's length, but no less than a byte costs. ``score`` is the share of phrases that the
    winner saves against the runner-up, 1 if there is one language only. Ties
    go to the first name. A null text or one without any letter is ``und`` with
    score 0, as is everything if there are no references.
    """
    ship_package(docs.sparkSession)
    names, texts = list(references), tuple(references.values())
    sent = docs.sparkSession.sparkContext.broadcast(texts)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.log2([max(256, len(t)) for t in sent.value])
        for batch in batches:
            column = batch.column(1)
            spelled = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            for first, end, _, _ in text_slices(column):
                found, score = np.full(end - first, "und", object), np.zeros(end - first)
                rows = np.flatnonzero(spelled[first:end])
                if len(rows) and names:
                    cleaned = [letters(column[first + int(k)].as_py()) for k in rows]
                    cost = phrase_counts(cleaned, sent.value) * costs
                    best = cost.argmin(axis=1)
                    found[rows] = np.array(names, object)[best]
                    ranked = np.sort(cost, axis=1)
                    score[rows] = 1.0 if len(names) == 1 else 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(found, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column | str) -> Column:
    """One document in four, by its id, that no language model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learned_references(docs: DataFrame, documents: int = 64, size: int = 1 << 15) -> dict[str, bytes]:
    """Reference texts from the labelled documents that are not held out."""
    return reference_texts(docs.where(~held_out("doc_id")), documents, size)


def languages(docs: DataFrame, documents: int = 64, size: int = 1 << 15) -> DataFrame:
    """Learn from the labelled documents that are not held out, then label all.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; only the text is an input of
    a prediction. At most ``documents`` texts and ``size`` bytes per language
    are learned from. Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    return _labelled(docs, learned_references(docs, documents, size))


def _labelled(docs: DataFrame, references: dict[str, bytes]) -> DataFrame:
    return identify_languages(docs, references).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text in the whole ``documents`` table."""
    return languages(read_table(spark, folder, "documents"))


def with_language(docs: DataFrame) -> DataFrame:
    """Documents in a known language, labelled with it; those without any letter go.

    Rows without an id, or that share one, keep their own text and get a label
    of their id's texts. Without any labelled text to learn from, all texts with
    a letter stay and keep the label they have, if any.
    """
    references = learned_references(docs)
    if not references:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = (_labelled(docs, references).groupBy("doc_id").agg(F.max(F.when(F.col("lang_pred") != "und", F.col("lang_pred"))).alias("found"))
             .where("found is not null").withColumnRenamed("doc_id", "found_id"))
    return (docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]))
            .select(*[found["found"].alias(c) if c == "lang" else docs[c] for c in docs.columns]))
