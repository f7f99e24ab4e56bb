"""The language model against direct counting, and on texts it has not learned from."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm.language_model import NEVER, mixed_estimates, model_scores, pair_weights


def tokens(text: str | None) -> list[str]:
    fold = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0D]+", fold), "\n"]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.mark.parametrize("block_bytes", [16 << 20, 100_000])
def test_counts_and_base_score(spark, data_root, block_bytes):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    counts = Counter(t for r in rows if not is_held_out(r["doc_id"]) for t in tokens(r["text"]))
    total = sum(counts.values())

    def base(words: list[str]) -> float:
        return sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)

    want = sorted((r["doc_id"] or -1, is_held_out(r["doc_id"]), len(w := tokens(r["text"])), sum(t in counts for t in w),
                   total, base(w)) for r in rows)
    got = sorted((r[0] or -1, *r[1:6]) for r in model_scores(docs, block_bytes=block_bytes).collect())
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])


def test_model_foresees_held_out_texts_better_than_word_counts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = model_scores(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_pairs_of_rare_words_count(spark):
    # 1,200 words, each seen twice and always beside the same other one
    learned = [k for k in range(3000) if not is_held_out(k)][:1200]
    asked = [k for k in range(3000, 20000) if is_held_out(k)][:1200]
    rows = [(k, f"a{n % 600} b{n % 600}") for n, k in enumerate(learned)]
    rows += [(k, f"a{n // 2} b{(n // 2 + n % 2) % 600}") for n, k in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_bytes in (16 << 20, 3000):
        got = {r["doc_id"]: r["score"] for r in model_scores(docs, block_bytes=block_bytes).collect()}
        assert all(got[k] > got[other] + 1 for k, other in zip(asked[::2], asked[1::2]))


def test_scores_do_not_depend_on_blocks(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    one, many = (sorted(r["score"] for r in model_scores(docs, block_bytes=size).collect()) for size in (16 << 20, 50_000))
    assert one == pytest.approx(many)


def test_estimates():
    draw = np.random.default_rng(4)
    fitted = draw.poisson(3, (6, 6)) * (draw.random((6, 6)) < 0.5)
    fitted[5] = 0
    chances = mixed_estimates(fitted, draw.poisson(1, (6, 6)) * (fitted > 0))
    assert chances.sum(axis=1) == pytest.approx(np.ones(6)) and (chances > 0).all()
    # contexts that foretell what follows get a weight near one for pairs
    fixed = np.diag([1000] * 4)
    assert np.diag(mixed_estimates(fixed, fixed)).min() > 0.99
    assert mixed_estimates(np.zeros((2, 2)), np.zeros((2, 2))).tolist() == [[0.5, 0.5], [0.5, 0.5]]


def test_weights_of_pairs():
    # after contexts of bucket 1, pairs are right half of the time; in 3 always; 2 has no tokens
    weights = pair_weights(np.array([0, 1, 1, 3]), np.array([NEVER, NEVER, 16 * 20, 16 * 20]), np.array([9, 500, 500, 800]))
    assert weights == pytest.approx([0, 0.5, 0.5, 1], abs=0.001) and weights.max() < 1


def by_counting(rows: list[tuple], fold: dict, classes: int) -> dict:
    """The scores, token by token; the most frequent words must differ in frequency."""
    texts = {k: ["\n", *tokens(text)] for k, text in rows}
    learned = {k: list(zip(x, x[1:])) for k, x in texts.items() if not is_held_out(k)}
    words, pairs = Counter(b for x in learned.values() for _, b in x), Counter(p for x in learned.values() for p in x)
    known = [w for w, _ in words.most_common() if w != "\n"]
    kind = {"\n": 0} | {w: k + 2 for k, w in enumerate(known[:classes])}
    seen = np.zeros((2, classes + 2, classes + 2))
    for k, x in learned.items():
        for a, b in x:
            seen[int(fold[k] == 0), kind.get(a, 1), kind.get(b, 1)] += 1
    following, rest = mixed_estimates(*seen), [words[w] for w in known[classes:]]
    unseen = (rest.count(1) + 1) / (sum(rest) + 2)

    def expected(a: str, b: str) -> float:
        within = (1 - unseen) * words[b] / sum(rest) if words[b] else unseen
        return following[kind.get(a, 1), kind.get(b, 1)] * (1 if b in kind else within)

    def bucket(count: int) -> int:
        return count.bit_length()

    asked = [(bucket(words[a] - 1), (pairs[a, b] - 1) / max(words[a] - 1, 1), expected(a, b))
             for k, x in learned.items() if fold[k] == 0 for a, b in x]
    weights = dict.fromkeys([b for b, _, _ in asked], 0.5)
    for _ in range(100):
        shares = {b: [] for b in weights}
        for b, pair, other in asked:
            shares[b].append(weights[b] * pair / (weights[b] * pair + (1 - weights[b]) * other))
        weights = {b: 0.9999 * sum(x) / len(x) for b, x in shares.items()}

    def weight(count: int) -> float:
        return next((weights[b] for b in range(bucket(count), -1, -1) if b in weights), 0)

    return {k: sum(math.log10((w := weight(words[a])) * pairs[a, b] / max(words[a], 1) + (1 - w) * expected(a, b))
                   for a, b in zip(x, x[1:])) for k, x in texts.items()}


def test_scores_against_plain_python(spark):
    draw = random.Random(5)
    follows = {a: draw.choices("abcdefghijkl", [40, 25, 15, 9, 7, 5, 5, 4, 3, 2, 1, 1], k=3) for a in "abcdefghijkl"}
    rows = [(400, None), (401, "new"), (402, "")]
    for k in range(400):
        text = [draw.choice("abcdef")]
        while draw.random() < 0.9:
            text.append(draw.choice(follows[text[-1]]) if text[-1] in follows and draw.random() < 0.8 else draw.choice([*"abcdefghijkl", f"rare{k}"]))
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    fold = {r[0]: r[1] for r in docs.select("doc_id", F.pmod(F.xxhash64("doc_id", "text"), F.lit(5))).collect()}
    got = {r["doc_id"]: r["score"] for r in model_scores(docs, classes=3, block_bytes=500, part_bytes=900).collect()}
    assert got == pytest.approx(by_counting(rows, fold, 3), rel=0.01)


def test_empty_table(spark):
    assert model_scores(spark.createDataFrame([], "doc_id long, text string")).collect() == []
