"""Toxic passages: stretches of text whose words are far more usual in texts labelled toxic.

Each word has a score: its log-odds between toxic and other texts, under a
Dirichlet prior that draws rare words towards what all texts have, less two
standard errors, so that only well-supported differences count. Every word also
costs a little. A linear scan then finds all maximal-scoring stretches of a text.
How high the best stretch of a clean text of some length scores by chance follows
an extreme-value distribution; a text's score is the sum of its stretches beyond
that, turned into a probability on labelled texts.

Words share 2^20 slots by their hash, so the model has a fixed size however many
words there are, and no word of the labelled texts is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.words import PUNCTUATION, span_hashes, text_slices, word_spans
from caseflow.session import run_folder, ship_package
from caseflow.sources.tables import read_table

SLOT_BITS = 20
EULER = 0.5772156649
COSTS = (0.25, 0.5, 1.0, 2.0)  # of a word, tried on the labelled texts


class Model(NamedTuple):
    """Word scores by slot, the cost of a word, the extreme-value constants and the calibration."""

    scores: np.ndarray
    cost: float
    rate: float      # lambda: how fast chance scores thin out
    scale: float     # K: how many chances a word gives
    slope: float
    offset: float


def word_scores(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Log-odds of each slot between the two counts, less two standard errors, or 0 if these are larger."""
    both = toxic + other
    prior = both * (min(toxic.sum(), other.sum()) / max(both.sum(), 1))
    a, b = toxic + prior, other + prior
    with np.errstate(divide="ignore", invalid="ignore"):
        odds = np.log(a / np.maximum(a.sum() - a, 1e-9)) - np.log(b / np.maximum(b.sum() - b, 1e-9))
        certain = np.abs(odds) - 2 * np.sqrt(1 / a + 1 / b)
    return np.where((both > 0) & (certain > 0), np.sign(odds) * certain, 0.0).astype(np.float32)


def chance_rate(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive lambda for which exp(lambda * score) has a mean of 1 over words drawn by ``counts``."""
    share = counts / max(counts.sum(), 1)
    if not (share[scores > 0] > 0).any():
        return 1.0
    share, scores = share[share > 0], scores[share > 0].astype(np.float64)
    low, high = 0.0, 64.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * scores, 700))).sum() < 1 else (low, middle)
    return high


def best_stretches(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches (start, end, sum) of a sequence, in one pass.

    None of them can be made longer or shorter without a loss, and they do not
    overlap. Only words with a positive score start work, so the pass is over these.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    held: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    for k in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = k, k + 1, float(sums[k]), float(sums[k + 1])
        while True:
            j = len(held) - 1
            while j >= 0 and held[j][2] >= before:
                j -= 1
            if j < 0 or held[j][3] >= after:
                break
            start, before = held[j][0], held[j][2]
            del held[j:]
        held.append((start, end, before, after))
    return [(start, end, after - before) for start, end, before, after in held]


def _slots(texts: pa.Array) -> Iterator[tuple]:
    """Of each slice of rows: first and last row, the text, the words' spans, their slots and the rows' bounds in them."""
    for first, end, data, bounds in text_slices(texts):
        starts, ends, rows = word_spans(data, bounds, PUNCTUATION)
        slots = (span_hashes(data, starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        yield first, end, data, starts, ends, slots, rows.tolist()


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each slot occurs."""
    sums = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_pylist()
        for first, _, _, _, _, slots, rows in _slots(batch.column(0)):
            for k, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                sums[1 - toxic[first + k], np.unique(slots[a:b])] += 1
    found = np.flatnonzero(sums.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums[:, found])], ["slot", "toxic", "other"])


def evidence(sums: list[float], words: int, rate: float, scale: float) -> float:
    """How far stretches score beyond what chance gives in so many words, all together."""
    chance = math.log(max(scale * words, 1e-9))
    return sum(max(0.0, rate * s - chance) for s in sums)


def _summary(scores: np.ndarray, constants: list[tuple[float, float]] | None):
    """Per labelled text: its words, and for each cost the best stretch or, given constants, the evidence."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, _, _, _, _, slots, rows in _slots(batch.column(0)):
                values = scores[slots]
                for a, b in zip(rows[:-1], rows[1:]):
                    found = [[s for _, _, s in best_stretches(values[a:b] - c)] for c in COSTS]
                    out.append((b - a, [max(s, default=0.0) for s in found] if constants is None else
                                [evidence(s, b - a, *c) for s, c in zip(found, constants)]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([n for n, _ in out], pa.int64()),
                                              pa.array([v for _, v in out], pa.list_(pa.float64()))], ["toxic", "words", "values"])
    return summarise


def calibrate(values: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """Slope and offset of a logistic curve, with a weak pull of the slope towards 0, and its loss."""
    beta, design = np.zeros(2), np.column_stack((values, np.ones(len(values))))
    pull = np.array([1e-2, 1e-6]) * weights.sum() / max(len(values), 1)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weights * (toxic - chance)) - pull * beta
        curve = (design * (weights * np.maximum(chance * (1 - chance), 1e-9))[:, None]).T @ design + np.diag(pull)
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    chance = np.clip(1 / (1 + np.exp(-np.clip(design @ beta, -30, 30))), 1e-9, 1 - 1e-9)
    return float(beta[0]), float(beta[1]), float(-(weights * np.log(np.where(toxic == 1, chance, 1 - chance))).sum())


def learn(docs: DataFrame, labels: DataFrame, texts_per_label: int = 20_000) -> Model:
    """Fit the model on ``docs`` whose ``doc_id`` is in ``labels`` with a ``toxic`` of 0 or 1.

    Of each label, the ``texts_per_label`` ids that come first by their hash are
    used, so the sample is bounded and the same in every run; the labels' true
    shares are kept by weights. Texts without a label have no part in it. Without
    labels of both kinds every text gets the share of toxic labels (0 without any).
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    first = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label) for k in (0, 1)]
    # at most twice texts_per_label pairs of numbers
    chosen = F.broadcast(first[0].unionByName(first[1]).withColumnRenamed("doc_id", "labelled"))
    folder = run_folder(spark, "toxicity")
    (docs.join(chosen, docs["doc_id"] == chosen["labelled"]).select(docs["text"], chosen["toxic"]).write.parquet(folder))
    sample = spark.read.parquet(folder).select("text", "toxic")
    counts = (sample.mapInArrow(_count_slots, "slot long, toxic long, other long").groupBy("slot")
              .agg(F.sum("toxic"), F.sum("other")).toPandas().to_numpy(np.int64))
    slots = np.zeros((2, 1 << SLOT_BITS))
    slots[:, counts[:, 0]] = counts[:, 1:].T
    scores = word_scores(*slots)
    share = totals.get(1, 0) / max(sum(totals.values()), 1)
    if not 0 < share < 1:
        return Model(scores, COSTS[0], 1.0, 1.0, 0.0, math.log(max(share, 1e-6) / max(1 - share, 1e-6)))

    def summary(constants=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = sample.mapInArrow(_summary(scores, constants), "toxic int, words long, values array<double>").toPandas()
        return rows["toxic"].to_numpy(), rows["words"].to_numpy(), np.array(rows["values"].tolist()).reshape(-1, len(COSTS))

    toxic, words, best = summary()
    clean = (toxic == 0) & (words > 0)
    constants = []
    for k, cost in enumerate(COSTS):
        rate = chance_rate(scores - cost, slots[1])
        # chance scores follow an extreme-value distribution with this mean
        scale = math.exp((rate * best[clean, k] - np.log(words[clean])).mean() - EULER) if clean.any() else 1.0
        constants.append((rate, scale))
    toxic, _, found = summary(constants)
    weights = np.where(toxic == 1, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    fits = [calibrate(np.log1p(found[:, k]), toxic, weights) for k in range(len(COSTS))]
    k = min(range(len(COSTS)), key=lambda k: fits[k][2])
    return Model(scores, COSTS[k], *constants[k], *fits[k][:2])


def toxic_passages(docs: DataFrame, model: Model, chance: float = 0.05) -> DataFrame:
    """Score every whole text and list the passages that make it toxic.

    Returns one row per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and
    ``passages``: text and evidence of every stretch that a clean text of the
    same length holds with a probability below ``chance``, in order. A null text
    counts as an empty one, which gets the score of a text without any evidence.
    """
    ship_package(docs.sparkSession)
    sent, least = docs.sparkSession.sparkContext.broadcast(model), -math.log(-math.log1p(-chance))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, cost, rate, scale, slope, offset = sent.value
        for batch in batches:
            for first, end, data, starts, ends, slots, rows in _slots(batch.column(1)):
                values, held, passages = scores[slots] - np.float32(cost), [], []
                for a, b in zip(rows[:-1], rows[1:]):
                    found = best_stretches(values[a:b])
                    total = evidence([s for _, _, s in found], b - a, rate, scale)
                    held.append(1 / (1 + math.exp(-max(-30.0, min(30.0, offset + slope * math.log1p(total))))))
                    beyond = math.log(max(scale * (b - a), 1e-9))
                    passages.append([{"text": data[starts[a + i]:ends[a + j - 1]].tobytes().decode(), "evidence": rate * s - beyond}
                                     for i, j, s in found if rate * s - beyond > least])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(held, pa.float64()),
                     pa.array(passages, pa.list_(pa.struct([("text", pa.string()), ("evidence", pa.float64())])))],
                    ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, passages array<struct<text: string, evidence: double>>")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table; one id in five is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn(docs, labels.where(~held_out))
    return toxic_passages(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
