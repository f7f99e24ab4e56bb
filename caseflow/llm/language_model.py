"""Log probability of documents under a language model learned from the corpus.

A text is a sequence of words and one end. Each token is foretold by deleted
interpolation, twice. Of words, the maximum-likelihood estimate of the pair that a
token forms with the one before it is mixed with a model of word classes. Of
classes, such estimates of pairs and single classes are mixed with a uniform share;
the most frequent words form classes of their own, all others share one, in which a
word is drawn by its count. Weights depend on how often the context was seen, and
expectation-maximisation learns them on held-out counts: classes from a fifth of the
texts, pairs of words from the same texts with each token's own sighting taken out.

The table of class pairs has a fixed size, however large the corpus. The counts of
words and of their pairs do not: they never visit the driver. The corpus is dealt
into blocks of text. A block sends its sorted words and pairs, packed, in parts, one
per range of hashes, and gets back only their counts in all blocks, in the same
order. A part is sent only if it holds anything, so there are never more of them
than there are pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.words import WHITE_SPACE, mix, text_slices, word_hashes
from caseflow.session import run_folder, ship_package
from caseflow.sources.tables import read_table

END, OTHER = 0, 1  # classes; the end of a text also stands for END among the hashes of words
FOLDS = 5  # weights are learned on one text in so many
KINDS = ("word", "pair")
NEVER = -(1 << 30)  # stands for the logarithm of 0


def buckets(counts: np.ndarray) -> np.ndarray:
    """The bucket of contexts seen so often: 0 for never, then one per power of two."""
    return np.where(counts > 0, 1 + np.log2(np.maximum(counts, 1)).astype(np.int64), 0)


def mixed_estimates(fitted: np.ndarray, held: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of each class (column) after each context class (row).

    The weights of a bucket of contexts, by the logarithm of their count in
    ``fitted``, are those that make the ``held`` pairs most likely. Estimates
    then use all counts. Each row sums to 1.
    """
    size = len(fitted)

    def parts(counts: np.ndarray) -> tuple[np.ndarray, ...]:
        rows = counts.sum(axis=1, keepdims=True)
        single = counts.sum(axis=0) / max(1, counts.sum())
        return counts / np.maximum(rows, 1), np.broadcast_to(single, counts.shape), np.full(counts.shape, 1 / size)

    bucket = buckets(fitted.sum(axis=1))
    weights = np.full((bucket.max() + 1, 3), 1 / 3)
    row, column = np.nonzero(held)
    estimates = np.stack([part[row, column] for part in parts(fitted)], axis=1)
    for _ in range(rounds):
        joint = estimates * weights[bucket[row]]
        joint *= (held[row, column] / joint.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket[row], part, len(weights)) for part in joint.T], axis=1)
        totals = sums.sum(axis=1, keepdims=True)
        weights = np.where(totals > 0, sums / np.maximum(totals, 1e-300), weights)
    # a uniform share remains, so that a pair never seen stays possible
    weights = 0.9999 * weights + 0.0001 * np.array([0, 0, 1.0])
    mixed = sum(weights[bucket, k, None] * part for k, part in enumerate(parts(fitted + held)))
    return mixed / mixed.sum(axis=1, keepdims=True)


def pair_weights(bucket: np.ndarray, step: np.ndarray, tokens: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The weight of word pairs for each bucket of contexts; what is left is the class model's.

    There are ``tokens`` whose pair estimate is 2 ** (``step`` / 16) times what the
    class model says. A bucket without tokens takes the weight of the one before.
    """
    ratio = np.where(step == NEVER, 0, np.exp2(np.maximum(step, -16_000) / 16))
    sums = np.bincount(bucket, tokens, 1)
    weights = np.full(len(sums), 0.5)
    for _ in range(rounds):
        mine = weights[bucket] * ratio
        weights = np.bincount(bucket, tokens * mine / (mine + 1 - weights[bucket]), 1) / np.maximum(sums, 1)
        weights *= 0.9999  # so that a pair never seen stays possible
    for k in np.flatnonzero(sums == 0):
        weights[k] = weights[k - 1] if k else 0
    return weights


def _classes(table: pa.Table | pa.RecordBatch, frequent: np.ndarray) -> Iterator[tuple]:
    """Each slice's rows, and of all its tokens the word, the class and the class before."""
    for first, end, data, bounds in text_slices(table.column("text")):
        hashes, rows = word_hashes(data, bounds, WHITE_SPACE)
        words = np.insert(hashes.view(np.int64), rows[1:], END)
        place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        classes = np.where(frequent[place] == words, place + 2, OTHER) if len(frequent) else np.full(len(words), OTHER)
        rows = rows + np.arange(len(rows))
        classes[rows[1:] - 1] = END
        yield first, end, rows, words, classes, np.concatenate(([END], classes[:-1]))


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it; an end stands before the first."""
    words = words.view(np.uint64)
    before = np.concatenate((np.array([END], np.uint64), words[:-1]))
    return mix(mix(before + np.uint64(0x9E3779B97F4A7C15)) + words)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their places, so that leading zeros cost nothing."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, np.uint64)
    places = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, size).T).view("<u8").ravel()


def _counts(parts: int):
    """A block's distinct words and pairs, and how often its training texts have them, in a row per part."""
    borders = np.array([(k << 64) // parts for k in range(parts)], np.uint64)

    def count(table: pa.Table) -> pa.Table:
        learned, found = ~table.column("held_out").to_numpy(), {kind: ([], []) for kind in KINDS}
        for first, end, rows, words, _, _ in _classes(table, np.zeros(0, np.int64)):
            weights = np.repeat(learned[first:end], np.diff(rows)).astype(np.int64)
            for kind, keys in zip(KINDS, (words.view(np.uint64), _pairs(words))):
                for held, new in zip(found[kind], _summed([keys], [weights])):
                    held.append(new)
        summed = {kind: _summed(*found[kind]) for kind in KINDS}
        bounds = {kind: np.append(np.searchsorted(keys, borders), len(keys)) for kind, (keys, _) in summed.items()}
        able = np.flatnonzero(sum(np.diff(b) for b in bounds.values()))
        columns = {"block": np.full(len(able), table.column("block")[0].as_py()), "part": able}
        for kind, (keys, counts) in summed.items():
            spans = [slice(*bounds[kind][k:k + 2]) for k in able]
            columns |= {f"{kind}_size": np.diff(bounds[kind])[able],
                        f"{kind}_keys": pa.array([_pack(np.diff(keys[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
                        f"{kind}_counts": pa.array([_pack(counts[s]) for s in spans], pa.binary())}
        return pa.table(columns)
    return count


def _totals(classes: int):
    """For each block's words and pairs of one part, their counts in all blocks.

    The first row also has the part's sums over words, and its most frequent ones.
    """
    def add(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c) for c in ("block", "part")}
        for kind in KINDS:
            sizes = columns[f"{kind}_size"] = table.column(f"{kind}_size")
            packed = [list(zip(table.column(f"{kind}_{c}").to_pylist(), sizes.to_pylist())) for c in ("keys", "counts")]
            keys = [np.cumsum(_unpack(*x), dtype=np.uint64) for x in packed[0]]
            found, totals = _summed(keys, [_unpack(*x) for x in packed[1]])
            columns[f"{kind}_counts"] = pa.array([_pack(totals[np.searchsorted(found, k)]) for k in keys], pa.binary())
            if kind == "word":
                words, counts = found.view(np.int64), totals
        top = np.flatnonzero((counts > 0) & (words != END))
        top = top[np.lexsort((words[top], -counts[top]))[:classes]]
        sums = {"total": counts.sum(), "distinct": np.count_nonzero(counts), "single": np.count_nonzero(counts == 1),
                "ends": counts[words == END].sum(), "top": [{"word": w, "count": n} for w, n in zip(words[top].tolist(), counts[top].tolist())]}
        for name, value in sums.items():
            kind = pa.list_(pa.struct({"word": pa.int64(), "count": pa.int64()})) if name == "top" else pa.int64()
            columns[name] = pa.array([value, *[None] * (len(table) - 1)], kind)
        return pa.table(columns)
    return add


def class_pairs(texts: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each other one, in four of five texts and in the fifth."""
    size = len(frequent) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size * size), np.int64)
        for batch in batches:
            for first, end, rows, _, classes, before in _classes(batch, frequent):
                fold = np.repeat(batch.column("fold").to_numpy()[first:end] == 0, np.diff(rows))
                pairs = before * size + classes
                sums += [np.bincount(pairs[~fold], minlength=size * size), np.bincount(pairs[fold], minlength=size * size)]
        found = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums[:, found])], ["pair", "fitted", "held"])

    rows = (texts.where("not held_out").select("text", (F.col("block") % FOLDS).alias("fold"))
            .mapInArrow(count, "pair long, fitted long, held long")
            .groupBy("pair").agg(F.sum("fitted"), F.sum("held")).toPandas().to_numpy(np.int64))
    tables = np.zeros((2, size * size))
    tables[:, rows[:, 0]] = rows[:, 1:].T
    return tuple(tables.reshape(2, size, size))


def _estimates(table: pa.Table, known: pa.Table, frequent: np.ndarray, following: np.ndarray, others: int, single: int) -> Iterator[tuple]:
    """Each slice's rows, and of all its tokens the counts of word, context and pair, and the class model's estimate."""
    known, none, found = known.sort_by("part"), np.zeros(0, np.int64), ([], [])
    for _, _, _, words, _, _ in _classes(table, none):
        for held, keys in zip(found, (words.view(np.uint64), _pairs(words))):
            held.append(np.unique(keys))
    (keys, counts), (pairs, times) = [
        (np.unique(np.concatenate(held)), np.concatenate([_unpack(x.as_py(), n.as_py()).astype(np.int64) for x, n in
                                                          zip(known.column(f"{kind}_counts"), known.column(f"{kind}_size"))]))
        for kind, held in zip(KINDS, found)]
    unseen = (single + 1) / (others + 2)
    for first, end, rows, words, classes, before in _classes(table, frequent):
        count = counts[np.searchsorted(keys, words.view(np.uint64))]
        within = np.where(count > 0, (1 - unseen) * count / max(others, 1), unseen)
        yield (first, end, rows, count, np.concatenate((counts[:1], count[:-1])),  # END is the smallest word
               times[np.searchsorted(pairs, _pairs(words))], following[before, classes] * np.where(classes == OTHER, within, 1))


def _compare(sent, others: int, single: int):
    """How many training tokens of a block have which context and ratio of estimates, each without its own sighting."""
    def compare(table: pa.Table, known: pa.Table) -> pa.Table:
        learned, found = ~table.column("held_out").to_numpy(), []
        for first, end, rows, _, context, seen, expected in _estimates(table, known, *sent.value, others, single):
            mine = np.repeat(learned[first:end], np.diff(rows))
            context, seen = context[mine] - 1, seen[mine] - 1
            ratio = seen / np.maximum(context, 1) / expected[mine]
            step = np.where(seen > 0, np.rint(16 * np.log2(np.where(seen > 0, ratio, 1))), NEVER).astype(np.int64)
            found.append(np.stack((buckets(context), step)))
        rows, tokens = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
        return pa.table({"bucket": rows[0], "step": rows[1], "tokens": tokens})
    return compare


def _score(sent, total: int, distinct: int, others: int, single: int, weights: np.ndarray):
    """Scores of a block's documents, given the counts of the block's words and pairs."""
    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        for _, _, rows, count, context, seen, expected in _estimates(table, known, *sent.value, others, single):
            weight = weights[np.minimum(buckets(context), len(weights) - 1)]
            values = np.stack((count > 0, np.log10((count + 0.1) / (total + 0.1 * (distinct + 1))),
                               np.log10(weight * seen / np.maximum(context, 1) + (1 - weight) * expected)), axis=1)
            out.append(np.column_stack((np.diff(rows), np.add.reduceat(values, rows[:-1], axis=0))))
        sums = np.concatenate(out)
        return pa.table({"doc_id": table.column("doc_id"), "held_out": table.column("held_out"),
                         "n_tokens": sums[:, 0].astype(np.int64), "n_known": sums[:, 1].astype(np.int64),
                         "train_tokens": np.full(len(sums), total), "base_score": sums[:, 2], "score": sums[:, 3]})
    return score


def model_scores(docs: DataFrame, classes: int = 500, block_bytes: int = 8 << 20, part_bytes: int = 24 << 20) -> DataFrame:
    """Score every document by a model of those that are not held out.

    ``docs`` has ``doc_id`` and ``text``; one id in ten is held out. Words are
    runs without ASCII white space, A-Z read as a-z; every text has one end
    after them, and a null text only that. Returns one row per row of ``docs``:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens also seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score`` (the model): both log10 probabilities of the whole text in which
    all words unseen in training count as the same one. Tasks hold blocks of about
    ``block_bytes`` of text, or the counts of words and pairs of ``part_bytes``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = FOLDS * (-(-size // (FOLDS * block_bytes)) or 1)  # so that a text's fold does not depend on their number
    texts = docs.select(
        F.col("doc_id").cast("long"), "text",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    sizes, counts, keys = ([f"{kind}_{what}" for kind in KINDS] for what in ("size", "counts", "keys"))
    packed = "block long, part long, " + ", ".join([f"{c} long" for c in sizes] + [f"{c} binary" for c in counts])
    (texts.groupBy("block").applyInArrow(_counts(-(-size // part_bytes) or 1), packed + "".join(f", {c} binary" for c in keys))
     .write.parquet(f"{folder}/counts"))
    (spark.read.parquet(f"{folder}/counts").groupBy("part")
     .applyInArrow(_totals(classes), packed + ", total long, distinct long, single long, ends long, top array<struct<word long, count long>>")
     .write.parquet(f"{folder}/totals"))
    totals = spark.read.parquet(f"{folder}/totals")
    chosen = totals.select(F.inline("top")).orderBy(F.desc("count"), "word").limit(classes).collect()
    frequent = np.sort(np.array([r["word"] for r in chosen], np.int64))
    total, distinct, single, ends = (n or 0 for n in totals.agg(*[F.sum(c) for c in ("total", "distinct", "single", "ends")]).first())
    others = total - ends - sum(r["count"] for r in chosen)
    single -= (ends == 1) + sum(r["count"] == 1 for r in chosen)
    sent = spark.sparkContext.broadcast((frequent, mixed_estimates(*class_pairs(texts, frequent))))
    known = totals.select("block", "part", *sizes, *counts)
    fold = F.col("block") % FOLDS == 0
    compared = (texts.where(fold).groupBy("block").cogroup(known.where(fold).groupBy("block"))
                .applyInArrow(_compare(sent, others, single), "bucket long, step long, tokens long")
                .groupBy("bucket", "step").agg(F.sum("tokens")).toPandas().to_numpy(np.int64))
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _score(sent, total, distinct, others, single, pair_weights(*compared.T)), "doc_id long, held_out boolean, n_tokens long, "
        "n_known long, train_tokens long, base_score double, score double")


def model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table."""
    return model_scores(read_table(spark, folder, "documents"))
