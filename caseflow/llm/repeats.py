"""Runs of words that repeat with a period, such as a menu or a phrase said over and over.

A run is a stretch of consecutive words that equal those ``period`` words further
on, with its smallest such period, at least ``LEAST_LENGTH`` words and
``LEAST_EXPONENT`` periods long, that no neighbouring word extends.

Tasks compress the words of some documents at a time into one grammar: again and
again, pairs of neighbouring symbols that occur at least twice become a symbol of
their own, frequent ones first (Re-Pair, many pairs a round). Every run crosses
the boundary between the two halves of some symbol, or between two symbols that
are left in the end, and is whole there. So each boundary is searched once,
however often its symbol occurs; what is found is then translated to all places
where the symbol stands, and pieces of longer runs are merged into them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import text_slices
from caseflow.session import ship_package

LEAST_LENGTH, LEAST_EXPONENT = 6, 4
#: A round of compression that saves less than this share of the symbols is the last.
LEAST_SAVING = 0.01
RUNS = "array<struct<start: long, length: long, period: long>>"


def _chosen(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of pairs to replace: more frequent than those they overlap; of equal overlapping ones, every second."""
    rank = np.where(counts > 1, counts * (codes.max(initial=0) + 1) + codes, -1)
    padded = np.concatenate(([-1], rank, [-1]))
    best = (rank >= 0) & (rank >= padded[:-2]) & (rank >= padded[2:])
    place = np.arange(len(rank))
    first = np.maximum.accumulate(np.where(best & ~np.concatenate(([False], best[:-1])), place, 0))
    return np.flatnonzero(best & ((place - first) % 2 == 0))


def grammar(words: np.ndarray, rows: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress ``words`` (numbers), whose rows start at ``rows``; no symbol reaches into another row.

    ``pairs`` numbers the pair of words at each place.
    Returns the symbols' bounds (start, middle and end of their first occurrence),
    the starts of all occurrences with their symbol's number, in two columns, and
    the starts of the symbols that are left in the end.
    """
    symbols, starts, known = words.astype(np.int64), np.arange(len(words)), int(words.max(initial=0)) + 1
    ends_row = np.zeros(len(words) + 1, bool)
    ends_row[rows] = True
    bounds, places, made = [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)], 0
    while len(symbols) > 1:
        able = np.flatnonzero(~ends_row[starts[1:]])
        codes = pairs[able] if not made else np.unique(symbols[able] * known + symbols[able + 1], return_inverse=True)[1]
        held, found = np.zeros(len(symbols), np.int64), np.full(len(symbols), -1)
        held[able], found[able] = np.bincount(codes)[codes], codes
        at = _chosen(found, held)
        _, first, kind, times = np.unique(found[at], return_index=True, return_inverse=True, return_counts=True)
        useful = times > 1
        number = np.cumsum(useful) - 1
        at, first, kind = at[useful[kind]], at[first[useful]], number[kind[useful[kind]]]
        if len(at) <= LEAST_SAVING * len(symbols):
            break
        after = np.append(starts, len(words))
        bounds.append(np.column_stack((starts[first], starts[first + 1], after[first + 2])))
        places.append(np.column_stack((starts[at], kind + made)))
        symbols[at] = kind + known
        known, made = known + len(first), made + len(first)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, starts = symbols[left], starts[left]
    return np.concatenate(bounds), np.concatenate(places), starts


def _last_bounds(starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The boundaries between symbols left in the end, each with its part of a balanced tree over its row."""
    first = np.searchsorted(starts, rows)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    place = np.arange(len(starts)) - first[row]
    inner = np.flatnonzero(place > 0)
    reach = place[inner] & -place[inner]
    end = np.minimum(inner + reach, first[row[inner] + 1])
    return np.column_stack((starts[inner - reach], starts[inner], np.append(starts, rows[-1])[end]))


def _matches(words: np.ndarray, at: int, shift: int, stop: int, step: int) -> int:
    """How many words from ``at`` in direction ``step`` equal those ``shift`` further on, before ``stop``."""
    found, size = 0, 32
    most = (stop - at) * step
    while found < most:
        size = min(2 * size, most - found)
        low = at + found if step > 0 else at - found - size + 1
        differs = np.flatnonzero(words[low:low + size] != words[low + shift:low + shift + size])
        if len(differs):
            return found + int(differs[0] if step > 0 else size - 1 - differs[-1])
        found += size
    return found


def _crossing(words: np.ndarray, pairs: np.ndarray, sorted_pairs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs inside each boundary's part that cross it: the boundary's number, start, end and period.

    A run has at least two periods on one side of the boundary, so the two words
    at the boundary return after one period there. ``pairs`` numbers the pair of
    words at each place, and ``sorted_pairs`` has all (pair, place) in order.
    """
    size, found = len(words), []
    low, middle, high = bounds.T
    most = (high - low) // LEAST_EXPONENT
    key = pairs[middle - 1] * size + middle - 1
    sides = []
    for near, far in ((key + 1, key + np.minimum(most, (high - middle) // 2)),
                      (key - np.minimum(most, (middle - low) // 2), key - 1)):
        first, last = np.searchsorted(sorted_pairs, near), np.searchsorted(sorted_pairs, far, side="right")
        times = np.maximum(last - first, 0)
        which = np.repeat(np.arange(len(bounds)), times)
        step = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        other = sorted_pairs[np.repeat(first, times) + step] - pairs[middle[which] - 1] * size
        sides.append(np.column_stack((which, np.abs(other - middle[which] + 1), np.minimum(other, middle[which] - 1))))
    which, period, at = np.concatenate(sides).T
    for k in range(2, 8):  # the next words have to return as well, up to a whole period
        side = np.where(at == middle[which] - 1, at + k, at + 1 - k)
        fits = (k > period) | ((side >= 0) & (side + period < size))
        side = np.where(fits & (k <= period), side, at)
        fits &= words[side] == words[side + period]
        which, period, at = which[fits], period[fits], at[fits]
    order = np.lexsort((period, which))
    which, period, at = which[order], period[order], at[order]
    for first, last in zip(*(lambda b: (b[:-1], b[1:]))(np.flatnonzero(np.diff(which, prepend=-1, append=-1)).tolist())):
        number, periods, places = int(which[first]), period[first:last], at[first:last]
        lowest, highest = int(low[number]), int(high[number])
        while len(periods):
            shift, place = int(periods[0]), int(places[0])
            end = place + _matches(words, place, shift, highest - shift, 1) + shift
            start = place + 1 - _matches(words, place, shift, lowest - 1, -1)
            rest = np.ones(len(periods), bool)
            rest[0] = False
            if end - start >= max(LEAST_LENGTH, LEAST_EXPONENT * shift):
                found.append((number, start, end, shift))
                # multiples of the period hold for the same run
                rest &= (periods % shift > 0) | (places < start) | (places + periods + 2 > end)
            periods, places = periods[rest], places[rest]
    return np.array(found, np.int64).reshape(-1, 4)


def periodic_runs(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All runs in rows of numbered words, as start, end and period in columns, by start and then period."""
    if len(words) < LEAST_LENGTH:
        return np.zeros((0, 3), np.int64)
    _, pairs = np.unique(words[:-1].astype(np.int64) * (int(words.max()) + 1) + words[1:], return_inverse=True)
    bounds, places, left = grammar(words, rows, pairs)
    sorted_pairs = np.sort(pairs * len(words) + np.arange(len(pairs)))
    ends = _last_bounds(left, rows)
    every = np.concatenate((bounds, ends))
    # a run has the pair of words at its boundary once in every period but perhaps one
    often = np.bincount(pairs)[pairs[every[:, 1] - 1]] >= LEAST_EXPONENT - 1
    long = np.flatnonzero(often & (every[:, 2] - every[:, 0] >= LEAST_LENGTH))
    found = _crossing(words, pairs, sorted_pairs, every[long])
    found[:, 0] = long[found[:, 0]]
    # what a symbol holds stands wherever the symbol does
    inner, last = found[found[:, 0] < len(bounds)], found[found[:, 0] >= len(bounds)]
    places = places[np.argsort(places[:, 1], kind="stable")]
    first = np.searchsorted(places[:, 1], [inner[:, 0], inner[:, 0] + 1])
    times = first[1] - first[0]
    which = np.repeat(np.arange(len(inner)), times)
    step = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
    shift = places[first[0][which] + step, 0] - bounds[inner[which, 0], 0]
    runs = np.concatenate((inner[which, 1:] + np.column_stack((shift, shift, np.zeros_like(shift))), last[:, 1:]))
    # a piece of a longer run ends before it does
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 2] * (len(words) + 1) + runs[:, 1]
    runs = runs[np.diff(np.maximum.accumulate(reach), prepend=-1) > 0]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.diff(runs[:, 0] * (len(words) + 1) + runs[:, 1], prepend=-1) > 0]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in text_slices(batch.column(1)):
            text = data.tobytes()
            held = [text[a:b].split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            rows = np.cumsum([0, *map(len, held)])
            numbers: defaultdict = defaultdict()
            numbers.default_factory = numbers.__len__
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(held)), np.int64, rows[-1])
            runs = periodic_runs(words, rows)
            borders = np.searchsorted(runs[:, 0], rows).tolist()
            out = []
            for k, row in enumerate(held):
                found = runs[borders[k]:borders[k + 1]] - [rows[k], rows[k], 0]
                if len(found):
                    kept = np.ones(len(row), bool)
                    for start, stop, period in found.tolist():
                        kept[start + period:stop] = False
                    row = [row[j] for j in np.flatnonzero(kept).tolist()]
                out.append((len(held[k]), [{"start": a, "length": b - a, "period": p} for a, b, p in found.tolist()],
                            b" ".join(row).decode()))
            kinds = (pa.int64(), pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])), pa.large_string())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first),
                                              *[pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]],
                                             ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    Words are what ASCII white space separates. Returns one row per row of
    ``docs``: ``doc_id``, ``n_words``, ``runs`` (start, length and period in words
    from 0, by start and then period) and ``collapsed``, the words joined by single
    spaces, where each run keeps its first period only. A null text has no words.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _search, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, runs {RUNS}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with most periods, by the exact quotient; of equal ones that which starts first, then the shorter period."""
    def better(best, run):
        more = run["length"] * best["period"] - best["length"] * run["period"]
        return F.when(best.isNull() | (more > 0), run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the strongest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times the strongest run's number of periods,
    rounded down. Documents without runs have nulls for it.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = find_runs(docs).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
