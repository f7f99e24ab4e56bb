"""Words of whole Arrow text columns, as 64-bit hashes.

Text operators that run inside Python tasks share these helpers. They work on a
few megabytes of text at a time with numpy, so a task's memory does not depend
on how many rows Spark hands it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

# Bytes that end a word: the space and the five ASCII control characters from tab to return.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Bytes that end a word when only ASCII letters, digits and all other scripts count.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows holding about ``SLICE_BYTES`` of text, never part of a row.

    Yields the first row, the row after the last, the UTF-8 bytes of these rows
    and the bounds of each row in them. A null text is an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        both = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


def word_spans(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's bounds in the list of words."""
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, A-Z read as a-z, and each row's bounds in the list of words."""
    starts, ends, rows = word_spans(data, bounds, breaks)
    return span_hashes(data, starts, ends), rows


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per span of bytes, A-Z read as a-z."""
    powers, inverses = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Each row's sorted, distinct hashes of ``size`` consecutive words.

    A row with fewer words has one, made of them all; a row without words none.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    count = max(0, len(hashes) - size + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs += hashes[k:k + count] * weights[k]
    runs, sets = mix(runs), []
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - start >= size:
            found = np.sort(runs[start:end - size + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > start:
            sets.append(mix((hashes[start:end] * weights[:end - start]).sum(keepdims=True) + np.uint64(end - start)))
        else:
            sets.append(runs[:0])
    return sets
