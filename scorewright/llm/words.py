"""Word splitting and hashing over whole Arrow text columns with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are handled as one flat byte array, so the work per word is a few array
operations; nothing loops over words or documents in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BREAKS = np.zeros(256, bool)
BREAKS[[9, 10, 11, 12, 13, 32]] = True

_SEGMENT, _STEP = 1 << 20, 1 << 16
_random = np.random.default_rng(20240229)
_CODES = _random.integers(1, 2**64, 256, np.uint64) | np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_BASE = int(_random.integers(1, 2**62)) * 2 + 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset where each starts (one more than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes together, or one longer row."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = -(-n // _STEP) * _STEP
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit hash of the bytes in each [start, end), which may overlap."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of the texts; no word crosses from one text to the next."""
    codes, found, low = _FOLDED if fold_case else _CODES, [], 0
    while low < len(data):
        high = min(low + _SEGMENT, len(data))
        while high < len(data):  # end a segment where a word ends
            gaps = np.flatnonzero(BREAKS[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            high = min(low + 2 * (high - low), len(data))
        part = data[low:high]
        word = ~BREAKS[part]
        first = np.zeros(len(part) + 1, bool)
        first[offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low] = True
        first[0] = first[-1] = True
        before = np.concatenate(([False], word[:-1]))
        after = np.concatenate((word[1:], [False]))
        starts = np.flatnonzero(word & (~before | first[:-1]))
        ends = np.flatnonzero(word & (~after | first[1:])) + 1
        found.append((span_hashes(part, starts, ends, codes), starts + low, ends + low))
        low = high
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def word_bounds(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the index of its first word; one more entry ends the last text."""
    return np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and each text's first index in them.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, counts > 0)
    first = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    out = length.astype(np.uint64)
    for i in range(size):
        inside = i < length
        step = out * np.uint64(_BASE) + words[np.where(inside, at + i, 0)] if len(words) else out
        out = np.where(inside, step, out)
    return mix(out), first


def sort_distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in order, and each text's first index in them."""
    values = values.copy()
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        values[low:high].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][first[:-1] < len(values)]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[first]
