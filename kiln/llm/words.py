"""Words, shingles and their 64-bit hashes, computed on whole Arrow string columns.

A word is a run of bytes other than the six ASCII white-space characters
(blank, tab to carriage return); A-Z count as a-z. Texts are read straight from
Arrow's buffers, in windows of 64 kB that fit a processor's cache, so memory stays bounded for
any batch and any length of text. NULL counts as an empty text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
WINDOW = 1 << 16
_STEP = 0x9E3779B97F4A7C15 | 1
_SHINGLE_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[list(SPACES)] = 0
    return values


_VALUES = _byte_values()
_INSIDE = _VALUES != 0
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, step in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            steps = np.full(max(n, WINDOW), step, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts and ends in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte position of every word, and the number of words of each text."""
    data, ends = buffers(column)
    found, places, at = [], [], 0
    while at < len(data):
        stop = min(len(data), at + WINDOW)
        while stop < len(data):  # a window ends where a word or a text ends
            gap = np.flatnonzero(~_INSIDE[data[max(at, stop - 4096) : stop]])
            edge = ends[np.searchsorted(ends, stop, "right") - 1]
            cut = max(int(edge), max(at, stop - 4096) + int(gap[-1]) + 1 if len(gap) else 0)
            if cut > at:
                stop = cut
                break
            stop = min(len(data), stop + 4096)
        part = data[at:stop]
        inside = _INSIDE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = ends[np.searchsorted(ends, at) : np.searchsorted(ends, stop)] - at
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        if len(starts):
            up, down = _power_tables(len(part))
            sums = np.add.reduceat(_VALUES[part] * up[: len(part)], starts)
            found.append(mix(sums * down[starts]))
            places.append(starts + at)
        at = stop
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    where = np.concatenate(places) if places else np.zeros(0, np.int64)
    return hashes, where, np.diff(np.searchsorted(where, ends))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words of each text, and how many each text has.

    A text of fewer words gives one hash of its whole sequence, an empty text none.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(counts), np.int64)
    firsts = np.cumsum(counts) - counts
    steps = np.cumprod(np.full(k, _SHINGLE_STEP), dtype=np.uint64)
    sums = words * steps[0]
    for i in range(1, k):
        sums[: max(0, n - i)] += words[i:] * steps[i]
    keep = np.ones(n, bool)
    for i in range(1, k):  # the last words of a text start no run
        keep[(firsts + counts - i)[counts >= i]] = False
    for row in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[firsts[row] : firsts[row] + counts[row]]
        sums[firsts[row]] = np.sum(own * steps[: len(own)], dtype=np.uint64) + np.uint64(len(own))
        keep[firsts[row]] = True
    return mix(sums[keep]), np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))


def distinct_sets(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct values of each text."""
    sets = []
    for part in np.split(values, np.cumsum(counts)[:-1]) if len(counts) else []:
        part = np.sort(part)
        if len(part) > 1:
            part = part[np.concatenate([[True], part[1:] != part[:-1]])]
        sets.append(part)
    return sets
