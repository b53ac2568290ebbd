"""Static binary fuse filters over 64-bit keys, built and probed with numpy.

A filter answers "certainly not in the set" or "perhaps in it" from about nine
bits a key. It never denies a key it was built from; about one foreign key in
256 passes. Filters are immutable: a changed set gets a new one.
"""

from __future__ import annotations

import math

import numpy as np

from kiln.llm.words import mix

_HEADER = 3  # 64-bit words before the fingerprints: seed, segment length, segments


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each key, in three neighbouring segments."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (hashes & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter over distinct or repeated unsigned 64-bit keys."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    room = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) * n
    segments = max(1, -(-int(room) // segment) - 2)
    for seed in range(1, 200):
        hashes = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
        slots = _slots(hashes, segment, segments)
        size = (segments + 2) * segment
        counts = np.bincount(slots.ravel(), minlength=size)
        owners = np.zeros(size, np.int64)  # XOR of the keys in a slot: the key itself when it is alone
        for row in slots:
            np.bitwise_xor.at(owners, row, np.arange(len(keys)))
        rounds, alone, peeled = [], np.flatnonzero(counts == 1), 0
        while len(alone):
            who, place = np.unique(owners[alone], return_index=True)
            rounds.append((who, alone[place]))
            peeled += len(who)
            touched = slots[:, who]
            np.subtract.at(counts, touched.ravel(), 1)
            for row in touched:
                np.bitwise_xor.at(owners, row, who)
            touched = np.unique(touched)
            alone = touched[counts[touched] == 1]
        if peeled == len(keys):
            break
        if seed % 10 == 0:
            segments += 1 + segments // 10
    else:
        raise ValueError("no seed gives a filter for these keys")
    prints, table = _fingerprints(hashes), np.zeros(size, np.uint8)
    for who, place in reversed(rounds):
        table[place] = prints[who] ^ np.bitwise_xor.reduce(table[slots[:, who]], axis=0) ^ table[place]
    return np.array([seed, segment, segments], "<u8").tobytes() + table.tobytes()


def probe(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key is perhaps in the filter's set."""
    seed, segment, segments = np.frombuffer(filter_bytes, "<u8", _HEADER)
    table = np.frombuffer(filter_bytes, np.uint8, offset=8 * _HEADER)
    hashes = mix(keys + seed * np.uint64(0x9E3779B97F4A7C15))
    return np.bitwise_xor.reduce(table[_slots(hashes, int(segment), int(segments))], axis=0) == _fingerprints(hashes)
