"""Minimal perfect hashing of 64-bit key hashes, vectorised with numpy."""

from __future__ import annotations

import numpy as np


def mixed(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values; different values stay different."""
    with np.errstate(over="ignore"):
        h = h.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % (1 << 64))
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


class MinimalPerfectHash:
    """Maps n different hashes to 0 .. n-1 with a few bits for each.

    Every level has a bit array in which a key claims the place that its hash
    gives; keys that share a place go on to the next level.  A key's number is
    the count of set bits before its own.  Other keys get -1 or some number of
    the range, so callers keep a fingerprint for each number.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before, total = [], 0
        for words in levels:
            counts = np.bitwise_count(words).astype(np.int64)
            self.before.append(total + np.cumsum(counts) - counts)
            total += int(counts.sum())
        self.size = total

    @classmethod
    def build(cls, hashes: np.ndarray, room: float = 2.0) -> MinimalPerfectHash:
        if len(np.unique(hashes)) != len(hashes):
            raise ValueError("the hashes must differ")
        levels, left = [], hashes.astype(np.uint64)
        while len(left):
            bits = max(64, -(-int(room * len(left)) // 64) * 64)
            place = (mixed(left, len(levels)) % np.uint64(bits)).astype(np.int64)
            count = np.bincount(place, minlength=bits)
            levels.append(np.packbits(count == 1, bitorder="little").view(np.uint64))
            left = left[count[place] > 1]
        return cls(levels)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        found, rows, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), hashes.astype(np.uint64)
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            if not len(left):
                break
            place = mixed(left, level) % np.uint64(64 * len(words))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            hit = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[rows[hit]] = (before[word] + np.bitwise_count(below))[hit]
            rows, left = rows[~hit], left[~hit]
        return found
