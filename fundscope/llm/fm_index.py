"""Index of word sequences that finds every occurrence of a short one.

The words that precede all sorted suffixes are kept in a wavelet tree of packed
bits.  Searching a sequence from its last word to its first narrows a range of
suffixes; many sequences are searched at once.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits with the number of ones before each 64 of them."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones among the first ``end`` bits."""
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """Occurrences of a symbol in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bit = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bit), len(bit) - int(bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        # Where each symbol's stretch starts below the last level.
        self.start = np.zeros(n_symbols, np.int64)
        first = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.start[symbols[first]] = first

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(end)
            end = np.where(symbol >> shift & 1, zeros + ones, end - ones)
        return end - self.start[symbol]


class FMIndex:
    """Suffixes of ``text`` in the order of their first ``depth`` symbols.

    Symbols are small positive numbers; 0 ends the text and every part of it that
    sequences must not cross.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.n_symbols = int(text.max(initial=0)) + 1
        rank, width = text.astype(np.int64), 1
        while width < depth:
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            rank = np.unique(rank * (int(after.max(initial=0)) + 1) + after, return_inverse=True)[1]
            width *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.n_symbols))])
        self.tree = WaveletTree(text[self.suffixes - 1], self.n_symbols)

    def extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with ``symbol`` and go on as those of the given ranges."""
        return tuple(self.smaller[symbol] + self.tree.count(symbol, x) for x in (low, high))


def matches(index: FMIndex, text: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matching statistics: for each end in ``text`` the length, at most ``longest``, of the
    longest sequence ending before it that the index holds more than once, and the range of
    the suffixes that start with it."""
    length = np.zeros(len(ends), np.int64)
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(index.suffixes))
    going = np.arange(len(ends))
    for step in range(1, longest + 1):
        a, b = index.extended(text[ends[going] - step], low[going], high[going])
        more = b - a > 1
        going = going[more]
        low[going], high[going], length[going] = a[more], b[more], step
    return length, low, high
