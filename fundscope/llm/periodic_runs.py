"""Find stretches of text that repeat with a period, and cut them down to one period.

The words of many texts are compressed by Re-Pair: pairs of neighbouring symbols that
occur more often than the pairs they overlap become new symbols, round by round, until
each stretch is one symbol.  Every periodic stretch crosses the inner border of some
symbol, so the stretches that cross it are worked out once for each new symbol and
hold at all places where it occurs.  Stretches of one period that overlap join to runs.

A run is at least twice its period and ``SHORTEST`` words long, so each of its words
lies in a group of ``SHORTEST`` / 2 words that the text has again.  Words in no such
group cannot be part of a run and are left out before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import whole_text
from fundscope.llm.pieces import slices

SHORTEST = 12
ODD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _expanded(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words in some group of SHORTEST / 2 that occurs again in the same text."""
    size = SHORTEST // 2
    if len(words) < size:
        return np.zeros(len(words), bool)
    last = len(words) - size + 1
    gram = text[:last].astype(np.uint64)
    for i in range(size):
        gram = (gram ^ gram >> np.uint64(29)) * ODD + words[i:last + i].astype(np.uint64)
    gram = (gram ^ gram >> np.uint64(31)) * ODD
    order = np.argsort(gram)
    same = gram[order[1:]] == gram[order[:-1]]
    again = np.zeros(last, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= text[:last] == text[size - 1:]
    begins = np.concatenate([again, np.zeros(size, bool)]).astype(np.int64)
    begins[size:] -= again
    return np.cumsum(begins)[:-1] > 0


class Extensions:
    """How far two places of a line go on alike: blocks of 1, 2, 4, ... words have names."""

    def __init__(self, line: np.ndarray, longest: int):
        self.names, width = [line], 1
        while 2 * width <= longest:
            old = self.names[-1]
            after = np.full(len(old), -1)
            after[:-width] = old[width:]
            self.names.append(np.unique(old * (len(line) + 1) + after + 1, return_inverse=True)[1])
            width *= 2

    def forward(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from places a and b on, at most ``most``."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            go = np.flatnonzero(length + (1 << k) <= most)
            go = go[self.names[k][a[go] + length[go]] == self.names[k][b[go] + length[go]]]
            length[go] += 1 << k
        return length

    def backward(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words before places a and b, at most ``most``."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            step = 1 << k
            go = np.flatnonzero(length + step <= most)
            go = go[self.names[k][a[go] - length[go] - step] == self.names[k][b[go] - length[go] - step]]
            length[go] += step
        return length


def new_symbols(line: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Re-Pair by rounds: start, inner border and end of the places where new symbols arise, and the
    symbol's number.  No symbol spans two parts."""
    symbol, start, fresh = line.astype(np.int64), np.arange(len(line) + 1), int(line.max(initial=0)) + 1
    while True:
        joint = part[start[1:-1]] == part[start[:-2]]
        if not joint.any():
            return
        left, right = symbol[:-1], symbol[1:]
        pair, n = np.unique(np.where(joint, left * fresh + right, -1), return_inverse=True, return_counts=True)[1:]
        # More frequent pairs come first; among equals a mixed number decides, which keeps symbols balanced.
        rank = np.empty(len(n), np.int64)
        mixed = (np.arange(len(n)).astype(np.uint64) + np.uint64(fresh)) * ODD
        rank[np.lexsort((mixed ^ mixed >> np.uint64(32), n))] = np.arange(1, len(n) + 1)
        # Of equal symbols in a row, the first and second, third and fourth, ... are joined.
        twin = joint & (left == right)
        row = np.flatnonzero(np.diff(twin, prepend=False) & twin)
        at = np.flatnonzero(twin)
        chosen = np.zeros(len(twin), bool)
        chosen[at[(at - row[np.searchsorted(row, at, "right") - 1]) % 2 == 0]] = True
        in_row = np.concatenate([twin, [False]]) | np.concatenate([[False], twin])
        rank = np.where(joint & ~in_row[:-1] & ~in_row[1:], rank[pair], 0)
        beside = np.maximum(np.append(rank[1:], 0), np.concatenate([[0], rank[:-1]]))
        at = np.flatnonzero(chosen | (rank > beside))
        name = fresh + np.unique(pair[at], return_inverse=True)[1]
        yield start[at], start[at + 1], start[at + 2], name
        symbol = symbol.copy()
        symbol[at] = name
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        symbol, start, fresh = symbol[keep], start[np.append(keep, True)], int(name.max()) + 1


def _crossing(line: np.ndarray, same: Extensions, start: np.ndarray, border: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Periodic stretches inside [start, end) that cross the border: which symbol, from, to, period."""
    # A stretch reaches a period to the left of the border, or to the right of the word before it.
    left, right = border - start, end - border
    owner = np.concatenate([np.repeat(np.arange(len(start)), left), np.repeat(np.arange(len(start)), right)])
    first = np.concatenate([_expanded(start, left), np.repeat(border - 1, right)])
    second = np.concatenate([np.repeat(border, left), _expanded(border, right)])
    like = line[first] == line[second]
    owner, first, second = owner[like], first[like], second[like]
    low = first - same.backward(first, second, first - start[owner])
    high = second + same.forward(first, second, end[owner] - second)
    period = second - first
    long = high - low >= np.maximum(SHORTEST, 2 * period)
    owner, low, high, period = owner[long], low[long], high[long], period[long]
    # The same stretch with a multiple of its period says nothing new.
    order = np.lexsort((period, high, low, owner))
    owner, low, high, period = (x[order] for x in (owner, low, high, period))
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    return owner[new], low[new], high[new], period[new]


def runs(line: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in the parts of a line of word numbers: start, end, smallest period; by start, then period."""
    found = [np.zeros((3, 0), np.int64)]
    same = Extensions(line, int(np.bincount(part).max(initial=1)))
    for start, border, end, name in new_symbols(line, part):
        wide = end - start >= SHORTEST
        start, border, end, name = start[wide], border[wide], end[wide], name[wide]
        _, one, symbol = np.unique(name, return_index=True, return_inverse=True)
        owner, low, high, period = _crossing(line, same, start[one], border[one], end[one])
        # Carry over to all places of the symbol.
        by_symbol, places = np.argsort(symbol, kind="stable"), np.bincount(symbol, minlength=len(one))
        n = places[owner]
        at = start[by_symbol[_expanded((np.cumsum(places) - places)[owner], n)]]
        shift = at - np.repeat(start[one][owner], n)
        found.append(np.stack([np.repeat(low, n) + shift, np.repeat(high, n) + shift, np.repeat(period, n)]))
    start, end, period = np.concatenate(found, 1)
    if not len(start):
        return start, end, period
    # Join stretches of one period that overlap by at least that period.
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    far = len(line) + 1
    reach = np.maximum.accumulate(period * far + end) - period * far
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] + period[1:] > reach[:-1])
    end = np.maximum.reduceat(end, np.flatnonzero(new))
    start, period = start[new], period[new]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.ones(len(start), bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def text_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of several texts given as words: text, start (word number), length, period."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    words = np.array([numbers[w] if w in numbers else numbers.setdefault(w, next(fresh)) for t in texts for w in t], np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(_repeated(words, text))
    part = np.cumsum((np.diff(at, prepend=at[:1]) > 1) | (np.diff(text[at], prepend=text[at[:1]]) > 0)) if len(at) else at
    long = np.bincount(part, minlength=1)[part] >= SHORTEST if len(at) else np.zeros(0, bool)
    at, part = at[long], part[long]
    if not len(at):
        return at, at, at, at
    start, end, period = runs(np.unique(words[at], return_inverse=True)[1], np.unique(part, return_inverse=True)[1])
    first = at[start]
    return text[first], first - (np.cumsum(sizes) - sizes)[text[first]], end - start, period


def without_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run cut down to its first period.

    A run is a stretch of words in which words one period apart are equal, of at least
    SHORTEST words and two periods, that no neighbouring word extends.  Returns doc_id,
    runs (start and length in words, and the smallest period; by start, then period) and
    collapsed_text, the words left joined by one space.  Null texts have no words.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                words = [t.encode().split() for t in texts]
                text, start, length, period = text_runs(words)
                first = np.searchsorted(text, np.arange(len(texts) + 1))
                for i in np.flatnonzero(np.diff(first)).tolist():
                    own, edges = slice(first[i], first[i + 1]), np.zeros(len(words[i]) + 1, np.int64)
                    np.add.at(edges, start[own] + period[own], 1)
                    np.add.at(edges, start[own] + length[own], -1)
                    words[i] = [words[i][k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
                rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows),
                                       pa.array([b" ".join(w).decode() for w in words], pa.string())], ["doc_id", "runs", "collapsed_text"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """For every document the number of runs, the longest (of equals the first, then that of the
    smallest period) with how often its period fits, and digests of all runs and of the text left."""
    found = without_runs(docs).withColumn(
        "best", F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("best.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), length.alias("length"),
        F.col("best.period").alias("period"), F.expr("(-1000 * best.less) DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
