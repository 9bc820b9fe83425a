"""Remove passages that an earlier document already has.

A window of ``width`` words is a repeat if a document with a smaller doc_id holds
the same words in a row.  Windows are cut into stretches that share their smallest
inner word group, the anchor: equal windows have equal anchors and so meet in one
shard.  Only stretches whose anchor several documents have go to the shards.  Each
shard indexes its stretches (``fm_index``) and searches every window of them, which
gives the first document of each.

Texts are gathered in parts of bounded size, which exchange anchors and stretches
with the shards in packed rows; a passage that very many documents have is one row
for each part.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import table, whole_text
from fundscope.llm.fm_index import FMIndex, matches

# Words in a window and in an anchor.
WIDTH, ANCHOR = 13, 5
# Bytes of text in one part.
PART_BYTES = 4_000_000
# Documents beyond which the windows around an anchor are spread by their own words.
CROWDED = 100_000
# Stands for a null doc_id, which counts as smaller than all others.
NO_ID = -(1 << 63)


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((31, 0x9E3779B97F4A7C15), (29, 0xBF58476D1CE4E5B9)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(32)


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    out = hashes[:len(hashes) - size + 1].copy()
    for i in range(1, size):
        out = out * np.uint64(0xD1342543DE82EF95) + hashes[i:len(hashes) - size + 1 + i]
    return _mixed(out)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` values in a row."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


@dataclass
class Stretches:
    """Runs of windows of several texts; a window is named by its first word's place."""
    words: list[bytes]
    text: np.ndarray     # of each word
    window: np.ndarray   # hash of the window at each place
    start: np.ndarray    # first window of each stretch
    windows: np.ndarray  # how many it has
    anchor: np.ndarray
    name: np.ndarray     # hash of its words

    @classmethod
    def of(cls, texts: list[str], width: int) -> Stretches:
        parts = [t.encode().split() for t in texts]
        words = [w for p in parts for w in p]
        text = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        if len(words) < width:
            none = np.zeros(0, np.int64)
            return cls(words, text, none.astype(np.uint64), none, none, none.astype(np.uint64), none.astype(np.uint64))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        window, size = _grams(hashes, width), min(ANCHOR, width)
        anchor = _least(_grams(hashes, size), width - size + 1)
        whole = text[width - 1:] == text[:len(window)]
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:len(window)] != text[:len(window) - 1]) | ~whole[:-1]])
        start = np.flatnonzero(new & whole)
        windows = np.diff(np.append(np.flatnonzero(new), len(window)))[whole[new]]
        # A stretch ends before the first window that would cross into the next text.
        windows = np.minimum(windows, np.searchsorted(text, text[start], "right") - width + 1 - start)
        at = np.repeat(start - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
        place = (at - np.repeat(start, windows)).astype(np.uint64)
        inner = _mixed(window[at] + _mixed(place + np.uint64(1)))
        name = np.add.reduceat(inner, np.cumsum(windows) - windows) if len(start) else inner
        return cls(words, text, window, start, windows, anchor[start], name)

    def split(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows of the chosen stretches one by one: place and name."""
        n = self.windows[chosen]
        at = np.repeat(self.start[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return at, _mixed(self.window[at] + np.uint64(7))


def _found(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is among the sorted ones, and where."""
    if not len(sorted_values):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values, at


def _numbers(column: pa.ChunkedArray, kind) -> np.ndarray:
    """All numbers in a column of packed binary values."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _packed(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Order of the keys by their remainder of ``n``, the remainders met, and where each begins."""
    to = (keys % np.uint64(n)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    met, first = np.unique(to[order], return_index=True)
    return order, met, [*first.tolist(), len(keys)]


def _anchors(parts: DataFrame, n: int, width: int) -> DataFrame:
    """The different anchors of each part with the number of its texts that have them."""
    def gather(rows: pa.Table) -> pa.Table:
        s = Stretches.of(rows["text"].to_pylist(), width)
        pairs = np.unique(np.stack([s.anchor, s.text[s.start].astype(np.uint64)], 1), axis=0)[:, 0] if len(s.start) else s.anchor
        keys, texts = np.unique(pairs, return_counts=True)
        order, met, first = _packed(keys, n)
        keys, texts = keys[order], texts[order].astype(np.uint32)
        part = rows["part"][0].as_py()
        return pa.table({"shard": pa.array(met), "part": pa.array([part] * len(met), pa.int64()),
                         "anchors": pa.array([keys[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                         "texts": pa.array([texts[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())})
    return parts.groupBy("part").applyInArrow(gather, "shard long, part long, anchors binary, texts binary")


def _shared(anchors: DataFrame, crowded: int) -> DataFrame:
    """For each part those of its anchors that several texts have, and which of them are crowded."""
    def compare(rows: pa.Table) -> pa.Table:
        keys, texts = _numbers(rows["anchors"], np.uint64), _numbers(rows["texts"], np.uint32)
        _, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, texts)[place]
        ends = np.cumsum([len(x) // 8 for x in rows["anchors"].to_pylist()])
        out = []
        for part, a, b in zip(rows["part"].to_pylist(), [0, *ends], ends):
            some = keys[a:b][total[a:b] > 1]
            if len(some):
                out.append((part, some.tobytes(), (total[a:b][total[a:b] > 1] > crowded).tobytes()))
        return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                        ["part", "anchors", "crowded"])
    return anchors.groupBy("shard").applyInArrow(compare, "part long, anchors binary, crowded binary")


def _stretches(parts: DataFrame, shared: DataFrame, n: int, width: int) -> DataFrame:
    """The different stretches of each part around shared anchors: shard, part, name, doc_id
    (the smallest that has it), text."""
    def pick(rows: pa.Table, known: pa.Table) -> pa.Table:
        if not len(rows) or not len(known):
            return empty
        s = Stretches.of(rows["text"].to_pylist(), width)
        anchors, crowded = _numbers(known["anchors"], np.uint64), _numbers(known["crowded"], bool)
        order = np.argsort(anchors)
        hit, at = _found(anchors[order], s.anchor)
        single = hit & crowded[order][at]
        places, names = s.split(single)
        hit &= ~single
        start, windows = np.append(s.start[hit], places), np.append(s.windows[hit], np.ones(len(places), np.int64))
        name, to = np.append(s.name[hit], names), np.append(s.anchor[hit], names)
        ids = rows["doc_id"].to_numpy()[s.text[start]]
        order = np.lexsort((ids, name))
        order = order[np.flatnonzero(np.diff(name[order], prepend=name[order[:1]] + np.uint64(1)))] if len(order) else order
        texts = [b" ".join(s.words[a:b]).decode() for a, b in zip(start[order].tolist(), (start + windows + width - 1)[order].tolist())]
        return pa.table({"shard": (to[order] % np.uint64(n)).astype(np.int64), "part": np.full(len(order), rows["part"][0].as_py()),
                         "name": name[order].view(np.int64), "doc_id": ids[order], "text": pa.array(texts, pa.string())})
    empty = pa.table({"shard": pa.array([], pa.int64()), "part": pa.array([], pa.int64()), "name": pa.array([], pa.int64()),
                      "doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    return parts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        pick, "shard long, part long, name long, doc_id long, text string")


def first_documents(texts: pa.Array, doc_ids: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text (words joined by one space) and each window in it, the smallest doc_id of
    a text that has the window."""
    words = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(words).to_numpy()
    # One line of word numbers; a 0 ends each text.
    line = np.zeros(sizes.sum() + len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    last = np.cumsum(sizes + 1) - 1
    inner = np.ones(len(line), bool)
    inner[last] = False
    line[inner] = words.flatten().dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(line, width)
    windows = np.maximum(sizes - width + 1, 0)
    ends = np.repeat(last - sizes + width - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    length, low, high = matches(index, line, ends, width)
    first = doc_ids[owner[ends - 1]]
    full = length == width
    if full.any():
        ids = np.append(doc_ids[owner[index.suffixes]], 0)
        ranges, place = np.unique(np.stack([low[full], high[full]], 1), axis=0, return_inverse=True)
        first[full] = np.minimum.reduceat(ids, ranges.ravel())[::2][place.ravel()]
    return np.split(first, np.cumsum(windows)[:-1])


def _firsts(stretches: DataFrame, width: int) -> DataFrame:
    """part, name and the first document of each window of the stretch, one if all are equal."""
    def search(rows: pa.Table) -> pa.Table:
        coded = rows["text"].combine_chunks().dictionary_encode()
        codes, ids = coded.indices.to_numpy(), rows["doc_id"].to_numpy()
        least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(least, codes, ids)
        found = [(x[:1] if (x == x[0]).all() else x).tobytes() for x in first_documents(coded.dictionary, least, width)]
        return pa.table({"part": rows["part"], "name": rows["name"], "firsts": pa.array([found[c] for c in codes.tolist()], pa.binary())})
    return stretches.groupBy("shard").applyInArrow(search, "part long, name long, firsts binary")


def _kept(parts: DataFrame, firsts: DataFrame, width: int) -> DataFrame:
    def cut(rows: pa.Table, known: pa.Table) -> pa.Table:
        s = Stretches.of(rows["text"].to_pylist(), width)
        names, ids = known["name"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
        order, blobs = np.argsort(names), known["firsts"].to_pylist()
        names = names[order]
        hit, at = _found(names, s.name)
        places, single = s.split(~hit)
        lone, lone_at = _found(names, single)
        start, windows = np.append(s.start[hit], places[lone]), np.append(s.windows[hit], np.ones(lone.sum(), np.int64))
        edges = np.zeros(len(s.words) + 1, np.int64)
        if len(start):
            arrays = [np.frombuffer(blobs[i], np.int64) for i in order[np.append(at[hit], lone_at[lone])].tolist()]
            first = np.concatenate([np.broadcast_to(x, n) for x, n in zip(arrays, windows.tolist())])
            gone = np.repeat(start - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
            gone = gone[first < ids[s.text[gone]]]
            edges += np.bincount(gone, minlength=len(edges)) - np.bincount(gone + width, minlength=len(edges))
        stays = np.cumsum(edges)[:-1] == 0
        ends = np.searchsorted(s.text, np.arange(len(rows)), "right").tolist()
        removed = np.bincount(s.text[~stays], minlength=len(rows))
        texts = [b" ".join(s.words[a:b] if not gone else [s.words[i] for i in (a + np.flatnonzero(stays[a:b])).tolist()]).decode()
                 for a, b, gone in zip([0, *ends], ends, removed.tolist())]
        return pa.table({"doc_id": pc.if_else(pc.equal(rows["doc_id"], NO_ID), None, rows["doc_id"]),
                         "n_words": np.diff([0, *ends]), "n_removed": removed, "kept_text": pa.array(texts, pa.string())})
    return parts.groupBy("part").cogroup(firsts.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def without_repeats(docs: DataFrame, width: int = WIDTH, part_bytes: int = PART_BYTES, crowded: int = CROWDED) -> DataFrame:
    """Every document without the words that repeated windows cover: doc_id, n_words,
    n_removed and kept_text, its other words joined by one space.

    Windows are judged on the given texts, not on what is left of them.  Null texts
    have no words.  A null doc_id is smaller than any other; rows of one doc_id are one
    document, so they don't repeat each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / part_bytes))
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    parts = docs.select(ids.alias("doc_id"), whole_text().alias("text"), F.pmod(F.xxhash64(ids), F.lit(n)).cast("long").alias("part"))
    shared = _shared(_anchors(parts, n, width), crowded)
    return _kept(parts, _firsts(_stretches(parts, shared, n, width), width), width)


def unrepeated_documents(spark, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones, as a digest."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
