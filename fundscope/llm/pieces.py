"""Encode texts by the pieces that byte-level tokenisers never join.

Such a tokeniser starts a new unit before every space that a visible character
follows.  Cutting there gives pieces whose token ids do not depend on their
surroundings, and most pieces occur often, so each is encoded once and looked up
afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Unicode defines it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(rf" (?=[^{WHITE}])")
UNCUT_SPACE = re.compile(rf" (?:[{WHITE}]|\Z)")
# Pieces that one worker gathers before it forgets those not met since it last did.
MOST_PIECES = 400_000
# Characters of text that are cut up at once.
SLICE_CHARS = 1_000_000


def cut(text: str) -> list[str]:
    """The pieces of ``text``; all but the first have lost their leading space."""
    return CUT.split(text) if UNCUT_SPACE.search(text) else text.split(" ")


def slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows with their texts, null as empty, of bounded size unless one
    text is larger."""
    texts = batch.column(column)
    start, chars, part = 0, 0, []
    for i in range(batch.num_rows):
        part.append(texts[i].as_py() or "")
        chars += len(part[-1])
        if chars >= SLICE_CHARS or i == batch.num_rows - 1:
            yield batch.slice(start, len(part)), part
            start, chars, part = i + 1, 0, []


class Recent:
    """Values of the keys met lately, at most about twice MOST_PIECES."""

    def __init__(self):
        self.known, self.older = {}, {}

    def missing(self, keys: Collection[str]) -> list[str]:
        """Those of the different ``keys`` without a value; the others are in ``known``."""
        if len(self.known) > MOST_PIECES:
            self.known, self.older = {}, self.known
        new = list(filterfalse(self.known.__contains__, keys))
        self.known.update((k, self.older[k]) for k in new if k in self.older)
        return list(filterfalse(self.known.__contains__, new))


class PieceEncoder:
    """Token ids of whole texts from ``encode``, which takes different pieces and
    gives the ids of each as bytes of little-endian integers of type ``kind``."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kind: str = "<i4"):
        self.encode, self.kind, self.first, self.after = encode, np.dtype(kind), Recent(), Recent()

    def ids(self, texts: list[str]) -> list[bytes]:
        odd = [UNCUT_SPACE.search(t) is not None for t in texts]
        plain = pc.split_pattern(pa.array([t for t, o in zip(texts, odd) if not o], pa.string()), " ")
        others = pa.array([cut(t) for t, o in zip(texts, odd) if o], plain.type)
        parts = pa.concat_arrays([plain, others])
        sizes = pc.list_value_length(parts).to_numpy()
        coded = parts.flatten().dictionary_encode()
        pieces, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
        # The first piece of a text has no space before it, so it gets a number of its own.
        begins = np.cumsum(sizes) - sizes
        firsts = [pieces[c] for c in codes[begins].tolist()]
        codes[begins] = len(pieces) + np.arange(len(firsts))
        first, after = self._known(firsts, pieces)
        found = [*map(after.__getitem__, pieces), *map(first.__getitem__, firsts)]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        n = lengths[codes]
        ends = np.cumsum(n)
        at = np.repeat((np.cumsum(lengths) - lengths)[codes] - (ends - n), n) + np.arange(n.sum())
        line = np.frombuffer(b"".join(found), self.kind).take(at)
        stops = np.append(0, ends[np.cumsum(sizes) - 1]).tolist() if len(sizes) else [0]
        # Plain texts came first.
        order = np.argsort(np.argsort(odd, kind="stable"))
        return [line[stops[i]:stops[i + 1]].tobytes() for i in order.tolist()]

    def _known(self, firsts: list[str], afters: list[str]) -> tuple[dict[str, bytes], dict[str, bytes]]:
        """Ids of pieces at the start of a text, and of those after a space."""
        new, later = self.first.missing(set(firsts)), self.after.missing(afters)
        found = self.encode(new + [" " + w for w in later])
        self.first.known.update(zip(new, found))
        self.after.known.update(zip(later, found[len(new):]))
        return self.first.known, self.after.known


def id_lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
