"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

Two tiers encode a text's units: a minimal perfect hash resolves those that are
vocabulary entries as a whole; the others are merged byte by byte, where a heap
over linked bytes always gives the pair of the lowest rank.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import table
from fundscope.llm.perfect_hash import MinimalPerfectHash
from fundscope.llm.pieces import WHITE, PieceEncoder, id_lists, slices

# The split pattern published with the vocabulary.
UNITS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


class BytePairEncoder:
    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        tokens = list(self.ranks)
        hashes = self._hashes(tokens)
        self.index = MinimalPerfectHash.build(hashes)
        order = np.argsort(self.index.find(hashes))
        self.stored = [tokens[i] for i in order]
        self.token = {rank: token for token, rank in self.ranks.items()}

    @staticmethod
    def _hashes(units: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))

    def merged(self, unit: bytes) -> list[int]:
        """Ids of a unit by merging neighbours, lowest rank and then leftmost first."""
        n = len(unit)
        # end[i] is where the part that starts at i ends, 0 once it was merged.
        end, before, heap, ranks = list(range(1, n + 1)), list(range(-1, n)), [], self.ranks

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n and (rank := ranks.get(unit[i:end[j]])) is not None:
                heapq.heappush(heap, (rank, i, j, end[j]))
        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if end[i] == j and end[j] == k:
                end[i], end[j] = k, 0
                if k < n:
                    before[k] = i
                    offer(i, k)
                offer(before[i], i)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[unit[i:end[i]]])
            i = end[i]
        return ids

    def pieces(self, texts: list[str]) -> list[bytes]:
        units = [[u.encode() for u in UNITS.findall(t)] for t in texts]
        new = list({u for us in units for u in us})
        slots = self.index.find(self._hashes(new))
        known = {}
        for unit, slot in zip(new, slots.tolist()):
            whole = slot >= 0 and self.stored[slot] == unit
            known[unit] = np.array([self.ranks[unit]] if whole else self.merged(unit), "<i4").tobytes()
        return [b"".join([known[u] for u in us]) for us in units]


_ENCODERS: dict[str, tuple[BytePairEncoder, PieceEncoder]] = {}


def _encoder(path: str, rank_file) -> tuple[BytePairEncoder, PieceEncoder]:
    """One encoder for each vocabulary and worker process."""
    if path not in _ENCODERS:
        bpe = BytePairEncoder(rank_file.value)
        _ENCODERS[path] = bpe, PieceEncoder(bpe.pieces)
    return _ENCODERS[path]


def vocabulary(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _shipped(df: DataFrame, path: str):
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every row's whole text.

    Null texts count as empty and have no ids; repeated rows and null doc_ids are
    encoded like others, and other columns are not looked at.
    """
    path = path or vocabulary()
    rank_file = _shipped(docs, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encoder(path, rank_file)[1]
        for batch in batches:
            for part, texts in slices(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), id_lists(pieces.ids(texts))], ["doc_id", "ids"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decoded(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``bytes``, what the ``ids`` of each row stand for."""
    path = path or vocabulary()
    rank_file = _shipped(tokens, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _encoder(path, rank_file)[0].token.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [b"".join(map(token, ids.values.to_numpy().tolist())) for ids in part.column("ids")]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "bytes"])
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, bytes binary")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the ids as text and of the bytes that
    they decode to."""
    return decoded(encoded(docs, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return token_digests(table(spark, data_dir, "documents"))
