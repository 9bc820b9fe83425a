"""Token ids of documents in binary shards with constant-time access by key.

A shard ``NAME.ids`` holds the raw ids of consecutive documents, two or four
bytes each.  ``NAME.keys`` maps document keys to places in it: a minimal perfect
hash gives each key its own row of (fingerprint, start, count), and the stored
fingerprint tells keys of the shard from others.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundscope.llm.common import saved, table, whole_text
from fundscope.llm.files import Ranges, opened
from fundscope.llm.perfect_hash import MinimalPerfectHash, mixed
from fundscope.llm.pieces import PieceEncoder, slices
from fundscope.session import scratch_path

# Stands for a null doc_id, which sorts before all others.
NO_ID = -(1 << 63)
SHARDS = "shard int, name string, first long, last long, documents long, tokens long, width int"


def _keys(doc_ids: np.ndarray, twin: np.ndarray) -> np.ndarray:
    """Hashes of (doc_id, twin), where twin counts the shard's earlier documents
    of the same id."""
    return mixed(mixed(doc_ids.view(np.uint64)) + twin.astype(np.uint64), 1)


def _key_file(doc_ids: np.ndarray, counts: np.ndarray) -> bytes:
    twin = np.arange(len(doc_ids)) - np.searchsorted(doc_ids, doc_ids)
    hashes = _keys(doc_ids, twin)
    index = MinimalPerfectHash.build(hashes)
    slots = index.find(hashes)
    rows = np.zeros(len(hashes), [("fingerprint", "<u8"), ("start", "<i8"), ("count", "<i8")])
    rows["fingerprint"][slots], rows["start"][slots], rows["count"][slots] = hashes, np.cumsum(counts) - counts, counts
    out = io.BytesIO()
    np.savez(out, rows=rows, **{f"level{i}": words for i, words in enumerate(index.levels)})
    return out.getvalue()


class _Keys:
    """The key file of one shard."""

    def __init__(self, data: bytes):
        with np.load(io.BytesIO(data)) as f:
            self.rows = f["rows"]
            self.index = MinimalPerfectHash([f[f"level{i}"] for i in range(len(f.files) - 1)])

    def find(self, doc_ids: np.ndarray, twin: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ids have a document of that number, and its rows."""
        hashes = _keys(doc_ids, np.full(len(doc_ids), twin))
        slots = self.index.find(hashes)
        hit = (slots >= 0) & (self.rows["fingerprint"][slots] == hashes)
        return hit, self.rows[slots[hit]]


# Units that a byte-level tokeniser always cuts out of a text of Latin letters and ASCII
# marks other than the apostrophe; where they make up a piece, the library's model takes
# them without its splitter.
LATIN, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
UNITS = re.compile(rf" ?[{LATIN}]+| ?[{MARKS}]+|\n(?=[{LATIN}])")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: visible characters
    of Latin-1 stand for themselves, the other bytes for the letters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def piece_ids(tokenizer: Tokenizer, kind: str) -> Callable[[list[str]], list[bytes]]:
    """A function that encodes texts to packed ids of array type ``kind``."""
    letters, model = byte_letters(), tokenizer.model

    @lru_cache(1 << 18)
    def unit(text: str) -> bytes:
        return array(kind, [t.id for t in model.tokenize(text.encode().decode("latin-1").translate(letters))]).tobytes()

    def encode(pieces: list[str]) -> list[bytes]:
        out, other = [], []
        for i, piece in enumerate(pieces):
            units = UNITS.findall(piece)
            if len("".join(units)) == len(piece):
                out.append(b"".join(map(unit, units)))
            else:
                out.append(b"")
                other.append(i)
        found = tokenizer.encode_batch_fast([pieces[i] for i in other], add_special_tokens=False)
        for i, x in zip(other, found):
            out[i] = array(kind, x.ids).tobytes()
        return out
    return encode


_ENCODERS: dict[tuple[str, int], PieceEncoder] = {}


def _encoder(path: str, definition, width: int) -> PieceEncoder:
    if (path, width) not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        _ENCODERS[path, width] = PieceEncoder(piece_ids(tokenizer, "H" if width == 2 else "I"), f"<u{width}")
    return _ENCODERS[path, width]


def written(docs: DataFrame, folder: str, path: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the token ids of all documents to shards in ``folder``; one row per shard.

    Documents lie in ascending doc_id order, null first, each closed by
    ``end_id``.  Null texts count as empty.  Rows that repeat an id stay separate
    documents.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        text = f.read()
    width = 2 if max(end_id, Tokenizer.from_str(text).get_vocab_size() - 1) < 1 << 16 else 4
    end = end_id.to_bytes(width, "little")
    definition = docs.sparkSession.sparkContext.broadcast(text)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, counts = _encoder(path, definition, width), [], []
        store, at = opened(folder)
        store.create_dir(at, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"  # another attempt writes other files
        with store.open_output_stream(f"{at}/{name}.ids") as out:
            for batch in batches:
                for part, texts in slices(batch, "text"):
                    doc_ids += part.column("doc_id").to_pylist()
                    ids = encoder.ids(texts)
                    counts += [len(x) // width + 1 for x in ids]
                    out.write(end.join(ids) + end)
        if doc_ids:
            ids, sizes = np.array([NO_ID if x is None else x for x in doc_ids], np.int64), np.array(counts, np.int64)
            with store.open_output_stream(f"{at}/{name}.keys") as out:
                out.write(_key_file(ids, sizes))
            yield pa.record_batch([pa.array([x]) for x in (shard, name, int(ids[0]), int(ids[-1]), len(ids), int(sizes.sum()),
                                                                width)], schema=schema)
    schema = pa.schema([("shard", pa.int32()), ("name", pa.string()), *((c, pa.int64()) for c in ("first", "last", "documents", "tokens")),
                        ("width", pa.int32())])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    # The text's hash and the row's place spread rows that repeat one id over shards.
    placed = rows.select("*", F.xxhash64("text").alias("_hash"), F.monotonically_increasing_id().alias("_at"))
    order = ["doc_id", "_hash", "_at"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ordered.select("doc_id", "text").mapInArrow(write, SHARDS), "shards")


def looked_up(keys: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """The stored documents of each doc_id in ``keys``.

    Returns doc_id, start (ids of all documents before it) and ``ids`` as
    little-endian 32-bit integers, one row for each document of that id and none
    for unknown ids.  There is one row of ``shards`` for each writing task, so
    every task can hold them all.
    """
    known = sorted(tuple(r) for r in shards.select("shard", "name", "first", "last", "tokens", "width").collect())
    before = np.cumsum([0, *(r[4] for r in known)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payload, opened_keys = Ranges(folder), {}
        firsts, lasts = np.array([r[2] for r in known], np.int64), np.array([r[3] for r in known], np.int64)
        for batch in batches:
            ids = np.array([NO_ID if x is None else x for x in batch.column("doc_id").to_pylist()], np.int64)
            # A shard may hold an id if it lies between its first and last one.
            low, high = np.searchsorted(lasts, ids, "left"), np.searchsorted(firsts, ids, "right")
            for s in range(int(low.min(initial=len(known))), int(high.max(initial=0))):
                name, base, width = known[s][1], before[s], known[s][5]
                if name not in opened_keys:
                    file = payload.open(f"{name}.keys")
                    opened_keys = {name: _Keys(file.read_at(file.size(), 0))}
                asked, twin = ids[(low <= s) & (s < high)], 0
                while len(asked):
                    hit, rows = opened_keys[name].find(asked, twin)
                    asked, twin = asked[hit], twin + 1
                    for i in range(0, len(asked), 500):
                        some = rows[i:i + 500]
                        raw = [payload.read(f"{name}.ids", int(r["start"]) * width, int(r["count"]) * width) for r in some]
                        yield pa.record_batch([
                            pa.array([None if x == NO_ID else x for x in asked[i:i + 500].tolist()], pa.int64()),
                            pa.array(some["start"] + base, pa.int64()),
                            pa.array([np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in raw], pa.binary()),
                        ], ["doc_id", "start", "ids"])
    asked = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    ordered = asked.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(read, "doc_id long, start long, ids binary")


def stored_documents(spark, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read every one back by its key:
    doc_id, start, n_tokens and the CRC-32 of the ids."""
    docs, folder = table(spark, data_dir, "documents"), scratch_path(spark, "token_shards")
    shards = written(docs, folder)
    return looked_up(docs, shards, folder).select(
        "doc_id", "start", F.expr("CAST(octet_length(ids) DIV 4 AS LONG)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
