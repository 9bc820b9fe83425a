"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

The 64 bits of a fingerprint form a ring of segments.  If two fingerprints
differ in few bits, then from some segment on every chain of consecutive
segments keeps within its share of the allowed difference.  The first segments
of that chain must be equal, which gives the join keys; longer chains prune the
candidates before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import rows_of_kept, saved, table, whole_text
from fundscope.llm.components import components

SHINGLE, RADIUS, SEGMENTS, SEED = 3, 2, 5, 42
# Fingerprints of one key that are compared with each other; larger groups are
# linked through common neighbours.
MOST_COMPARED = 1024
# Shingles whose bits are unpacked at once.
CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Majority of the shingle hashes' bits; 0 without words."""
    data = text.encode()
    words = data.lower().split()  # on bytes, A-Z and ASCII white space alone
    grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else iter([b" ".join(words)])
    n = max(1, len(words) - shingle + 1) if words else 0
    hashes, votes = map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = np.fromiter(hashes, np.uint64, min(CHUNK, n - start))
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_sha256 and fingerprint (long) of every whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_sha256"), pa.array(prints, pa.int64())],
                                  ["doc_id", "text_sha256", "fingerprint"])
    rows = docs.select("doc_id", F.sha2(whole_text(), 256).alias("text_sha256"), whole_text().alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, text_sha256 string, fingerprint long")


def chains(radius: int, segments: int) -> list[list[tuple[int, int]]]:
    """For each first segment the (mask, budget) of its chains, shortest first.

    Chains of ``n`` segments may differ in ``n * radius / segments`` bits.
    """
    cuts = [round(64 * i / segments) for i in range(segments + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    return [[(sum(masks[(first + i) % segments] for i in range(n)), n * radius // segments) for n in range(1, segments + 1)]
            for first in range(segments)]


def linked_within(prints: np.ndarray, chain: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that some chain of links joins to a smaller one of the group, and
    the smallest they reach."""
    prints = np.sort(prints.view(np.int64)).view(np.uint64)
    left, right = np.triu_indices(len(prints), 1)
    for mask, budget in chain:
        near = np.bitwise_count((prints[left] ^ prints[right]) & np.uint64(mask)) <= budget
        left, right = left[near], right[near]
    root = np.arange(len(prints))
    while True:
        before = root.copy()
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        if (root == before).all():
            break
    moved = root != np.arange(len(prints))
    return prints[moved], prints[root[moved]]


def links(prints: DataFrame, radius: int = RADIUS, segments: int = SEGMENTS, most: int = MOST_COMPARED) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints connected by differences
    of at most ``radius`` bits, an even number.  ``prints`` holds each fingerprint once.
    """
    ring = chains(radius, segments)
    # The longest chain that must be equal is the join key.
    keys = [[mask for mask, budget in chain if budget == 0][-1] for chain in ring]
    masked = [F.col("fingerprint").bitwiseAND(F.lit(k - (1 << 64) if k >= 1 << 63 else k)) for k in keys]
    keyed = saved(prints.select("fingerprint", F.posexplode(F.array(*masked)).alias("first", "key")), "keys")
    sizes = saved(keyed.groupBy("first", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "sizes")
    small = (keyed.join(sizes.where(F.col("n") <= most), ["first", "key"]).groupBy("first", "key")
             .agg(F.collect_list("fingerprint").alias("prints")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [linked_within(p.values.to_numpy().view(np.uint64), ring[f.as_py()])
                     for f, p in zip(batch.column("first"), batch.column("prints"))]
            a, b = (np.concatenate([x[i] for x in found] + [np.zeros(0, np.uint64)]).view(np.int64) for i in (0, 1))
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
    near = small.select("first", "prints").mapInArrow(compare, "a long, b long")
    large = keyed.join(sizes.where(F.col("n") > most), ["first", "key"]).select("fingerprint").distinct()
    return near.unionByName(linked_by_neighbours(large, radius))


def linked_by_neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """The same edges without comparing pairs, for any number of fingerprints.

    Two fingerprints differ in at most ``2 r`` bits exactly if some value differs
    from each in at most ``r``.  Each fingerprint names these values, and those that
    name a common one are linked.  No more can name one value than one names.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    flips = [sum(1 << b for b in bits) for n in range(radius // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips])
    named = prints.select("fingerprint", F.explode(masks).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    shared = named.groupBy("value").agg(F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
    return shared.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b").distinct()


def grouped(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, text_sha256, fingerprint, root (the smallest
    fingerprint of its component) and component_id (its smallest doc_id).

    Null texts count as empty; texts without words have fingerprint 0 and are
    linked like any other.  Null ids are passed over for component_id, which is
    null only where all are.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    once = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct")
    roots = components(links(once.select("fingerprint"), radius))
    rooted = saved(once.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), "smallest", F.coalesce("root", "fingerprint").alias("root")), "roots")
    ids = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(rooted.join(ids, "root").drop("smallest"), F.col("fingerprint") == F.col("print")).drop("print")


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` that stay: of each component the one with the smallest
    doc_id (null first), with its columns."""
    texts = grouped(docs, shingle, radius).groupBy("root", "doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("n"))
    first = texts.groupBy("root").agg(F.min(F.struct("doc_id", "text_sha256", "n")).alias("kept"))
    return rows_of_kept(docs, first.select("kept.doc_id", "kept.text_sha256", (F.col("kept.n") > 1).alias("repeated")))


def near_copies(spark, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints chains of small differences connect."""
    return grouped(table(spark, data_dir, "documents")).select(
        "doc_id", hex_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def hex_text(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
