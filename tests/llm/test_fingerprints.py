"""Weighted SimHash against votes counted one by one, and the search against all pairs."""

import random
import re

from pyspark.sql import functions as F

from fundscope.llm import fingerprints
from tests.llm.rows import empty_documents, odd_documents

# Made-up text with many repeated terms.
LONG = " ".join(f"Word{i % 50}{'x' * (i % 9)}" for i in range(9000))


def test_votes(spark):
    texts = ["One two  three\tone two three four", "single", "", None, "   ", LONG, "a b"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r["id"]: r["fingerprint"] for r in fingerprints.simhash(df, ["id"]).collect()}
    for i, text in enumerate(texts):
        words = re.split(r"[\x20\x09-\x0D]+", (text or "").lower())
        terms = list(zip(words, words[1:])) or [(words[0], None)]
        hashes = spark.createDataFrame(terms, "a string, b string").select(F.xxhash64("a", "b"), F.length("a") + F.coalesce(F.length("b"), F.lit(0)))
        votes = [(h, min(n, fingerprints.MOST_WEIGHT)) for h, n in hashes.collect()]
        total = sum(n for _, n in votes)
        want = sum(1 << b for b in range(64) if 2 * sum(n for h, n in votes if h >> b & 1) > total)
        assert found[i] % (1 << 64) == want


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for p in prints[:60]:
        for n in range(6):
            prints.append(p ^ sum({1 << rng.randrange(64) for _ in range(n)}))
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    wanted = df.limit(70)
    asked = {r[0] for r in wanted.collect()}
    for radius in (0, 3):
        want = {(a, b) for a in asked for b in set(prints) if ((a ^ b) % (1 << 64)).bit_count() <= radius}
        found = [tuple(r) for r in fingerprints.within_radius(wanted, df, radius).collect()]
        assert len(found) == len(set(found)) and set(found) == want


def test_report(spark):
    docs = odd_documents(spark).withColumn("position", F.monotonically_increasing_id()).withColumn("next_position", F.col("position"))
    rows = fingerprints.fingerprint_report(docs.withColumn("edited_text", F.col("text"))).collect()
    assert len(rows) == docs.count()
    assert all(r["near_edited"] == r["near_next"] == 1 for r in rows)
    assert {r["similar"] is not None for r in rows if r["doc_id"] is not None and r["doc_id"] % 100 == 0} == {True}
    empty = empty_documents(spark).selectExpr("*", "text AS edited_text", "doc_id AS position", "doc_id AS next_position")
    assert fingerprints.fingerprint_report(empty).count() == 0
