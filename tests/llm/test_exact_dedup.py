"""Exact duplicates against grouping by the text itself."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fundscope.llm import exact_dedup
from tests.llm.rows import documents, empty_documents, odd_documents


def low(doc_id):
    return (doc_id is not None, doc_id or 0)


def check(docs, **options):
    groups = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        groups[r["text"] or ""].append(r["doc_id"])
    want = sorted((low(i), low(max(ids, key=low)), len(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    found = exact_dedup.exact_groups(docs, **options).collect()
    assert sorted((low(r["doc_id"]), low(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found) == want
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


@pytest.mark.parametrize("block", [30_011, 8192])
def test_groups_match_equal_texts(spark, block):
    check(odd_documents(spark), block=block)


def test_large_group_and_texts_that_differ_late(spark):
    rows = [(i, "copy " * 50, "a") for i in range(500)] + [(1000 + i, "x" * 100 + str(i % 7), "a") for i in range(50)]
    check(documents(spark, rows), block=16)


def test_blocks_that_share_a_key_are_told_apart(spark):
    # With the first seed all blocks of one length collide.
    def key(block, seed):
        return F.octet_length(block).cast("long") if seed < 2 else F.xxhash64(F.lit(seed), block)
    check(documents(spark, [(1, "aaaa", "a"), (2, "bbbb", "a"), (3, "aaaa", "a")]), key=key)


def test_rows_that_stay_keep_their_columns(spark):
    docs = odd_documents(spark)
    left = exact_dedup.without_copies(docs)
    assert left.schema == docs.schema
    texts = [r["text"] or "" for r in left.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {r["text"] or "" for r in docs.collect()}


def test_empty_table(spark):
    assert exact_dedup.exact_groups(empty_documents(spark)).count() == 0
    assert exact_dedup.without_copies(empty_documents(spark)).count() == 0
