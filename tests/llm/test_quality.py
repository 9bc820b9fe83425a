"""Quality scores: held-out accuracy on the labelled documents, and odd rows."""

import os
from zlib import crc32

import pytest

from fundscope.llm import quality
from tests.llm.rows import documents, empty_documents, odd_documents


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def area(good: list[float], bad: list[float]) -> float:
    """Share of (good, bad) pairs that are ranked right."""
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_held_out_documents_are_ranked_well(spark, tables):
    docs, labels = tables
    found = quality.document_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).collect()
    assert len(found) == docs.count()
    marked = {r["doc_id"]: r["quality"] for r in labels.collect()}
    unseen = [r for r in found if r["held_out"] and marked.get(r["doc_id"]) is not None]
    assert all((crc32(str(r["doc_id"]).encode()) % 5 == 0) == r["held_out"] for r in found)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    scores = [[r["score"] for r in unseen if marked[r["doc_id"]] == q] for q in (1, 0)]
    right = sum(r["predicted"] == marked[r["doc_id"]] for r in unseen) / len(unseen)
    assert area(*scores) > 0.9 and right > 0.9


def test_labels_of_held_out_documents_are_not_learned(spark):
    docs = documents(spark, [(i, f"text {i} " * (i % 9), "a") for i in range(60)])
    held = {i for i in range(60) if crc32(str(i).encode()) % 5 == 0}

    def weights(flip: bool):
        labels = [(i, (i + (flip and i in held)) % 2) for i in range(60)]
        return quality.fitted(docs, spark.createDataFrame(labels, "doc_id long, quality int")).weights.tolist()
    assert weights(False) == weights(True)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(None, 1), (10, None), (50, 1), (60, 0), (60, 0), (100, 1), (120, 0), (130, 1), (999, 0)], "doc_id long, quality int")
    model = quality.fitted(docs, labels)
    left = quality.good_documents(docs, labels)
    assert left.schema == docs.schema and 0 < left.count() <= docs.count()
    scores = {}
    for r in quality.scored(docs, model).collect():
        assert scores.setdefault(r["row"]["text"] or "", r["score"]) == r["score"]


def test_without_labels_or_documents(spark):
    docs, labels = odd_documents(spark), spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fitted(docs, labels) is None
    assert quality.good_documents(docs, labels).count() == docs.count()
    assert quality.good_documents(empty_documents(spark), labels).count() == 0
