"""Text quality by pairwise ranking.

A Bradley-Terry model learns from pairs of a good and a bad document: the
logistic loss of their feature difference gives every document a score, and the
quantile of the training scores that leaves out the share of bad documents is
where the scale from 0 to 1 has its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fundscope.llm.common import saved, table, whole_text

# Labelled documents that the model is fitted on at most, taken by a hash.
TRAINING_ROWS = 20_000
# Preference pairs drawn from them, and steps of gradient descent.
PAIRS, STEPS = 20_000, 600
THRESHOLD = 0.3
# Words after which a text's shares count half: short texts say little.
HALF_WORDS = 12
# Characters of a text that are looked at together.
CHUNK = 1 << 24
FOLDS = 5

_CLASS = np.full(256, 5)
for _members, _k in (("abcdefghijklmnopqrstuvwxyz", 0), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), ("0123456789", 2),
                     (" \t\n\r\v\f", 3), (".,;:'\"-()", 4)):
    _CLASS[[ord(c) for c in _members]] = _k
_CLASS[128:] = 0


def features(text: str) -> list[float]:
    """Log of the word count, then shares within the whole text: capitals, digits,
    white space, common marks and other signs among the bytes; short words, new
    words, words that repeat the one before and words that end in a letter among
    the words; new lines among the lines."""
    data = text.encode()
    kinds = np.zeros(6)
    for i in range(0, len(data), CHUNK):
        kinds += np.bincount(_CLASS, np.bincount(np.frombuffer(data[i:i + CHUNK], np.uint8), minlength=256), 6)
    words, lines = data.lower().split(), data.split(b"\n")
    n = max(len(words), 1)
    ends = sum(w[-1] >= 97 for w in words)
    return [float(np.log1p(len(words))), *np.sqrt(kinds[1:] / max(len(data), 1)).tolist(), sum(len(w) < 4 for w in words) / n,
            len(set(words)) / n ** 0.9, sum(map(bytes.__eq__, words, words[1:])) / n, ends / n, len(set(lines)) / len(lines)]


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fifth, by their id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


class PairwiseRanker:
    """Feature scale, weights and the score at the threshold."""

    def __init__(self, x: np.ndarray, good: np.ndarray):
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-6
        z, rng = self._scaled(x), np.random.default_rng(0)
        self.weights = np.zeros(x.shape[1])
        better, worse = np.flatnonzero(good), np.flatnonzero(~good)
        if len(better) and len(worse):
            difference = z[rng.choice(better, PAIRS)] - z[rng.choice(worse, PAIRS)]
            for _ in range(STEPS):
                doubt = 1 / (1 + np.exp(np.clip(difference @ self.weights, -50, 50)))
                self.weights += difference.T @ doubt / PAIRS - 1e-3 * self.weights
        self.cut = float(np.quantile(z @ self.weights, (~good).mean()))

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        words = np.expm1(x[:, :1])
        return (x - self.mean) / self.spread * (words / (words + HALF_WORDS))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1, with THRESHOLD at the cut."""
        above = self._scaled(x) @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(above, -50, 50)))


def _measured(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([batch.column("good"), pa.array(rows, pa.list_(pa.float64()))], ["good", "features"])
    return docs.select("good", "text").mapInArrow(measure, "good boolean, features array<double>")


def fitted(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> PairwiseRanker | None:
    """Learn from at most ``rows`` labelled documents outside the held-out fifth.

    Rows without a label, an id or a document are left out; without any row
    there is no model.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # The limit bounds what is sent to every task.
    chosen = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(saved(known, "labels")), "doc_id")
    chosen = chosen.select((F.col("quality") == 1).alias("good"), "text")
    found = saved(_measured(chosen), "features").limit(2 * rows).toPandas()
    return PairwiseRanker(np.stack(found["features"]), found["good"].to_numpy(bool)) if len(found) else None


def scored(docs: DataFrame, model: PairwiseRanker | None, keep: Column | None = None) -> DataFrame:
    """``row``, by default all columns of ``docs`` as a struct, and ``score`` of the
    whole text.

    Null texts count as empty.  Equal texts have equal scores.  Without a model
    every document scores 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column("text")])
            s = model.scores(x) if model else np.full(len(x), 0.5)
            yield pa.record_batch([batch.column("row"), pa.array(s)], ["row", "score"])
    rows = docs.select((F.struct("*") if keep is None else keep).alias("row"), whole_text().alias("text"))
    return rows.mapInArrow(score, StructType([rows.schema["row"], StructField("score", DoubleType())]))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from 0.3)."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fitted(docs, table(spark, data_dir, "labels"))
    return scored(docs, model, F.col("doc_id")).select(
        F.col("row").alias("doc_id"), held_out(F.col("row")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least the threshold."""
    return scored(docs, fitted(docs, labels)).where(F.col("score") >= THRESHOLD).select("row.*")
