"""Whiten embeddings: project them on their main directions, each scaled to variance one.

Vectors count in steps of 1 / SCALE, and each different vector counts once, so that
copies do not pull the directions.  Means and covariances are summed by the tasks;
only tables of the vectors' own dimensions reach the driver, which finds the
directions there (``feast``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import saved, table
from fundscope.llm.feast import largest

SCALE, COMPONENTS = 256, 4
LONG_MOST = (1 << 63) - 1


@dataclass
class Whitening:
    n: int                  # different vectors
    total: np.ndarray       # their sum
    directions: np.ndarray  # a column for each component, over the root of its variance
    explained: np.ndarray   # share of the whole variance
    error: float            # how far the covariance of the results is from the identity


def steps(vector: str, size: int) -> Column:
    """The vector in whole steps, filled up with zeros to ``size``."""
    entries = F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")).cast("long"))
    return F.concat(entries, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(vector)))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers alone."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~odd)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _covariance(points: DataFrame, n: int, middle: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the points x, or of (x - middle) turned by a matrix."""
    size = len(middle) if turn is None else turn.shape[1]
    at = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column("x")) - middle
            x = x if turn is None else x @ turn
            out += x.T @ x
        yield pa.record_batch([pa.array(at[0]), pa.array(at[1]), pa.array(out[at])], ["i", "j", "c"])
    out = np.zeros((size, size))
    for i, j, c in points.mapInArrow(multiply, "i long, j long, c double").groupBy("i", "j").agg(F.sum("c")).collect():
        out[i, j] = out[j, i] = c / n
    return out


def fitted(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all different vectors; None without any.

    There are fewer components where the vectors vary in fewer directions.
    """
    good = usable(vectors, vector)
    size = good.agg(F.max(F.size(vector))).first()[0]
    if not size:
        return None
    points = saved(good.select(steps(vector, size).alias("x")).distinct(), "vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size, np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + _matrix(batch.column("x")).sum(0)
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(total), pa.array(np.full(size, n))], ["i", "s", "n"])
    sums = sorted(points.mapInArrow(add, "i long, s long, n long").groupBy("i").agg(F.sum("s"), F.sum("n")).collect())
    n, total = sums[0][2], np.array([r[1] for r in sums], np.int64)
    spread = _covariance(points, n, total / n)
    values, directions = largest(spread, components)
    real = values > 1e-12 * max(values[0], 1e-300)
    turn = directions[:, real] / np.sqrt(values[real])
    after = _covariance(points, n, total / n, turn) if real.any() else np.zeros((0, 0))
    return Whitening(n, total, turn, values[real] / (np.trace(spread) or 1.0), float(np.abs(after - np.eye(len(after))).max(initial=0.0)))


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """Exact sums of (n x - total) squared; null where they exceed a long."""
    if float(n) * np.abs(x).max(initial=1) + np.abs(total).max(initial=0) < (LONG_MOST / x.shape[1]) ** 0.5 / 2:
        return pa.array(((n * x - total) ** 2).sum(1))
    exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(1).tolist()
    return pa.array([v if v <= LONG_MOST else None for v in exact], pa.int64())


def whitened(vectors: DataFrame, fit: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The key of every row with a usable vector, its whitened vector, and ``deviation``:
    its squared distance from the mean, in steps, times the square of the number of vectors.

    Rows are kept as they are, repeated ones and null keys too.
    """
    kind = f"{vectors.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    if fit is None:
        return vectors.sparkSession.createDataFrame([], f"{key} {kind}")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            out = (x - fit.total / fit.n) @ fit.directions
            places = pa.array(np.arange(len(x) + 1, dtype=np.int32) * out.shape[1])
            yield pa.record_batch([batch.column(key), _deviations(x, fit.n, fit.total), pa.ListArray.from_arrays(places, pa.array(out.ravel()))],
                                  [key, "deviation", "whitened"])
    return usable(vectors, vector).select(key, steps(vector, len(fit.total)).alias("x")).mapInArrow(project, f"{key} {kind}")


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """Every embedding on its main components, one row for each, with the share of the
    variance that the component explains and the error of the whitening."""
    vectors = table(spark, data_dir, "embeddings")
    fit = fitted(vectors)
    shares = F.array(*[F.lit(float(x)) for x in (fit.explained if fit else [])]).cast("array<double>")
    rows = whitened(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(fit.error if fit else 0.0).alias("identity_error"))
