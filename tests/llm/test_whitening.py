"""Whitening against numpy's own eigenvalues and exact sums."""

import math
from fractions import Fraction

import numpy as np
import pytest

from fundscope.llm import feast, whitening
from tests.llm.rows import save_tables

SCHEMA = "vec_id long, embedding array<float>, label int, x string, i int"


@pytest.mark.parametrize("size", [1, 2, 5, 64])
@pytest.mark.parametrize("kind", ["spread", "close", "equal", "few"])
def test_largest_eigenvalues(size, kind):
    rng = np.random.default_rng(size)
    values = {"spread": rng.exponential(3, size), "close": 1 + 1e-3 * rng.random(size), "equal": np.repeat(2.0, size),
              "few": np.where(np.arange(size) < 3, 5.0 + np.arange(size), 0)}[kind]
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = feast.largest((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-11)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11) and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-11)
    assert feast.above(matrix, values.mean() + 0.01) == (values > values.mean() + 0.01).sum()


def vectors(spark):
    """Made-up vectors with equal, null, short and not quite finite ones."""
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 9)) * np.arange(1, 10) @ rng.normal(size=(9, 9)) / 20).astype(np.float32).tolist()
    rows += [rows[5]] * 80 + [None, [None] * 9, [math.nan] + [0.0] * 8, [math.inf] * 9, rows[7][:4], [-0.0] * 9]
    return spark.createDataFrame([(i // 2 if i > 390 else i, r, 1, "x", 1) for i, r in enumerate(rows)] + [(None, rows[0], 1, "x", 1)], SCHEMA).repartition(3)


def test_embeddings_match_numpy(spark, tmp_path):
    found = whitening.whitened_embeddings(spark, save_tables(tmp_path, embeddings=vectors(spark))).collect()
    rows = [(r[0], [math.floor(256 * c) for c in r[1]]) for r in vectors(spark).select("vec_id", "embedding").collect()
            if r[1] is not None and all(c is not None and math.isfinite(c) for c in r[1])]
    rows = [(i, tuple(x + [0] * (9 - len(x)))) for i, x in rows]
    points = np.array(sorted({x for _, x in rows}))
    values, turn = np.linalg.eigh(np.cov(points.T, bias=True))
    n, total = len(points), points.sum(0)
    want = {}
    for i, x in rows:
        for k in range(4):
            score = abs((np.array(x) - total / n) @ turn[:, -1 - k]) / values[-1 - k] ** 0.5
            want.setdefault((str(i), k + 1), []).append((sum((n * a - int(b)) ** 2 for a, b in zip(x, total)), score))
    assert len(found) == 4 * len(rows)
    for (i, k), expected in want.items():
        got = sorted((r["deviation"], abs(r["whitened"])) for r in found if (str(r["vec_id"]), r["component"]) == (i, k))
        assert np.allclose(got, sorted(expected), rtol=1e-9, atol=1e-9) and [g[0] for g in got] == [e[0] for e in sorted(expected)]
    assert all(r["n"] == n and r["identity_error"] < 1e-9 and abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12 for r in found)


def test_deviations_beyond_a_long_are_null():
    x, total = np.array([[3, -1], [2**31, 5]]), np.array([7, 2**33])
    exact = [sum(Fraction(10**6 * int(a) - int(b)) ** 2 for a, b in zip(r, total)) for r in x]
    assert whitening._deviations(x, 10**6, total).to_pylist() == [int(exact[0]) if exact[0] < 2**63 else None, None]


def test_no_vectors_and_no_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], 1, "x", 1)] * 3 + [(2, None, 1, "x", 1)], SCHEMA)
    assert [tuple(r) for r in whitening.whitened(same, whitening.fitted(same)).collect()] == [(1, 0, [])] * 3
    for none in (same.where("false"), same.where("vec_id = 2")):
        assert whitening.fitted(none) is None and whitening.whitened(none, None).count() == 0
