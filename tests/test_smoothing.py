"""The smoother's error band against plain numpy."""

import numpy as np

from fundscope.operators.smoothing import smoother_band


def plain_band(x, y, grid_size, span):
    """Fit and standard error at each grid point, from the smoother written as one matrix."""
    grid = np.linspace(x.min(), x.max(), grid_size)
    rows = []
    for g in grid:
        d = np.abs(x - g)
        q = np.sort(d)[int(span * len(x)) - 1]
        w = np.where(d < q, (1 - (d / q) ** 3) ** 3, 0)
        design = np.stack([np.ones_like(x), x - g, (x - g) ** 2], 1)
        rows.append(np.linalg.solve(design.T @ (design * w[:, None]), (design * w[:, None]).T)[0])
    at_grid = np.array(rows)
    at_points = np.array([np.interp(x, grid, column) for column in at_grid.T]).T
    residuals = y - at_points @ y
    sigma2 = (residuals ** 2).sum() / (len(x) - np.trace(at_points))
    return at_grid @ y, np.sqrt(sigma2 * (at_grid ** 2).sum(1))


def test_band_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.uniform(0, 10, 60), 2)
    y = np.sin(x) + rng.normal(0, 0.3, 60)
    x[7], y[7] = x[3], y[3]  # the same point twice
    points = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 1.0), (2.0, float("nan"))], "x double, y double")
    got = smoother_band(points, "x", "y", 12, 0.75).toPandas().sort_values("grid_no")
    fit, se = plain_band(x, y, 12, 0.75)
    assert np.allclose(got["fit"], fit) and np.allclose(got["se"], se)
    assert np.allclose(got["upper"] - got["lower"], 2 * 1.959963984540054 * se)


def test_too_few_points_have_no_band(spark):
    points = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    rows = smoother_band(points, "x", "y", 5).collect()
    assert len(rows) == 5 and all(r["fit"] is None and r["se"] is None for r in rows)
    assert smoother_band(points.limit(0), "x", "y").count() == 0
