"""Local quadratic smoother over aggregated points (tricube weights).

At each of ``grid_size`` evenly spaced grid points g the smoother fits
y ~ 1 + (x - g) + (x - g)^2 by weighted least squares with weights
(1 - (d/q)^3)^3 for d = |x - g| < q, where q is the floor(span * N)-th
smallest distance, and reports the intercept.  Centring x on g keeps the
3x3 normal equations well conditioned; they are solved in closed form as
column arithmetic.  The fit is null when fewer than three distinct x carry
weight (the system is singular).

Inputs are aggregated points (one per group), so their number is bounded by
the number of groups; each point is expanded once per grid point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.numeric import is_finite
from fundscope.session import checkpoint_root


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _weighted_design(points: DataFrame, x_col: str, y_col: str, grid_size: int,
                     span: float) -> tuple[DataFrame, DataFrame, float] | None:
    checkpoint_root(points.sparkSession)
    # Several steps read the points; the rows behind them are read once.
    finite = points.select(F.col(x_col).cast("double").alias("x"),
                           F.col(y_col).cast("double").alias("y")) \
        .filter(is_finite("x") & is_finite("y")).checkpoint(eager=True)
    stats = finite.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                       F.max("x").alias("hi")).first()
    n = int(stats["n"])
    if n == 0:
        return None
    lo, hi = float(stats["lo"]), float(stats["hi"])
    step = (hi - lo) / (grid_size - 1)
    m = int(span * n)
    spark = points.sparkSession
    grid = spark.range(1, grid_size + 1).select(
        F.col("id").cast("int").alias("grid_no"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(step)).alias("g"))
    expanded = finite.select("x", "y", F.explode(F.sequence(F.lit(1), F.lit(grid_size))).alias("grid_no")) \
        .withColumn("g", F.lit(lo) + (F.col("grid_no") - 1) * F.lit(step)) \
        .withColumn("d", F.abs(F.col("x") - F.col("g")))
    if m >= 1:
        order = Window.partitionBy("grid_no").orderBy("d")
        q = (expanded.select("grid_no", "d", F.row_number().over(order).alias("rn"))
             .filter(F.col("rn") == m).select("grid_no", F.col("d").alias("q")))
    else:
        q = grid.select("grid_no", F.lit(None).cast("double").alias("q"))
    weighted = expanded.join(F.broadcast(q), "grid_no", "left")
    ratio = F.col("d") / F.col("q")
    w = F.when(F.col("d") < F.col("q"), F.pow(1 - F.pow(ratio, 3), 3)).otherwise(F.lit(0.0))
    return weighted.withColumn("w", w).withColumn("u", F.col("x") - F.col("g")), grid, step


def _local_fits(weighted: DataFrame) -> DataFrame:
    """Per grid point its fit, null where it has none, and what says how each response enters it.

    The fit is sum(l_i y_i) with l_i = w_i (r0 + r1 u_i + r2 u_i^2); ``lsq`` is sum(l_i^2).
    """
    w, u, y = F.col("w"), F.col("u"), F.col("y")
    sums = weighted.groupBy("grid_no").agg(
        *[F.sum(w * F.pow(u, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(w * F.pow(u, k) * y).alias(f"t{k}") for k in range(3)],
        *[F.sum(w * w * F.pow(u, k)).alias(f"v{k}") for k in range(5)],
        F.count_distinct(F.when(w > 0, F.col("x"))).alias("support"))
    s, t, v = ([F.col(f"{name}{k}") for k in range(n)] for name, n in (("s", 5), ("t", 3), ("v", 5)))
    det = _det3(s[0], s[1], s[2], s[1], s[2], s[3], s[2], s[3], s[4])
    # Cramer's rule for the intercept.
    fit = _det3(t[0], s[1], s[2], t[1], s[2], s[3], t[2], s[3], s[4]) / det
    # First row of the inverse normal matrix (cofactors / det).
    r0 = (s[2] * s[4] - s[3] * s[3]) / det
    r1 = -(s[1] * s[4] - s[2] * s[3]) / det
    r2 = (s[1] * s[3] - s[2] * s[2]) / det
    lsq = (r0 * r0 * v[0] + r1 * r1 * v[2] + r2 * r2 * v[4]
           + 2 * r0 * r1 * v[1] + 2 * r0 * r2 * v[2] + 2 * r1 * r2 * v[3])
    return sums.filter((F.col("support") >= 3) & (det != 0)).select(
        "grid_no", fit.alias("fit"), r0.alias("r0"), r1.alias("r1"), r2.alias("r2"), lsq.alias("lsq"))


def local_quadratic_smoother(points: DataFrame, x_col: str, y_col: str,
                             grid_size: int = 80, span: float = 0.75) -> DataFrame:
    """Smoothed curve: one row per grid point (grid_no, x, fit)."""
    built = _weighted_design(points, x_col, y_col, grid_size, span)
    if built is None:
        return points.sparkSession.createDataFrame([], "grid_no int, x double, fit double")
    weighted, grid, _ = built
    return grid.join(_local_fits(weighted), "grid_no", "left").select("grid_no", F.col("g").alias("x"), "fit")


def _residual_variance(weighted: DataFrame, fits: DataFrame, step: float) -> DataFrame:
    """One row, ``sigma2``: squared residuals over their degrees of freedom.

    Between grid points the curve is a straight line, so a point's fitted value mixes the fits of the
    two grid points around it.  The points' own shares in their fitted values add up to the degrees
    of freedom that the curve uses.
    """
    near = weighted.filter(F.col("d") < step).join(F.broadcast(fits), "grid_no")
    mix = 1 - F.col("d") / F.lit(step)
    own = F.col("w") * (F.col("r0") + F.col("r1") * F.col("u") + F.col("r2") * F.col("u") * F.col("u"))
    # Equal points have equal residuals; their mixing weights add up to their number.
    fitted = near.groupBy("x", "y").agg(F.sum(mix).alias("n"), F.sum(mix * F.col("fit")).alias("total"), F.sum(mix * own).alias("own"))
    residual = F.col("y") - F.col("total") / F.col("n")
    free = F.sum("n") - F.sum("own")
    # Fewer than a millionth of a degree is rounding: the curve meets every point.
    return fitted.agg(F.when(free > 1e-6, F.sum(F.col("n") * residual * residual) / free).alias("sigma2"))


def smoother_band(points: DataFrame, x_col: str, y_col: str, grid_size: int = 80,
                  span: float = 0.75, z: float = 1.959963984540054) -> DataFrame:
    """Smoothed curve with a pointwise standard-error band.

    The fit at a grid point is a linear combination sum(l_i y_i) of the responses; its
    standard error is sigma * sqrt(sum(l_i^2)), with one sigma for the whole curve.  The
    error is null where there is no fit, or when the points leave no degree of freedom.
    """
    built = _weighted_design(points, x_col, y_col, grid_size, span)
    if built is None:
        return points.sparkSession.createDataFrame(
            [], "grid_no int, x double, fit double, se double, lower double, upper double")
    weighted, grid, step = built
    # One row per grid point.
    fits = _local_fits(weighted).checkpoint(eager=True)
    sigma2 = _residual_variance(weighted, fits, step)
    out = (grid.join(fits, "grid_no", "left").crossJoin(F.broadcast(sigma2))
           .select("grid_no", F.col("g").alias("x"), "fit", F.sqrt(F.col("sigma2") * F.col("lsq")).alias("se")))
    return out.select("*", (F.col("fit") - z * F.col("se")).alias("lower"),
                      (F.col("fit") + z * F.col("se")).alias("upper"))
