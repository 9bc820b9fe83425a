"""Staged regularised effect encoding and the penalty sweep.

Features are encoded in a fixed order; the effect of level c of stage k is

    b_k(c) = sum over its train rows of (y - mu - earlier effects) / (n_k(c) + lambda)

A level is the feature value as text (null is a level of its own, NaN equals
NaN); a level without train rows has effect 0.

Rather than re-joining the rows once per stage and penalty, the job reads the
rows once and keeps sufficient statistics: per level its count n_k(c) and
residual sum S_k(c) = sum(y - mu), and per pair of stages i < k the
co-occurrence counts C_ik(a, c).  Then exactly

    b_k(c) = (S_k(c) - sum_{i<k} sum_a b_i(a) C_ik(a, c)) / (n_k(c) + lambda)

and the squared error over another split with statistics n', S', C', Q is

    SSE = Q - 2 sum b S' + sum b^2 n' + 2 sum_{i<k} sum_{a,c} b_i(a) b_k(c) C'_ik(a, c).

The statistics are bounded by the number of level pairs, not by the rows,
so the whole penalty grid is solved on small tables with lambda as a column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.operators.broadcast import broadcast_if_at_most

# Stage order: (effect column, feature column).
STAGES = [
    ("b_y", "year"), ("b_m", "month"), ("b_d", "day"), ("b_co", "location_country"),
    ("b_cat", "category_name"), ("b_g", "log_goal"), ("b_bl", "blurb_length"),
    ("b_dd", "days_to_deadline"),
]
EFFECTS = [e for e, _ in STAGES]
PENALTY_GRID = list(range(0, 501, 10))


def level(c: str) -> Column:
    return F.col(c).cast("string")


def outcome_value(c: str = "binary_state") -> Column:
    return F.when(F.col(c), F.lit(1.0)).otherwise(F.lit(0.0))


def level_entries(stages: Sequence[tuple[str, str]] = STAGES) -> Column:
    """The row's levels (i = 0) and pairs of levels (1 <= i < k) as i, k, a, c."""
    levels = [level(col) for _, col in stages]
    entries = []
    for k, lk in enumerate(levels, start=1):
        entries.append(F.struct(F.lit(0).alias("i"), F.lit(k).alias("k"),
                                F.lit(None).cast("string").alias("a"), lk.alias("c")))
        for i in range(1, k):
            entries.append(F.struct(F.lit(i).alias("i"), F.lit(k).alias("k"),
                                    levels[i - 1].alias("a"), lk.alias("c")))
    return F.array(*entries)


def level_statistics(rows: DataFrame, mu: float, stages: Sequence[tuple[str, str]] = STAGES,
                     y: str = "y") -> DataFrame:
    """Marginal (i = 0) and pairwise (1 <= i < k) statistics in one pass.

    Columns: i, k (1-based stage numbers), a, c (levels), cnt, s (sum of
    y - mu), ss (sum of (y - mu)^2, marginal rows only meaningful).
    """
    resid = (F.col(y) - F.lit(mu)).alias("r")
    exploded = rows.select(resid, F.explode(level_entries(stages)).alias("e"))
    return exploded.groupBy("e.i", "e.k", "e.a", "e.c").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("r").alias("s"), F.sum(F.col("r") * F.col("r")).alias("ss"))


def staged_effects(stats: DataFrame, lambdas: Sequence[int], n_stages: int = len(STAGES)) -> DataFrame:
    """Effects for every penalty in ``lambdas``: columns lam, k, level, b, n.

    Each stage's table is materialised (checkpoint) and the effects so far are
    the union of those leaves, so the plan of stage k does not repeat the
    plans of the stages before it.
    """
    grid = F.explode(F.array(*[F.lit(int(v)) for v in lambdas])).alias("lam")
    marg = stats.filter(F.col("i") == 0).select("k", F.col("c").alias("level"),
                                                F.col("cnt").alias("n"), "s")
    n_levels = marg.count()
    effects, stages = None, []
    for k in range(1, n_stages + 1):
        mk = marg.filter(F.col("k") == k).select("k", "level", "n", "s", grid)
        if effects is not None:
            pairs = stats.filter((F.col("i") >= 1) & (F.col("k") == k)).select(
                "i", "a", F.col("c").alias("pc"), F.col("cnt").alias("pcnt"))
            earlier = broadcast_if_at_most(effects.select(
                F.col("k").alias("ek"), F.col("level").alias("elevel"),
                F.col("lam").alias("elam"), F.col("b").alias("eb")), n_levels * len(lambdas))
            contrib = (pairs.join(earlier, (pairs["i"] == earlier["ek"])
                                  & pairs["a"].eqNullSafe(earlier["elevel"]), "inner")
                       .groupBy("elam", "pc").agg(F.sum(F.col("pcnt") * F.col("eb")).alias("cs")))
            mk = mk.join(contrib, (mk["lam"] == contrib["elam"]) & mk["level"].eqNullSafe(contrib["pc"]),
                         "left").drop("elam", "pc")
        else:
            mk = mk.withColumn("cs", F.lit(None).cast("double"))
        stage = mk.select("lam", "k", "level",
                          ((F.col("s") - F.coalesce(F.col("cs"), F.lit(0.0)))
                           / (F.col("n") + F.col("lam"))).alias("b"), "n").checkpoint(eager=True)
        stages.append(stage)
        effects = stage if effects is None else effects.unionByName(stage)
    return effects


def fit_effects(rows: DataFrame, lam: int, y: str = "y") -> tuple[DataFrame, float, int]:
    """Effects at one penalty fitted on all ``rows``, their mean outcome and their number."""
    n, mu = rows.agg(F.count(F.lit(1)), F.avg(y)).first()
    stats = level_statistics(rows, mu, y=y).checkpoint(eager=True)
    return staged_effects(stats, [lam]), mu, n


def fit_effects_of(rows: DataFrame, lam: int, targets: Sequence[str]) -> tuple[DataFrame, dict[str, float]]:
    """Effects of several targets at one penalty, from one pass over the rows for their
    means and one for their level statistics.

    Each target counts where it is finite; elsewhere it must be null.  Returns k, level and a
    column of effects for each target (null where the target has none), and the means.
    """
    means = {t: m or 0.0 for t, m in rows.agg(*[F.avg(t).alias(t) for t in targets]).first().asDict().items()}
    exploded = rows.select(*[(F.col(t) - F.lit(means[t])).alias(t) for t in targets], F.explode(level_entries()).alias("e"))
    sums = [f(t).alias(f"{name}_{t}") for t in targets for name, f in (("cnt", F.count), ("s", F.sum))]
    stats = exploded.groupBy("e.i", "e.k", "e.a", "e.c").agg(*sums).checkpoint(eager=True)
    found = [staged_effects(stats.filter(F.col(f"cnt_{t}") > 0).select("i", "k", "a", "c", F.col(f"cnt_{t}").alias("cnt"), F.col(f"s_{t}").alias("s")),
                            [lam]).select("k", "level", F.lit(t).alias("target"), "b") for t in targets]
    together = reduce(DataFrame.unionByName, found).groupBy("k", "level").agg(
        *[F.max(F.when(F.col("target") == t, F.col("b"))).alias(t) for t in targets])
    return together.checkpoint(eager=True), means


def attach_effects_of(rows: DataFrame, effects: DataFrame, means: dict[str, float]) -> DataFrame:
    """Add ``effects_T`` (the eight effects, 0 for unseen levels) and ``T_pred`` for every target T."""
    out = rows
    for k, (_, col) in enumerate(STAGES, start=1):
        table = effects.filter(F.col("k") == k).select(F.col("level").alias(f"_lv{k}"), *[F.col(t).alias(f"_{t}{k}") for t in means])
        right = broadcast_if_at_most(table, table.count())
        out = out.join(right, level(col).eqNullSafe(right[f"_lv{k}"]), "left")
    for t, mu in means.items():
        out = out.withColumn(f"effects_{t}", F.array(*[F.coalesce(f"_{t}{k}", F.lit(0.0)) for k in range(1, len(STAGES) + 1)]))
        out = out.withColumn(f"{t}_pred", F.aggregate(f"effects_{t}", F.lit(mu), lambda total, b: total + b))
    return out.select(*rows.columns, *[c for t in means for c in (f"effects_{t}", f"{t}_pred")])


def sweep_errors(effects: DataFrame, test_stats: DataFrame, test_n: int, test_q: float) -> DataFrame:
    """Root mean squared error on the split described by ``test_stats``, per lam."""
    e1 = effects.select(F.col("lam"), F.col("k").alias("k1"), F.col("level").alias("l1"), F.col("b").alias("b1"))
    e2 = effects.select(F.col("lam").alias("lam2"), F.col("k").alias("k2"), F.col("level").alias("l2"),
                        F.col("b").alias("b2"))
    marg = test_stats.filter(F.col("i") == 0)
    mterm = (marg.join(e1, (marg["k"] == e1["k1"]) & marg["c"].eqNullSafe(e1["l1"]), "inner")
             .groupBy("lam").agg(F.sum(F.col("b1") * F.col("b1") * F.col("cnt")
                                       - 2.0 * F.col("b1") * F.col("s")).alias("m")))
    pairs = test_stats.filter(F.col("i") >= 1)
    pterm = (pairs.join(e1, (pairs["i"] == e1["k1"]) & pairs["a"].eqNullSafe(e1["l1"]), "inner")
             .join(e2, (F.col("lam") == e2["lam2"]) & (pairs["k"] == e2["k2"]) & pairs["c"].eqNullSafe(e2["l2"]),
                   "inner")
             .groupBy("lam").agg(F.sum(2.0 * F.col("cnt") * F.col("b1") * F.col("b2")).alias("p")))
    lams = effects.select("lam").distinct()
    sse = (lams.join(mterm, "lam", "left").join(pterm, "lam", "left")
           .select("lam", (F.lit(test_q) + F.coalesce(F.col("m"), F.lit(0.0))
                           + F.coalesce(F.col("p"), F.lit(0.0))).alias("sse")))
    return sse.select(F.col("lam").cast("int").alias("lambda"),
                      F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.lit(float(test_n))).alias("rmse"))


def attach_effects(rows: DataFrame, effects: DataFrame, mu: float,
                   stages: Sequence[tuple[str, str]] = STAGES) -> DataFrame:
    """Add the effect column of every stage (0 for unseen levels), ``pred`` and
    ``unseen_levels``, the number of the row's levels that have no effect.

    ``effects`` holds one penalty (columns k, level, b).  Each stage's table
    is small and broadcast when its row count allows; the join is many-to-one
    so the row count is unchanged.
    """
    out = rows.withColumn("unseen_levels", F.lit(0))
    for k, (name, col) in enumerate(stages, start=1):
        table = effects.filter(F.col("k") == k).select(F.col("level").alias(f"_lv{k}"),
                                                       F.col("b").alias(f"_b{k}"))
        size = table.count()
        right = broadcast_if_at_most(table, size)
        out = out.join(right, level(col).eqNullSafe(right[f"_lv{k}"]), "left") \
            .withColumn("unseen_levels", F.col("unseen_levels") + F.col(f"_b{k}").isNull().cast("int")) \
            .withColumn(name, F.coalesce(F.col(f"_b{k}"), F.lit(0.0))).drop(f"_lv{k}", f"_b{k}")
    pred = F.lit(mu)
    for name, _ in stages:
        pred = pred + F.col(name)
    return out.withColumn("pred", pred)
