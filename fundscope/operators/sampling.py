"""Reproducible stratified sampling by hash order.

Each row gets a draw key ``md5(<id>:<salt>)``; within a stratum the rows
with the smallest (key, id) are drawn.  Exactly ``ceil(p * n)`` rows of a
stratum of n rows are taken (exact decimal arithmetic), the choice does not
depend on partitioning, and smaller fractions under one salt are nested in
larger ones.  No window runs over a whole stratum (a stratum may hold half
the table): bucket counts locate the cut and only the rows of one small
bucket are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.operators.broadcast import counted_broadcast


def draw_key(id_col: str, salt: str) -> Column:
    return F.md5(F.concat(F.col(id_col).cast("string"), F.lit(":" + salt)))


def exact_need(n: Column, fraction: Decimal | str | float) -> Column:
    """ceil(fraction * n) computed on decimals, so 0.1 * 30 is exactly 3."""
    frac = Decimal(str(fraction))
    return F.ceil(n.cast("decimal(20,0)") * F.lit(frac)).cast("long")


PREFIX_STEP = 3          # hex digits added per refinement level (4096 buckets)
EXACT_RANK_LIMIT = 2_000_000   # rows of one bucket ranked exactly in one task


def _decimal_need(n: int, fraction) -> int:
    frac = Decimal(str(fraction))
    return int((frac * n).to_integral_value(rounding="ROUND_CEILING"))


def stratum_thresholds(df: DataFrame, id_col: str, strata_col: str, salt: str,
                       fractions: Sequence) -> DataFrame:
    """Per stratum and fraction p, the last (key, id) drawn for ceil(p n) rows.

    Bucket counts over md5 prefixes locate the bucket holding the cut; only
    that bucket is refined (longer prefixes) until it is small enough to rank
    exactly.  Only bucket counts and the few threshold values reach the
    driver.  Returns rows (stratum, fraction, need, h, id); need = 0 has no
    threshold (nothing drawn).
    """
    spark = df.sparkSession
    keyed = df.select(F.col(strata_col).alias("_s"), draw_key(id_col, salt).alias("_h"),
                      F.col(id_col).alias("_id"))
    level = keyed.groupBy("_s", F.substring("_h", 1, PREFIX_STEP).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n")).collect()
    totals: dict = {}
    buckets: dict = {}
    for r in level:
        totals[r["_s"]] = totals.get(r["_s"], 0) + r["_n"]
        buckets.setdefault(r["_s"], []).append((r["_b"], r["_n"]))
    results = []
    for stratum, n in totals.items():
        for frac in fractions:
            need = _decimal_need(n, frac)
            if need == 0:
                results.append((stratum, float(Decimal(str(frac))), 0, None, None))
                continue
            prefix, before, rows = "", 0, sorted(buckets[stratum])
            depth = PREFIX_STEP
            while True:
                for bucket, cnt in rows:
                    if before + cnt >= need:
                        prefix, size = bucket, cnt
                        break
                    before += cnt
                if size <= EXACT_RANK_LIMIT or depth >= 32:
                    break
                depth += PREFIX_STEP
                sub = keyed.filter((F.col("_s") == F.lit(stratum)) & F.col("_h").startswith(prefix))
                rows = sorted((r["_b"], r["_n"]) for r in sub.groupBy(
                    F.substring("_h", 1, depth).alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect())
            pos = need - before
            cut = keyed.filter((F.col("_s") == F.lit(stratum)) & F.col("_h").startswith(prefix))
            ranked = cut.withColumn("_r", F.row_number().over(Window.orderBy("_h", "_id")))
            hit = ranked.filter(F.col("_r") == pos).select("_h", "_id").first()
            results.append((stratum, float(Decimal(str(frac))), need, hit["_h"], int(hit["_id"])))
    schema = T.StructType([T.StructField("_s", df.schema[strata_col].dataType),
                           T.StructField("fraction", T.DoubleType()), T.StructField("need", T.LongType()),
                           T.StructField("h", T.StringType()), T.StructField("id", T.LongType())])
    return spark.createDataFrame(results, schema)


def stratified_members(df: DataFrame, id_col: str, strata_col: str, salt: str,
                       fractions: Sequence) -> DataFrame:
    """Rows of ``df`` drawn for each fraction, with a ``fraction`` column.

    A row is drawn when its (key, id) is at most its stratum's threshold;
    the threshold table has one row per stratum and fraction and is broadcast.
    """
    th = stratum_thresholds(df, id_col, strata_col, salt, fractions).filter(F.col("need") > 0)
    keyed = df.withColumn("_key", F.struct(draw_key(id_col, salt).alias("h"), F.col(id_col).alias("id")))
    cond = keyed[strata_col].eqNullSafe(th["_s"]) & (keyed["_key"] <= F.struct(th["h"], th["id"]))
    return keyed.join(F.broadcast(th), cond, "inner").drop("_key", "_s", "need", "h", "id")


def stratified_flag(df: DataFrame, id_col: str, strata_col: str, fraction,
                    salt: str, flag: str = "drawn") -> DataFrame:
    """Mark exactly ceil(fraction * n) rows per stratum as drawn."""
    th = stratum_thresholds(df, id_col, strata_col, salt, [fraction])
    th = th.select("_s", F.when(F.col("need") > 0, F.struct("h", "id")).alias("_cut"))
    keyed = df.withColumn("_key", F.struct(draw_key(id_col, salt).alias("h"), F.col(id_col).alias("id")))
    joined = keyed.join(F.broadcast(th), keyed[strata_col].eqNullSafe(th["_s"]), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_key") <= F.col("_cut"), F.lit(False))) \
        .drop("_key", "_s", "_cut")


def seen_flags(df: DataFrame, reference: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``seen_<col>``: the row's value (null equal to null) occurs in ``reference``.

    The distinct values of each column are materialised and counted, and
    broadcast when they are few, so that the rows themselves are not shuffled
    by a skewed key.
    """
    out = df
    for c in columns:
        right = reference.select(F.col(c).alias("_v")).distinct().withColumn("_hit", F.lit(True))
        right, _ = counted_broadcast(right.checkpoint(eager=True))
        out = out.join(right, out[c].eqNullSafe(right["_v"]), "left") \
            .withColumn(f"seen_{c}", F.coalesce(F.col("_hit"), F.lit(False))).drop("_v", "_hit")
    return out
