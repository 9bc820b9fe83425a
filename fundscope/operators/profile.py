"""Grouped profile operators: counts, success rates, distinct counts, ranks.

All of them aggregate with partial (map-side) aggregation, so the shuffle
carries one row per group and task rather than the input rows.  Ranking is
applied to the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.numeric import as_col, count_distinct_with_null


def success_counts(success: str | Column = "success") -> list[Column]:
    s = as_col(success)
    n = F.count(F.lit(1))
    successes = F.sum(F.when(s, 1).otherwise(0))
    return [n.alias("n"), successes.cast("long").alias("successes"),
            (successes / n).cast("double").alias("success_rate")]


def rate_by(df: DataFrame, keys: Sequence[str | Column],
            success: str | Column = "success") -> DataFrame:
    """n, successes and success_rate per group (null keys form one group)."""
    return df.groupBy(*keys).agg(*success_counts(success))


def count_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct count per column, null counted as a value.

    One aggregation pass; Spark expands the rows once per distinct aggregate
    and aggregates partially before shuffling.
    """
    wide = df.agg(*[count_distinct_with_null(c).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "n_distinct")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01,
                           exact_below: int = 1000) -> DataFrame:
    """Distinct counts from HyperLogLog++ sketches, exact for small columns.

    The sketch pass is bounded in memory whatever the cardinality.  The
    default relative standard deviation of 1 % keeps a 5 % error bound at five
    standard deviations, with 16384 registers per sketch.  Columns
    whose estimate is small (below twice ``exact_below``) are then counted
    exactly, which costs little because the partial aggregation of a column
    with few values is tiny.
    """
    approx = df.agg(*[
        (F.approx_count_distinct(c, rsd)
         + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).alias(c)
        for c in columns]).first()
    small = [c for c in columns if approx[c] < 2 * exact_below]
    exact = df.agg(*[count_distinct_with_null(c).alias(c) for c in small]).first() if small else {}
    rows = [(c, int(exact[c]) if c in small else int(approx[c])) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, n_distinct long")


def display_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank in the given order.

    Meant for aggregated rows (one per group); the order must be total, so
    callers end it with the group key.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def every_nth(rank_col: str | Column, n: int) -> Column:
    """True for ranks 1, n+1, 2n+1, ..."""
    return ((as_col(rank_col) - 1) % n) == 0
