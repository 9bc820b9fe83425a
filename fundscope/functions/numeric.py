"""Numeric column rules.

Spark's ``ln`` returns NULL for zero and negative input and ANSI mode raises
on division by zero.  The analyses need IEEE results instead, so these
helpers spell the rules out:

* ``natural_log``: log(0) = -Infinity, log(x < 0) = NaN, null stays null.
* ``ratio``: x / 0 = +Infinity for x > 0, -Infinity for x < 0, NaN for 0 / 0.
* ``round_half_even``: halves go to the even neighbour and -0 becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")
POS_INF = float("inf")
NEG_INF = float("-inf")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def natural_log(c: str | Column) -> Column:
    x = as_col(c).cast("double")
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(x), F.lit(NAN))
            .when(x > 0, F.ln(x))
            .when(x == 0, F.lit(NEG_INF))
            .otherwise(F.lit(NAN)))


def ratio(num: str | Column, den: str | Column) -> Column:
    a = as_col(num).cast("double")
    b = as_col(den).cast("double")
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(b != 0, a / b)
            .when(F.isnan(a) | (a == 0), F.lit(NAN))
            .when(a > 0, F.lit(POS_INF))
            .otherwise(F.lit(NEG_INF)))


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    x = as_col(c).cast("double")
    rounded = F.rint(x) if scale == 0 else F.bround(x, scale)
    return rounded + F.lit(0.0)


def is_finite(c: str | Column) -> Column:
    x = as_col(c).cast("double")
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(POS_INF)) & (x != F.lit(NEG_INF)))


def count_distinct_with_null(c: str | Column) -> Column:
    """Exact number of distinct values, a null counted as one more value."""
    x = as_col(c)
    return (F.count_distinct(x)
            + F.max(F.when(x.isNull(), 1).otherwise(0))).cast("long")
