"""Normalisation of categorical keys and the outcome flag.

Scraped keys carry stray white space and mixed case.  Countries are compared
trimmed and upper-cased, categories trimmed and lower-cased, and empty text
counts as missing.  A project succeeded when its outcome text, trimmed and
case ignored, is ``successful``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundscope.functions.numeric import as_col

# White space at either end of a value (ASCII white-space class).
EDGE_WS = r"^\s+|\s+$"


def strip_ws(c: str | Column) -> Column:
    return F.regexp_replace(as_col(c), EDGE_WS, "")


def blank_to_null(c: str | Column) -> Column:
    x = as_col(c)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)


def normalise_country(c: str | Column = "location_country") -> Column:
    return blank_to_null(F.upper(strip_ws(c)))


def normalise_category(c: str | Column = "category_name") -> Column:
    return blank_to_null(F.lower(strip_ws(c)))


def success_flag(c: str | Column = "binary_state") -> Column:
    return F.coalesce(F.lower(strip_ws(c)) == F.lit("successful"), F.lit(False))
