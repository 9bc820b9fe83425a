"""Keep the latest version of each keyed row.

One aggregation per key takes the maximum of a struct whose leading fields are
the ordering columns.  The aggregation is partial on the map side, so a key
holding a large share of the rows is collapsed before the shuffle, and the
result does not depend on row order: remaining fields break exact ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, order: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``columns`` lists the output columns (in output order); it must contain
    ``key`` and may omit the ordering columns.
    """
    payload = [c for c in columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    out = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return out.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c)
                        for c in columns])
