"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import scratch_path


def table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that
    later steps do not recompute it and survive the loss of executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 0, 1, 2, ... in the given order.

    Rows are range-partitioned and sorted; only the row count of each sorted
    partition is gathered, never the rows.
    """
    marked = saved(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    # One row per sorted partition.
    return (marked.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_part", "_start"))


def rows_of_kept(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``kept`` (doc_id, text_sha256), one for each
    pair, with the columns of ``docs`` alone.

    Rows that agree in both id and text count as one; of those, the first met
    stays.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"),
                       F.sha2(whole_text(), 256).alias("_sha"))
    names = kept.groupBy(F.col("doc_id").alias("_kid"), F.col("text_sha256").alias("_ksha")).agg(
        F.max("repeated").alias("_repeated"))
    found = rows.join(names, F.col("_id").eqNullSafe(F.col("_kid")) & (F.col("_sha") == F.col("_ksha")))
    once = found.where(~F.col("_repeated")).select("_row")
    again = found.where("_repeated").groupBy("_id", "_sha").agg(F.first("_row").alias("_row")).select("_row")
    return once.unionByName(again).select("_row.*")
