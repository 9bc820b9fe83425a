"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size.  Different blocks are sorted and
numbered, then neighbouring numbers are paired and the different pairs numbered
again, until one number is left for each document.  Two documents share that
number exactly if their texts are equal: no hash decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import rows_of_kept, saved, table, whole_text

BLOCK = 8192


def block_key(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def numbered(pairs: DataFrame) -> DataFrame:
    """(a, b, name): the different pairs in sorted order, each with its own integer."""
    ordered = pairs.select("a", "b").distinct().orderBy("a", "b")
    return saved(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def identities(docs: DataFrame, block: int = BLOCK,
               key: Callable[[Column, int], Column] = block_key) -> DataFrame:
    """row, doc_id, text_sha256 and (level, name), equal exactly for equal texts.

    Blocks travel as a 128-bit key.  The different blocks themselves are
    compared once under their keys; if two blocks ever share a key, another
    seed is taken, so that keys stand for blocks without exception.
    """
    content = F.encode(whole_text(), "UTF-8")
    pieces = F.transform(F.expr(f"sequence(0, CAST(greatest(0, octet_length(_b) - 1) DIV {block} AS INT))"),
                         lambda i: F.substring(F.col("_b"), i * block + 1, F.lit(block)))
    seed = 0
    while True:
        def keys(b: Column) -> list[Column]:
            return [key(b, 2 * seed).alias("a"), key(b, 2 * seed + 1).alias("b")]
        contents = docs.select(content.alias("_b")).select(F.explode(pieces).alias("block"))
        contents = contents.select(*keys(F.col("block")), "block").distinct()
        known = saved(contents.select("a", "b"), "blocks")
        if known.groupBy("a", "b").count().where("count > 1").isEmpty():
            break
        seed += 1
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(whole_text(), 256).alias("text_sha256"),
                       content.alias("_b"))
    rows = saved(rows.select("row", "doc_id", "text_sha256", F.transform(pieces, lambda b: F.struct(*keys(b))).alias("keys")),
                 "documents")
    todo = rows.select("row", (F.size("keys") - 1).alias("last"), F.posexplode("keys").alias("at", "key")).select(
        "row", "last", "at", "key.a", "key.b")
    done, level = [], 0
    while True:
        named = saved(todo.join(numbered(todo), ["a", "b"]).select("row", "last", "at", "name"), "named")
        done.append(named.where("last = 0").select("row", F.lit(level).alias("level"), "name"))
        if named.where("last > 0").isEmpty():
            break
        # Neighbours become one pair; an odd last number is paired with -1.
        todo = (named.where("last > 0").groupBy("row", F.expr("last DIV 2").alias("last"), F.expr("at DIV 2").alias("at"))
                .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
                     F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b")))
        level += 1
    names = done[0]
    for d in done[1:]:
        names = names.unionByName(d)
    return rows.drop("keys").join(names, "row")


def exact_groups(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays; of rows that repeat
    that id, one.  Null ids count as the smallest, null texts as empty ones, and
    other columns are not looked at.  ``repeated`` marks ids that occur more
    than once with the same text.  An empty table gives an empty one.
    """
    named = saved(identities(docs, **options), "identities")
    groups = saved(named.groupBy(F.col("level").alias("_level"), F.col("name").alias("_name")).agg(
        F.max(F.struct("doc_id", "row")).alias("_keep"), F.count(F.lit(1)).alias("group_size")), "groups")
    twins = named.groupBy("level", "name", "doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        F.col("level").alias("_tl"), F.col("name").alias("_tn"), F.col("doc_id").alias("_tid"))
    return (named.join(groups, (F.col("level") == F.col("_level")) & (F.col("name") == F.col("_name")))
            .join(twins, (F.col("level") == F.col("_tl")) & (F.col("name") == F.col("_tn"))
                  & F.col("doc_id").eqNullSafe(F.col("_tid")), "left")
            .select("doc_id", F.col("_keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("_keep.row")).alias("kept"), "text_sha256",
                    F.col("_tn").isNotNull().alias("repeated")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    return rows_of_kept(docs, exact_groups(docs).where("kept"))


def exact_copies(spark, data_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which row of each group stays."""
    return exact_groups(table(spark, data_dir, "documents"))
