"""Mix the sources of a corpus to target weights by repeating documents.

The words of each source are counted, a target share gives each source a
repetition rate, and every document is taken ``floor(rate)`` times plus once
more by a draw whose probability is the fraction of the rate.  The draw comes
from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.common import saved, table, whole_text, with_position
from fundscope.operators.broadcast import counted_broadcast

WORD = r"[^\x20\x09-\x0D]+"
# Slices of the hash range for which a source's words are summed.
SLICES = 1024


def draw(seed: int) -> Column:
    """A number in [0, 1) fixed by the document's id and text."""
    h = F.xxhash64(F.lit(seed), F.col("doc_id"), whole_text())
    return F.shiftrightunsigned(h, 11) * F.lit(2.0 ** -53)


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size in words and the document's draw."""
    return docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
                       draw(seed).alias("draw"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """One row per source: source_size, target, whole copies and the draw below
    which a document gets one copy more.

    Sources by code point, null last, take the ``weights`` in turn and share
    the corpus' words by them.  No target exceeds ``most`` times its source's
    size; the excess goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = with_position(totals, [F.col("source").asc_nulls_last()])
    ranked = saved(ranked.select("source", "source_size", (F.col("source_size") * most).alias("cap"),
                                 F.element_at(cycle, (F.col("position") % len(weights) + 1).cast("int")).alias("w")),
                   "sources")
    # Raise the words per unit of weight until what capped sources leave is dealt out.
    all_words = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("cap") <= F.col("w") * level
        n, words, left = ranked.agg(F.count_if(capped), F.sum(F.when(capped, F.col("cap"))),
                                    F.sum(F.when(~capped, F.col("w")))).first()
        if n == full or not left:
            break
        level, full = (all_words - (words or 0.0)) / left, n
    target = F.least(F.col("cap"), F.col("w") * level)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    rates = ranked.select("source", "source_size", target.alias("target"), F.floor(rate).alias("whole"),
                          ((rate - F.floor(rate)) * F.col("source_size")).alias("wanted"))
    # The draw that splits off the wanted fraction, measured in the source's own
    # words: a few long documents then cannot pull a source off its target.
    cuts = sizes.groupBy("source", F.floor(F.col("draw") * SLICES).alias("slice")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    cuts = cuts.select(F.col("source").alias("_source"), "slice", "words", (running - F.col("words")).alias("before"))
    inside = (F.col("before") <= F.col("wanted")) & (F.col("wanted") < F.col("before") + F.col("words"))
    at = (F.col("slice") + F.round((F.col("wanted") - F.col("before")) / F.col("words"))) / SLICES
    return (rates.join(cuts, rates["source"].eqNullSafe(F.col("_source")) & inside, "left")
            .select("source", "source_size", "target", "whole", F.coalesce(at, F.lit(0.0)).alias("below")))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies`` to rows that have source and draw."""
    plan, _ = counted_broadcast(saved(plan.withColumnRenamed("source", "_source"), "plan"))
    return (rows.join(plan, rows["source"].eqNullSafe(plan["_source"]))
            .withColumn("copies", F.col("whole") + (F.col("draw") < F.col("below")).cast("int"))
            .drop("_source"))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as its source's rate says.

    Null sources form one source, the last.  Documents without words are
    taken as their source's rate says; a source without any word is left out.
    Rows that agree in id and text are drawn together.  An empty table gives an
    empty one.
    """
    plan = mixing_plan(saved(measured(docs, seed), "sizes"), weights, most)
    rows = docs.select(F.struct("*").alias("_row"), "source", draw(seed).alias("draw"))
    return (with_copies(rows, plan)
            .select("_row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))))
            .select("_row.*"))


def source_mix(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document: doc_id, size, source_size,
    target (of its source), taken (copies times size)."""
    sizes = saved(measured(table(spark, data_dir, "documents")), "sizes")
    return with_copies(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies")
