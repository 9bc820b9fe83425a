"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; the root is
    the smallest node of the component.

    Each round links a node's larger neighbours to its smallest one, then its
    smaller neighbours too; components become stars in a logarithmic number of
    rounds.  Smallest neighbours are pre-aggregated and joined back, so that the
    neighbours of one hub are never gathered.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # Larger neighbours go to the smallest of the neighbourhood.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        least = least.select("k", F.least("k", "m").alias("m"))
        large = edges.join(least, edges["b"] == least["k"]).select("a", F.col("m").alias("b"))
        large = saved(large.distinct(), "edges")
        # Smaller neighbours, and the node itself, go to the smallest of them.
        least = large.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        small = large.join(least, large["a"] == least["k"]).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.unionByName(least.select(F.col("k").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
