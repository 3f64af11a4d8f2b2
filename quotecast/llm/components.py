"""Connected components of an edge table, by alternating star contractions.

Large-star ties every larger neighbour of a node to the node's smallest
neighbour; small-star does the same for the smaller ones.  A few alternations
leave a star around the smallest node of each component (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  Neighbours are only
ever aggregated to their minimum, never gathered, so a node may have any number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is the smallest node reachable."""
    def state(e):
        return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    down = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now = state(down)
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest one; a link to a smaller neighbour is kept by that one.
        large = both.join(both.groupBy("a").agg(F.min("b").alias("low")), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        # Small-star: the node itself and its smaller neighbours move to the smallest.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        down = stored(small.select("e.*").where("a != b").distinct())
        before, now = now, state(down)
        if before == now:
            break
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
