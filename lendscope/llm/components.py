"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs the larger neighbours of a node on its smallest one, then
    does the same with the smaller neighbours, until every node hangs on the
    smallest node it can reach. The number of rounds grows with the logarithm
    of the longest path. Minima are taken before the shuffle, and a node with
    very many neighbours only makes a skewed join, which adaptive execution
    splits. Each round is written to the shared folder, so a lost executor
    costs one round at most.
    """
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    down, seen = materialise(down, purpose="links"), None
    while True:
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        parents = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(parents, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = materialise(small.unionByName(parents.select("u", F.col("m").alias("v"))).distinct(), purpose="links")
