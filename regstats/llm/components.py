"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest node around it, until only stars
    are left; the number of rounds grows with the logarithm of the graph's size. Rounds
    are checkpointed, so a lost executor costs one round at most. Links with a null end
    and links from a node to itself are left out.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now = now.checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        around = now.union(now.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        tied = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        tied = tied.distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("m"))
        now = (
            tied.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.a", "x.b")
            .where("a > b")
            .distinct()
            .checkpoint()
        )
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
