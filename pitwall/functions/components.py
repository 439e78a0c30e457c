"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node reachable from each linked node.

    Links have no direction; self-links and links with a null end say nothing.
    Nodes without a link to another node are not returned. Every round points
    each node's larger neighbours at the smallest node it knows, then each node
    at its smallest neighbour, which shortens chains by a constant factor, so
    the rounds grow with the logarithm of the longest path. It ends when a
    round changes nothing, however many rounds that takes.
    """
    edges = stored(links.where(F.col(left) != F.col(right))
                   .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)")),
                          F.sum(F.xxhash64("to", "node", F.lit(1)).cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("to").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        nearest = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("least", "node").alias("least"))
        large = stored(both.where(F.col("to") > F.col("node")).join(nearest, "node")
                       .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct(), "links")
        nearest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(nearest, "node").where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = stored(nearest.select("node", F.col("least").alias("to")).union(small).distinct(), "links")
