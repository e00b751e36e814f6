"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (a, b).

    Each round hangs the neighbours of every node on the smallest of them, in turn for its larger
    and for its smaller neighbours, until every component is a star. Only minima per node are
    grouped, so a node with very many links is no burden, and each round's table is checkpointed.
    """
    edges = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node that is the smallest of its neighbourhood keeps them; all others follow its minimum.
        edges = large.where("a <> b").distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low)
        edges = small.where("a <> b").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        before = state
