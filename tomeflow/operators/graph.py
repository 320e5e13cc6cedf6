"""Connected components of a graph given by its edges.

Every node repeatedly moves its edges to its smallest neighbour until each component
is a star around its smallest node. Long chains halve in each round, so the number of
rounds grows with the logarithm of a component's width. Minima are combined before
they are shuffled and the join splits hot nodes, so one node may have any number of
edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node it is linked with, itself included).

    Nodes without an edge to another node don't appear. Edges may repeat and point either
    way; those with a null end are ignored.
    """
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    while True:
        # Large step: each node hands its larger neighbours to its smallest neighbour.
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").filter("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        # Small step: each node keeps its smallest neighbour and hands the other smaller ones to it.
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        moved = large.join(least, "node").select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("least").alias("low"))
        new = moved.distinct().checkpoint()
        # A forest of stars: no node is both a centre and a leaf, and no leaf has two centres.
        centres = new.select(F.col("low").alias("node")).distinct()
        if new.join(centres, "node", "left_semi").isEmpty() and new.groupBy("node").count().filter("count > 1").isEmpty():
            break
        links = new
    stars = new.select("node", F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
