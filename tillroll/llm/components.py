"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every step
is one aggregation and one join, and the number of steps grows with the logarithm
of the longest chain. Each result is checkpointed, so a lost executor costs one
step. Both sides of a join are shuffled on their own, which lets adaptive
execution split the partition of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = near if large else near.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least")).checkpoint()
    moved = near.join(least, "a").where("b > a" if large else "true").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct().checkpoint()


def roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and root.

    ``links`` has number columns a and b, in any direction and with any repeats. A
    component's smallest node itself has no row.
    """
    edges, before = links.where("a != b").select("a", "b").distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges, before = _star(_star(edges, large=True), large=False), state
