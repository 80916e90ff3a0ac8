"""Connected components of a graph given as an edge table.

Alternating *large-star* and *small-star* steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every step is one minimum per node, aggregated map-side, and one
join, and the edge set never grows. A path of a million nodes is done in a few dozen steps at
most, where plain label propagation would take one step per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node of its neighbourhood."""
    both = edges.select("node", "root").unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("_least"))
    return (
        both.where(F.col("root") > F.col("node"))
        .join(least, "node")
        .select(F.col("root").alias("node"), F.least("_least", "node").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("_least"))
    moved = edges.join(least, "node").where(F.col("root") > F.col("_least"))
    return (
        moved.select(F.col("root").alias("node"), F.col("_least").alias("root"))
        .unionByName(least.select("node", F.col("_least").alias("root")))
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root``: every node of at least one link with the smallest node it can reach.

    ``edges`` holds one link per row in two columns of one orderable type. Links with a null
    end and links from a node to itself carry nothing and are skipped; a node without any
    other link is not in the result. Intermediate edge sets go to ``spark.checkpoint.dir``.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .distinct()
        .checkpoint(eager=True)
    )
    seen = None
    while True:
        # The edge set is final once a round returns it unchanged.
        state = current.agg(F.count("*"), F.expr("sum(cast(xxhash64(node, root) as decimal(38, 0)))")).first()
        if state == seen or state[0] == 0:
            return current
        seen = state
        current = _small_star(_large_star(current)).checkpoint(eager=True)
