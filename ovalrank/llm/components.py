"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovalrank.llm.tables import stored


def _to_smallest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Smallest neighbour of each ``a``, and the edges with it. Spark may split the join's hot nodes."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return least, edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Nodes are numbers. Every pass hangs the neighbours of a node onto the smallest of
    them, first the larger ones and then the smaller ones, until only stars are left.
    This takes a logarithmic number of passes, each of them joins and sums over the
    links; nothing is collected. Each pass is stored. A link of a node to itself keeps the node.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone, edges = links.where("a = b"), links.where("a != b")
    before = None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _, near = _to_smallest(both)
        larger = near.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least, near = _to_smallest(larger)
        smaller = near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("a"), "b").unionByName(alone)
    return edges.unionByName(roots).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
