"""Connected components of a graph whose edges and nodes may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every neighbour above a node on the least node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and all its lower neighbours on the least of them. Edges point from high to low."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    rest = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return least.select("a", F.col("low").alias("b")).unionByName(rest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``: bigint) to the least node that it can reach.

    Returns ``node`` and ``component``, one row per node with an edge to another node. Null ends and
    loops are ignored. Alternating star contraction needs few steps even for long chains, and each
    step sends a node one minimum instead of its neighbour list.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges, before = stored(_small_star(_large_star(edges)), "links"), state
