"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.staging import stored


def _least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest b of each a."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node of its component) of every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. The number of edges never grows, and
    long chains shrink by half each time.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, "edges")
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        large = (_least(both).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = _least(large)
        edges = (small.select("a", F.col("least").alias("b"))
                 .union(small.where(F.col("b") != F.col("least")).select("b", "least")).distinct())
