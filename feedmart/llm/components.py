"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b), named
    after the smallest node. Each round hangs neighbours below the smallest one
    they can see, by aggregates and joins only, until nothing moves."""
    edges = _tidy(edges)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _tidy(_star(both, F.col("b") > F.col("a")))
        edges = _tidy(_star(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                            F.lit(True), own=True)).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        state = now


def _star(edges: DataFrame, moved: F.Column, own: bool = False) -> DataFrame:
    """Link the neighbours that ``moved`` picks to the smallest of a's neighbourhood."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = edges.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(least.select("a", F.col("m").alias("b"))) if own else linked


def _tidy(edges: DataFrame) -> DataFrame:
    """Larger node first, each edge once, no loops."""
    return (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())
