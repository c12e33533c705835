"""Connected components of a graph given as an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordering import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named after its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour it knows, until every component is one star. No neighbour
    list is ever gathered: minima are aggregated on the map side and joined back, and
    a node with very many edges is split like any skewed join key. An empty edge
    table gives an empty result.
    """
    edges = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        edges = settled(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("m"))
    larger = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    return larger.join(least, "node").select(F.col("other").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
