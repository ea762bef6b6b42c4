"""Connected components over an edge table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawspark.session import staged


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("v", "u"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    near = _both_ways(edges)
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (near.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest one."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m")).where("u != v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge, component being its least node.

    ``edges`` holds two columns of non-null, comparable node ids.  Alternating
    star contraction: each round links neighbours to the least node they can
    see, so long chains shrink by a factor and the rounds grow with the
    logarithm of the longest chain; a node with very many neighbours only ever
    meets them in a grouped minimum and a join that adaptive execution splits.
    Every round is written to the shared work area.  Self-links and repeated
    edges are allowed; a node whose only link is to itself forms its own
    component.
    """
    a, b = edges.columns
    pairs = staged(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).distinct(), "edges")
    stars, before = pairs.where("u != v"), None
    while True:
        stars = staged(_small_star(_large_star(stars)), "stars")
        # The edge set is stable once every component is a star around its least node.
        now = stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = (pairs.where("u = v").select(F.col("u").alias("node"))
             .join(_both_ways(stars).select(F.col("u").alias("node")), "node", "left_anti"))
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots).union(alone.select("node", F.col("node").alias("component"))))
