"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.plans.storage import materialize


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the smallest of u and all its partners, m."""
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(smallest, "u")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, component): every node of a link, with the smallest node it can reach.

    Links are rewired until each node hangs on its component's smallest node: first every
    larger partner of a node moves to the smallest partner, then every smaller one. The
    number of links never grows, and long chains shorten by halves. Each step groups
    with partial aggregation and joins on the node, so a node with very many links is
    split by adaptive execution. Steps are cut by reliable checkpoints. Links with a NULL
    end are ignored; a node linked with itself only is its own component.
    """
    start = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    nodes = start.select(F.col("u").alias("node")).union(start.select("v")).distinct()
    edges = materialize(start.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        smaller = _to_smallest(larger)
        edges = materialize(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smaller.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return (nodes.join(edges.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
