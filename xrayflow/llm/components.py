"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrayflow.llm.staging import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node of its neighbourhood."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(smallest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its
    smallest node. Nulls and self-links are ignored. Every step is written to the shared
    checkpoint folder, so a lost executor repeats one step, not the whole chain."""
    edges = store(links.where("a <> b").select("a", "b").distinct(), name)
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = store(_small_star(_large_star(edges)).distinct(), name)
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
