"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.scratch import ensure_checkpoint_dir


def _towards_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them (or the node itself)."""
    both = edges.union(edges.select("b", "a")) if only_larger else edges
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(smallest, "a")
    if only_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest.select("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) -> (node, component), the component being its smallest node.

    Every node of every edge appears once; self-links are ignored apart from
    naming their node. Neighbours are linked to ever smaller nodes until
    nothing changes, which takes a few rounds even for long chains. Each round
    is checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    order = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    current, before = order(edges).checkpoint(), None
    while True:
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        larger = order(_towards_smallest(current, only_larger=True))
        current = order(_towards_smallest(larger, only_larger=False)).checkpoint()
    return nodes.join(current.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
