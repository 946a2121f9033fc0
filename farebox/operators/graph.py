"""PageRank over the zone-to-zone trip flow graph.

The trips collapse into a weighted edge list first (one partial aggregation
over all trips); the iterations then run on that edge list, whose size is
bounded by the zone id domain, never by the number of trips. Each iteration
is a join of the edges with the current ranks and a sum per target node;
the per-node frames are small and materialized, so Spark's size-based join
selection (with run-time sizes under adaptive execution) broadcasts them
without a separate job. Lineage is cut with reliable checkpoints in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.scratch import ensure_checkpoint_dir


def trip_edges(trips: DataFrame, src: str = "pickup_location_id", dst: str = "dropoff_location_id") -> DataFrame:
    """(src, dst, weight) trip counts, self-loops kept, trips with a null id dropped."""
    valid = trips.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return valid.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def trip_nodes(trips: DataFrame, src: str = "pickup_location_id", dst: str = "dropoff_location_id") -> DataFrame:
    """Every non-null id appearing as pickup or drop-off."""
    ids = trips.select(F.col(src).alias("node")).union(trips.select(F.col(dst).alias("node")))
    return ids.where(F.col("node").isNotNull()).distinct()


def flow_graph(
    trips: DataFrame, src: str = "pickup_location_id", dst: str = "dropoff_location_id"
) -> tuple[DataFrame, DataFrame]:
    """(edges, nodes) of the trip flow graph from a single scan of ``trips``.

    Trips are counted per (pickup, drop-off) pair, nulls included, and that
    small table is checkpointed; edges are its pairs without a null id and
    nodes every non-null id in it.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    pairs = trips.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    ).checkpoint()
    edges = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ids = pairs.select(F.col("src").alias("node")).union(pairs.select(F.col("dst").alias("node")))
    return edges, ids.where(F.col("node").isNotNull()).distinct()


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    relative_accuracy: float = 1e-7,
    max_iterations: int = 1000,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Weighted PageRank: (node, rank), ranks summing to 1.

    rank(v) = (1 - d) / N + d * (sum over u -> v of rank(u) * w(u, v) / out(u)
    + mass of nodes without out-edges / N).

    The iteration is a contraction with factor d in L1, so once the L1
    change between two iterates is below delta every rank is within
    delta * d / (1 - d) of the fixed point; every rank is at least
    (1 - d) / N. Iteration stops when that bound guarantees
    ``relative_accuracy`` for every node; if ``max_iterations`` are not
    enough for it, an error is raised.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    node_table = (
        nodes.join(out_weight.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.col("out_w").isNull().alias("dangling"))
        .checkpoint()
    )
    n = node_table.count()
    if n == 0:
        return node_table.select("node", F.lit(0.0).alias("rank"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint()
    )
    tolerance = relative_accuracy * (1.0 - damping) ** 2 / (damping * n)

    ranks = node_table.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = float(ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0)
    held: list[DataFrame] = []
    for i in range(max_iterations):
        current = ranks.select(F.col("node").alias("src"), "rank")
        contrib = (
            transitions.join(current, "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            .withColumnRenamed("dst", "node")
        )
        spread = (1.0 - damping) / n + damping * dangling_mass / n
        new = node_table.join(contrib, "node", "left").select(
            "node", "dangling", (F.lit(spread) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")
        )
        if (i + 1) % checkpoint_every == 0:
            new = new.checkpoint()
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.join(ranks.select("node", F.col("rank").alias("old")), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling_mass"),
        ).first()
        # Unpersisting a frame makes Spark rebuild every cache built on it,
        # so the block's frames are released together once a checkpoint has
        # cut the lineage.
        if (i + 1) % checkpoint_every == 0:
            for frame in held:
                frame.unpersist()
            held = []
        else:
            held.append(new)
        ranks = new
        dangling_mass = float(stats["dangling_mass"] or 0.0)
        if float(stats["delta"]) < tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not reach the accuracy asked for within {max_iterations} iterations")
    if held:
        ranks = ranks.checkpoint()
        for frame in held:
            frame.unpersist()
    return ranks.select("node", "rank")
