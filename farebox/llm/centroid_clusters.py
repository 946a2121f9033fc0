"""Exact centroid clustering with bounds from the centroids' history.

Every vector keeps its distances to all centroids from the round that last
measured them. Since then a centroid has moved by the norm of its total
displacement, which its history gives and which is never more than the sum of
its single moves. If the bounds loosened by that much still prove the nearest
centroid, the vector stays where it is; otherwise it is measured anew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.scratch import scratch_dir

# Components up to this size keep every squared distance of 64 of them within 64 bits.
LARGEST = 1 << 27
# Bounds are compared in floating point, so a vector stays only if they differ by more than rounding can.
MARGIN = 1e-9

STATE_SCHEMA = "point array<int>, cluster int, moved_from int, measured int, distances array<long>"


def _drop_round(spark: SparkSession, folder: str) -> None:
    """Remove the state of a round that this run wrote and no longer needs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every centroid, as integers."""
    largest = float(max(np.abs(points).max(initial=1), np.abs(centroids).max(initial=1)))
    if 4 * largest * largest * points.shape[1] < 2**53:  # floating point holds all sums exactly
        p, c = points.astype(np.float64), centroids.astype(np.float64)
        return ((p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(1) for c in centroids.astype(np.int64)], axis=1)


def assign(points: np.ndarray, cluster: np.ndarray, measured: np.ndarray, distances: np.ndarray, history: np.ndarray):
    """Assign points to the nearest of the last centroids in ``history`` (rounds x centroids x components).

    ``measured`` is the round of each point's ``distances``, -1 if there are
    none. Returns clusters, rounds and distances after the assignment. Equally
    near centroids go to the smaller number.
    """
    last = len(history) - 1
    moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(2))[np.maximum(measured, 0)]
    kept = np.sqrt(distances.astype(np.float64))
    own = np.arange(len(points)), np.maximum(cluster, 0)
    nearest_other = kept - moved
    nearest_other[own] = np.inf
    proven = (kept + moved)[own] * (1 + MARGIN) + MARGIN < nearest_other.min(1) * (1 - MARGIN)
    again = (measured < 0) | ~proven
    cluster, measured, distances = cluster.copy(), measured.copy(), distances.copy()
    distances[again] = squared_distances(points[again], history[-1])
    cluster[again] = distances[again].argmin(1)
    measured[again] = last
    return cluster, measured, distances


def _assign_all(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The state after assigning every vector to the nearest of the last centroids."""
    id_type = state.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            points = _matrix(batch.column("point"), centroids.shape[2]).astype(np.int64)
            before = batch.column("cluster").to_numpy()
            measured = batch.column("measured").to_numpy()
            distances = _matrix(batch.column("distances"), centroids.shape[1])
            cluster, measured, distances = assign(points, before, measured, distances, centroids)
            ends = pa.array(np.arange(0, distances.size + 1, distances.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("point"), pa.array(cluster), pa.array(before), pa.array(measured),
                 pa.ListArray.from_arrays(ends, pa.array(distances.ravel()))],
                ["id", "point", "cluster", "moved_from", "measured", "distances"],
            )

    return state.mapInArrow(run, f"id {id_type}, {STATE_SCHEMA}")


def _moved_sums(state: DataFrame, width: int) -> DataFrame:
    """By cluster, what the vectors that changed place add to its component sums (``pos`` < width) and count."""

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            points = _matrix(batch.column("point"), width).astype(np.int64)
            counted = np.column_stack([points, np.ones(len(points), np.int64)])
            for name, sign in (("cluster", 1), ("moved_from", -1)):
                clusters = batch.column(name).to_numpy()
                for c in np.unique(clusters[clusters >= 0]).tolist():
                    sums[c] = sums.get(c, 0) + sign * counted[clusters == c].sum(0)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums.keys(), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))],
                ["cluster", "sums"],
            )

    moved = state.where("cluster <> moved_from").select("point", "cluster", "moved_from")
    parts = moved.mapInArrow(run, "cluster int, sums array<long>")
    return parts.select("cluster", F.posexplode("sums").alias("pos", "part")).groupBy("cluster", "pos").agg(F.sum("part").alias("total"))


def _whole(vector_column: str, width: int, scale: int) -> Column:
    """The vector in whole steps of 1/scale; null unless it has ``width`` finite components."""
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.floor(x * scale))
    small = F.forall(vector, lambda x: F.abs(x * scale) < LARGEST)
    checked = F.when(small, steps.cast("array<int>")).otherwise(F.raise_error(F.lit("a vector is too large for exact distances")))
    return F.when((F.size(vector_column) == width) & finite, checked)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    width: int = 64,
    scale: int = 1024,
    seed: str = "3",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Lloyd's clustering in exact integers, the same on every run and cluster.

    A component x becomes floor(scale * x). The vectors whose ``seed:id`` has
    the smallest SHA-256 are the first centroids. Each round assigns every
    vector to its nearest centroid and moves each centroid to the floor of its
    vectors' mean; then vectors are assigned once more. Columns: the
    identifier, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid``.

    Vectors that are null, of another width, or with a null or non-finite
    component are left out. Equal vectors and repeated identifiers count each;
    vectors without an identifier become first centroids last. With fewer
    vectors than clusters there are fewer clusters; an empty table gives no
    rows. Components of 2^27 / scale or more are refused. Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col(id_column).alias("id"), _whole(vector_column, width, scale).alias("point")).where("point IS NOT NULL")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()
    history = np.array([r.point for r in first], dtype=np.int64).reshape(1, len(first), width)
    state = points.selectExpr("*", "-1 AS cluster", "-1 AS moved_from", "-1 AS measured", f"array_repeat(0L, {len(first)}) AS distances")
    folder = scratch_dir(spark, "clusters")
    totals = np.zeros((len(first), width + 1), dtype=np.int64)
    for number in range(rounds if first else 0):
        # Each round reads what the last one wrote, so a lost executor costs one round at most.
        _assign_all(state, history).write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        for row in _moved_sums(state, width).collect():
            totals[row.cluster, row.pos] += row.total
        means = totals[:, :width] // np.maximum(totals[:, width:], 1)
        history = np.concatenate([history, np.where(totals[:, width:] > 0, means, history[-1])[None]])
        if number:
            _drop_round(spark, f"{folder}/{number - 1}")
    if first:
        _assign_all(state, history).write.parquet(f"{folder}/last")
        state = spark.read.parquet(f"{folder}/last")

    centroid = F.get(F.lit(history[-1].tolist() or [[]]).cast("array<array<long>>"), "cluster")
    distance = F.aggregate(F.zip_with("point", centroid, lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda a, b: a + b)
    found = state.select(F.col("id").alias(id_column), "cluster", distance.alias("distance"), centroid.alias("centroid"))
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    by_cluster = F.lit([inertia.get(c, 0) for c in range(max(len(first), 1))]).cast("array<long>")
    return found.select(
        id_column, "cluster", "distance", F.get(by_cluster, "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid",
    )
