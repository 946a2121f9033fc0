"""Clustering with bounds equals plain Lloyd rounds in Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from farebox.llm import centroid_clusters


def plain_clusters(rows, clusters, rounds, width, scale, seed):
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    drawn = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        placed = [nearest(v) for _, v in kept]
        for c in range(len(centroids)):
            own = [v for (_, v), p in zip(kept, placed) if p == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, c := nearest(v), apart(v, centroids[c]), c) for i, v in kept]
    inertia = [sum(d for _, p, d, _ in found if p == c) for c in range(len(centroids))]
    return sorted(((i, p, d, inertia[p], sum(inertia), centroids[p]) for i, p, d, _ in found), key=str)


def made_up_vectors(n, width, spread=1.0):
    rng = random.Random(17)
    centres = [[rng.gauss(0, spread) for _ in range(width)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.6) for x in rng.choice(centres)]) for i in range(n)]
    return rows + [(n, None), (n + 1, [0.5] * (width - 1)), (n + 2, [None] + [0.5] * (width - 1)), (n + 3, [float("nan")] * width),
                   (n + 4, [float("inf")] * width), (None, [0.25] * width), (7, rows[7][1])] + [(n + 9 + k, [0.125] * width) for k in range(40)]


@pytest.mark.parametrize("n, clusters, spread", [(300, 8, 1.0), (9, 60, 1.0), (200, 4, 20000.0)])
def test_equals_plain_rounds(spark, n, clusters, spread):
    rows = made_up_vectors(n, 6, spread)
    table = spark.createDataFrame([(*r, "other") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    found = centroid_clusters.cluster_vectors(table, clusters=clusters, rounds=5, width=6, scale=1000, seed="t")
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_clusters(rows, clusters, 5, 6, 1000, "t")


def test_bounds_save_measurements():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (1, 8, 16))
    points = centroids[0][rng.integers(0, 8, 5000)] + rng.integers(-50, 50, (5000, 16))
    start = np.full(5000, -1), np.full(5000, -1), np.zeros((5000, 8), np.int64)
    state = centroid_clusters.assign(points, *start, centroids)
    history = np.concatenate([centroids, centroids + 3])
    cluster, measured, _ = centroid_clusters.assign(points, *state, history)
    assert (measured == 0).mean() > 0.99
    assert (cluster == centroid_clusters.squared_distances(points, history[-1]).argmin(1)).all()


def test_empty_table_and_large_components(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroid_clusters.cluster_vectors(empty).count() == 0
    with pytest.raises(Exception, match="too large"):
        centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], empty.schema)).collect()
