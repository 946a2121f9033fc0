"""Queries whose answer is approximate, random or learned, checked against
exact brute-force values and their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farebox.plans import analytics, demand
from farebox.plans.inputs import WITH_CLEANED, WITH_ZONED


def test_approx_distinct_routes_within_five_percent(spark, duck, tables_dir):
    got = {(r.year, r.month): (r.trips, r.approx_routes) for r in demand.approx_distinct_routes(spark, tables_dir).collect()}
    exact = duck.execute(
        WITH_CLEANED
        + """SELECT year, month, count(*),
                  count(DISTINCT CASE WHEN pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
                                      THEN (pickup_location_id, dropoff_location_id) END)
           FROM cleaned GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for year, month, trips, routes in exact:
        g_trips, g_routes = got[(year, month)]
        assert g_trips == trips
        assert abs(g_routes - routes) <= 0.05 * routes


def test_approx_duration_quantiles_rank_error(spark, duck, tables_dir):
    rows = demand.approx_duration_quantiles(spark, tables_dir).collect()
    durations = {}
    for b, d in duck.execute(WITH_ZONED + "SELECT pickup_borough, trip_duration_in_minutes FROM zoned").fetchall():
        durations.setdefault(b, []).append(d)
    assert {r.pickup_borough for r in rows} == set(durations)
    for r in rows:
        values = np.sort(np.array(durations[r.pickup_borough]))
        n = len(values)
        assert r.trips == n
        assert values[0] <= r.p50 <= r.p90 <= r.p99 <= values[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_borough_pair_quantiles_rank_error(spark, duck, tables_dir):
    rows = demand.borough_pair_duration_quantiles(spark, tables_dir).collect()
    durations = {}
    for pb, db, d in duck.execute(
        WITH_ZONED + "SELECT pickup_borough, dropoff_borough, trip_duration_in_minutes FROM zoned"
    ).fetchall():
        durations.setdefault((pb, db), []).append(d)
    assert {(r.pickup_borough, r.dropoff_borough) for r in rows} == set(durations)
    for r in rows:
        values = np.sort(np.array(durations[(r.pickup_borough, r.dropoff_borough)]))
        n = len(values)
        assert r.trips == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo - 0.01 * n <= math.ceil(q * n) <= hi + 0.01 * n


def test_approx_top_pickup_zones(spark, duck, tables_dir):
    rows = demand.approx_top_pickup_zones(spark, tables_dir).collect()
    exact = dict(duck.execute(WITH_CLEANED + "SELECT pickup_location_id, count(*) FROM cleaned GROUP BY ALL").fetchall())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) <= 10
    reported = {r.pickup_location_id for r in rows}
    for r in rows:
        assert abs(r.approx_trips - exact[r.pickup_location_id]) <= 0.01 * exact[r.pickup_location_id]
        assert exact[r.pickup_location_id] >= 0.98 * tenth
    for zone, n in exact.items():
        if n > 1.02 * tenth:
            assert zone in reported


def test_sample_trips_by_borough_laws(spark, duck, tables_dir):
    sample = demand.sample_trips_by_borough(spark, tables_dir).collect()
    zoned = duck.execute(
        WITH_ZONED
        + """SELECT pickup_borough, pickup_location_id, dropoff_location_id, tpep_pickup_datetime,
                  trip_distance, total_amount FROM zoned"""
    ).fetchall()
    population = {}
    per_borough = {}
    for row in zoned:
        population[row] = population.get(row, 0) + 1
        per_borough[row[0]] = per_borough.get(row[0], 0) + 1
    drawn = {}
    for r in sample:
        key = tuple(r)
        drawn[key] = drawn.get(key, 0) + 1
    for key, k in drawn.items():
        assert k <= population.get(key, 0)
    for borough, n in per_borough.items():
        k = sum(v for key, v in drawn.items() if key[0] == borough)
        assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1


def _power_iteration(edges, nodes, d=0.85):
    index = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(index)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[index[u], index[v]] += c
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    return {v: rank[i] for v, i in index.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zone_pagerank_matches_power_iteration(spark, folder):
    import os

    import duckdb

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    duck = duckdb.connect()
    for t in ("trip_records", "trip_records_legacy", "taxi_zones"):
        duck.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    got = {r.location_id: r.rank for r in analytics.zone_pagerank(spark, tables_dir).collect()}
    edges = duck.execute(
        WITH_CLEANED
        + """SELECT pickup_location_id, dropoff_location_id, count(*) FROM cleaned
           WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    nodes = {r[0] for r in duck.execute(
        WITH_CLEANED
        + """SELECT pickup_location_id FROM cleaned WHERE pickup_location_id IS NOT NULL
           UNION SELECT dropoff_location_id FROM cleaned WHERE dropoff_location_id IS NOT NULL"""
    ).fetchall()}
    expected = _power_iteration(edges, nodes)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in expected.items():
        assert abs(got[v] - r) <= 1e-6 * r


@pytest.mark.parametrize("query,label", [(analytics.fare_model, "fare_amount"),
                                         (analytics.trip_duration_model, "trip_duration_in_minutes")])
def test_model_beats_mean_baseline(spark, duck, tables_dir, query, label):
    row = query(spark, tables_dir).collect()
    assert len(row) == 1
    r = row[0]
    train, test = duck.execute(
        WITH_CLEANED
        + f"""SELECT count(*) FILTER (WHERE year BETWEEN 2017 AND 2021), count(*) FILTER (WHERE year = 2022)
           FROM cleaned WHERE {label} IS NOT NULL AND NOT isnan({label})"""
    ).fetchone()
    assert (r.train_rows, r.test_rows) == (train, test)
    assert 0 < r.mae <= r.rmse < r.baseline_rmse
