"""Overlapping, shareable, unusual and shifting demand against plain versions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from farebox.operators import reversals, series, traffic
from farebox.plans import patterns
from farebox.plans.inputs import canonical_trips
from farebox.schemas import CANONICAL_SCHEMA
from tests.compare import rows_equal, spark_rows
from tests.conftest import data_dir
from tests.test_oracles import _odd_duck

CASES = [
    (patterns.peak_trips_under_way, patterns.PEAK_TRIPS_UNDER_WAY_SQL),
    (patterns.shareable_trips, patterns.SHAREABLE_TRIPS_SQL),
    (patterns.zone_hour_anomalies, patterns.ZONE_HOUR_ANOMALIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_plain_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    cursor = _odd_duck(folder).execute(sql)
    found = query(spark, folder)
    assert found.columns == [d[0] for d in cursor.description]
    rows_equal(spark_rows(found), cursor.fetchall())


def cheapest_by_full_search(counts, shortest, cut_cost):
    """Every division into stretches of ``shortest`` or more, compared one by one."""

    def divisions(start):
        yield [start]
        for cut in range(start + shortest, len(counts) - shortest + 1):
            yield from ([start, *rest] for rest in divisions(cut))

    def cost(starts):
        parts = [counts[a:b] for a, b in zip(starts, [*starts[1:], len(counts)])]
        return sum(2 * sum(p) * np.log(len(p) / sum(p)) if sum(p) else 0 for p in parts) + cut_cost * (len(parts) - 1)

    return min(divisions(0), key=lambda s: (round(cost(s), 6), len(s), s))


def test_best_division_equals_full_search():
    rng = np.random.default_rng(4)
    for _ in range(60):
        levels = np.repeat(rng.choice([0, 1, 3, 9], 5), rng.integers(2, 5, 5))
        counts = rng.poisson(levels) if rng.random() < 0.7 else levels
        assert series.best_division(counts, 3, 2.5) == cheapest_by_full_search(counts.tolist(), 3, 2.5), counts


def test_change_points_cover_every_day(spark, tables_dir):
    rows = patterns.demand_change_points(spark, tables_dir).orderBy("pickup_location_id", "start_date").collect()
    by_zone = {}
    for r in rows:
        by_zone.setdefault(r.pickup_location_id, []).append(r)
    for stretches in by_zone.values():
        assert stretches[0].start_date == series.FIRST_DAY and stretches[-1].end_date == series.LAST_DAY
        assert all(b.start_date == a.end_date + dt.timedelta(1) for a, b in zip(stretches, stretches[1:]))
    # The busiest zone lost most of its trips in spring 2020.
    busiest = max(by_zone.values(), key=lambda s: sum(r.trips for r in s))
    assert any(dt.date(2020, 2, 15) <= r.start_date <= dt.date(2020, 5, 1) for r in busiest)


def test_reversals_pair_one_to_one(spark, work_dir):
    at = dt.datetime(2020, 1, 1, 8)
    # Made-up charges: (vendor, zone, total), some taken back more often than charged.
    charges = [(1, 5, 10.0), (1, 5, 10.0), (1, 5, -10.0), (2, 5, -10.0), (2, None, 7.5), (2, None, -7.5), (2, None, -7.5), (1, 5, 0.0),
               (1, 5, float("nan")), (1, 5, None), (1, 5, -0.0), (1, 5, 10.01)]
    blank = {f: None for f in CANONICAL_SCHEMA.fieldNames()}
    rows = [blank | {"vendor_id": v, "pickup_location_id": z, "total_amount": t, "tpep_pickup_datetime": at} for v, z, t in charges]
    trips = spark.createDataFrame([tuple(r.values()) for r in rows], CANONICAL_SCHEMA)
    standing, pairs = reversals.split_reversals(trips, f"{work_dir}/charges")
    left = [(r.vendor_id, r.pickup_location_id, r.total_amount) for r in standing.collect()]
    rows_equal(left, [charges[0], charges[3], charges[5], *charges[7:]])
    assert sorted((r.vendor_id, r.pair, r.total_amount) for r in pairs.collect()) == [(1, 1, -10.0), (1, 1, 10.0), (2, 1, -7.5), (2, 1, 7.5)]


def test_sharing_across_midnight(spark, tables_dir):
    template = canonical_trips(spark, tables_dir).limit(1).collect()[0].asDict()
    # Made-up pickups around midnight with 1 to 4 passengers; the last is alone on its route.
    pickups = [("23:58:00", 1, 3, 9), ("00:03:00", 2, 3, 9), ("00:08:01", 1, 2, 9), ("23:59:00", 1, 4, 9), ("23:59:00", 1, 1, 8)]
    rows = []
    for clock, day, passengers, dropoff in pickups:
        at = dt.datetime.fromisoformat(f"2021-05-0{day}T{clock}")
        rows.append(tuple((template | {"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at, "passenger_count": passengers,
                                       "pickup_location_id": 7, "dropoff_location_id": dropoff}).values()))
    rows.append(tuple((dict(zip(template, rows[1])) | {"passenger_count": 1, "tip_amount": 9.0}).values()))
    trips = spark.createDataFrame(rows, CANONICAL_SCHEMA).selectExpr("*", "CAST(hour(tpep_pickup_datetime) AS TINYINT) AS hour")
    found = {r.hour: (r.trips, r.shareable_trips) for r in traffic.shareable_trips(trips).collect()}
    assert found == {23: (3, 1), 0: (3, 2)}
