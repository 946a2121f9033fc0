"""The forecast equals a plain NumPy version, beats last week's trips and sees no later trip."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators.forecast import zone_demand_forecast
from farebox.plans.inputs import cleaned_trips


@pytest.fixture(scope="module")
def trips(spark, tables_dir):
    return cleaned_trips(spark, tables_dir).select("pickup_location_id", "tpep_pickup_datetime").persist()


def plain_forecast(rows, month, weeks=52, decay=0.95, city_trips=50.0):
    start = dt.datetime.combine(month, dt.time())
    past = [(z, int((start - at).total_seconds() - 1e-6) // 3600) for z, at in rows if z is not None and dt.datetime(2017, 1, 1) <= at < start]
    zones = sorted({z for z, _ in past})
    weighted = np.zeros((len(zones), 168))
    for zone, back in past:
        if back // 168 < weeks:
            weighted[zones.index(zone), -1 - back % 168] += decay ** (back // 168)
    level = weighted.sum(1, keepdims=True)
    pattern = (weighted + city_trips * weighted.sum(0) / weighted.sum()) / (level + city_trips)
    return zones, level * pattern / sum(decay**k for k in range(weeks))


@pytest.mark.parametrize("month", [dt.date(2022, 12, 1), dt.date(2022, 7, 1), dt.date(2019, 3, 1)])
def test_beats_last_week(trips, month):
    found = zone_demand_forecast(trips, month).collect()
    error = lambda name: sum((r[name] - r.actual_trips) ** 2 for r in found)
    assert error("forecast_trips") < 0.8 * error("naive_trips")
    zones, expected = plain_forecast([tuple(r) for r in trips.collect()], month)
    assert len(found) == 744 * len(zones)
    start = dt.datetime.combine(month, dt.time())
    for r in found[::7]:
        hour = int((r.pickup_hour - start).total_seconds()) // 3600
        assert r.forecast_trips == pytest.approx(expected[zones.index(r.pickup_location_id), hour % 168])


def test_later_trips_dont_matter(trips):
    start = F.lit("2022-12-01").cast("timestamp_ntz")
    forecasts = [
        {(r.pickup_location_id, r.pickup_hour): r.forecast_trips for r in zone_demand_forecast(t).collect()}
        for t in (trips, trips.where(F.col("tpep_pickup_datetime") < start))
    ]
    assert forecasts[0] == pytest.approx(forecasts[1])
