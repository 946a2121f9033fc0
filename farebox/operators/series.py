"""Demand over time by pickup zone: unusual weeks and lasting shifts.

Trips are counted first, which leaves one number per zone and day (or hour of
a week). Everything after that works on those counts, whose number depends on
the zones and the calendar, not on the trips.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_DAY = dt.date(2017, 1, 1)
LAST_DAY = dt.date(2022, 12, 31)


def _day_number(first_day: dt.date) -> Column:
    return F.datediff(F.col("tpep_pickup_datetime").cast("date"), F.lit(first_day))


def _in_days(cleaned: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Trips picked up on the given days, with the ``day`` number of their pickup (0: first)."""
    start, end = (F.lit(dt.datetime.combine(first_day + dt.timedelta(n), dt.time())).cast("timestamp_ntz") for n in (0, days))
    picked_up = F.col("tpep_pickup_datetime")
    return cleaned.where((picked_up >= start) & (picked_up < end)).withColumn("day", _day_number(first_day))


def zone_hour_anomalies(cleaned: DataFrame, first_day: dt.date = FIRST_DAY, weeks: int = 313) -> DataFrame:
    """Each zone and hour's week whose trips depart most from the median of its other weeks.

    Weeks without trips count as 0. Leaving one value out of a sorted list
    moves its middle by one place at most, so every week's median of the
    others comes from one sorted list of the cell's weekly counts.
    """
    weekly = (
        _in_days(cleaned, first_day, 7 * weeks)
        .groupBy("pickup_location_id", "hour", F.expr("CAST(day div 7 AS INT)").alias("week"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    cells = weekly.groupBy("pickup_location_id", "hour").agg(F.collect_list(F.struct("week", "trips")).alias("seen"))
    empty = F.array_except(F.sequence(F.lit(0), F.lit(weeks - 1)), F.col("seen.week"))
    first_empty = F.transform(F.slice(F.array_sort(empty), 1, 1), lambda w: F.struct(w.alias("week"), F.lit(0).cast("bigint").alias("trips")))
    cells = cells.withColumns({
        "ordered": F.array_sort(F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.size(empty)), F.col("seen.trips"))),
        "candidates": F.concat("seen", first_empty),
    })

    def without(value: Column, place: int) -> Column:
        """The value at ``place`` (0: first) of the ordered counts after one ``value`` is taken out."""
        here = F.get("ordered", F.lit(place))
        return F.when(here < value, here).otherwise(F.get("ordered", F.lit(place + 1)))

    def departure(week: Column) -> Column:
        median = (without(week["trips"], (weeks - 2) // 2) + without(week["trips"], (weeks - 1) // 2)) / 2.0
        apart = week["trips"] - median
        return F.struct(F.abs(apart).alias("size"), (-week["week"]).alias("earlier"), apart.alias("departure"),
                        median.alias("median"), week["trips"].alias("trips"))

    largest = cells.select("pickup_location_id", "hour", F.array_max(F.transform("candidates", departure)).alias("top"))
    # One row per zone and hour of day: few enough to be ranked together.
    order = Window.orderBy(F.desc("top.size"), F.asc_nulls_last("pickup_location_id"), "hour")
    return largest.select(
        F.row_number().over(order).alias("rank"), "pickup_location_id", "hour",
        F.date_add(F.lit(first_day), -7 * F.col("top.earlier")).alias("week_start"),
        "top.trips", F.col("top.median").alias("median_other_weeks"), "top.departure",
    )


def best_division(counts: np.ndarray, shortest: int, cut_cost: float, tolerance: float = 1e-6) -> list[int]:
    """First positions of the stretches that divide ``counts`` at least cost.

    A stretch of L values with sum S costs 2 S ln(L / S). Of divisions that
    cost equally much, the one with the fewest and then the earliest cuts
    wins. Works from the end: what follows a cut doesn't depend on what is
    before it.
    """
    n = len(counts)
    sums = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.full(n + 1, n)
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        total = sums[ends] - sums[start]
        own = 2 * total * np.log((ends - start) / np.maximum(total, 1))
        whole = own + np.where(ends < n, cut_cost + cost[ends], 0.0)
        parts = np.where(ends < n, 1 + cuts[ends], 0)
        equal = np.flatnonzero(whole <= whole.min() + tolerance)
        chosen = equal[parts[equal].argmin()]
        cost[start], cuts[start], following[start] = whole[chosen], parts[chosen], ends[chosen]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def demand_change_points(
    cleaned: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY, shortest: int = 28
) -> DataFrame:
    """Stretches of steady daily demand of each pickup zone (see :func:`best_division`).

    Each cut costs 2 ln(days). One task divides a zone's series, which has
    one number per day however many trips there are.
    """
    days = (last_day - first_day).days + 1
    daily = _in_days(cleaned, first_day, days).groupBy("pickup_location_id", "day").agg(F.count(F.lit(1)).alias("trips"))
    cut_cost = 2 * float(np.log(days))

    def divide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, dtype=np.int64)
        counts[rows["day"]] = rows["trips"]
        starts = best_division(counts, shortest, cut_cost)
        ends = [*starts[1:], days]
        return pd.DataFrame({
            "pickup_location_id": pd.array([key[0]] * len(starts), dtype="Int16"),
            "first": starts, "last": [e - 1 for e in ends], "trips": [int(counts[a:b].sum()) for a, b in zip(starts, ends)],
        })

    # Few counts would otherwise meet in one task, though dividing a series takes a while.
    spread = daily.repartition(4 * daily.sparkSession.sparkContext.defaultParallelism, "pickup_location_id")
    stretches = spread.groupBy("pickup_location_id").applyInPandas(divide, "pickup_location_id smallint, first int, last int, trips bigint")
    return stretches.select(
        "pickup_location_id", F.date_add(F.lit(first_day), F.col("first")).alias("start_date"),
        F.date_add(F.lit(first_day), F.col("last")).alias("end_date"), "trips",
        (F.col("trips") / (F.col("last") - F.col("first") + 1)).alias("daily_mean"),
    )
