"""Hourly demand forecasts for all pickup zones at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import wall_micros, wall_time
from farebox.operators.traffic import HOUR
from farebox.sources.scratch import ensure_checkpoint_dir

WEEK_HOURS = 168


def zone_demand_forecast(
    cleaned: DataFrame,
    month: dt.date = dt.date(2022, 12, 1),
    hours: int = 744,
    history_start: dt.date = dt.date(2017, 1, 1),
    weeks: int = 52,
    decay: float = 0.95,
    city_trips: float = 50.0,
) -> DataFrame:
    """Trips per pickup zone and hour forecast from ``month`` on, next to what happened and last week's trips.

    An exponentially smoothed seasonal model: a zone's level and its pattern
    over the 168 hours of a week are weighted means over the last ``weeks``
    weeks, each week weighing ``decay`` of the next. Quiet zones have too few
    trips for a pattern of their own, so each zone's is mixed with the city's
    as if ``city_trips`` further trips had followed that. Only trips before
    ``month`` enter the forecast. Every zone with a trip in the history gets
    every hour; a null zone is left out.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    start = wall_micros(F.lit(dt.datetime.combine(month, dt.time())).cast("timestamp_ntz"))
    first = wall_micros(F.lit(dt.datetime.combine(history_start, dt.time())).cast("timestamp_ntz"))
    # Whole hours from the start of the month; the history's are negative and fold onto one week.
    moment = cleaned.where("pickup_location_id IS NOT NULL").select("pickup_location_id", wall_micros("tpep_pickup_datetime").alias("at"))
    placed = moment.where((F.col("at") >= first) & (F.col("at") < start + hours * HOUR)).select(
        "pickup_location_id", F.floor((F.col("at") - start) / HOUR).alias("step")
    )
    past = F.col("step") < 0
    age = F.expr(f"(-1 - step) div {WEEK_HOURS}")
    weight = F.when(past & (age < weeks), F.pow(F.lit(decay), age)).otherwise(0.0)
    # At most one row per zone and hour of the month or week, read several times below.
    cells = (
        placed.withColumns({"weight": weight, "last_week": past & (age == 0)})
        .groupBy("pickup_location_id", past.alias("past"), F.when(past, F.pmod("step", F.lit(WEEK_HOURS))).otherwise(F.col("step")).alias("hour"))
        .agg(F.sum("weight").alias("weighted"), F.count_if("last_week").alias("naive_trips"), F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    history = cells.where("past")
    zones = history.groupBy("pickup_location_id").agg(F.sum("weighted").alias("level"))
    city = history.groupBy(F.col("hour").alias("week_hour")).agg(F.sum("weighted").alias("city"))
    city = city.withColumn("share", F.coalesce(F.try_divide("city", F.lit(history.agg(F.sum("weighted")).first()[0])), F.lit(0.0)))
    own = history.select("pickup_location_id", F.col("hour").alias("week_hour"), "weighted", "naive_trips")
    actual = cells.where("NOT past").select("pickup_location_id", "hour", F.col("trips").alias("actual_trips"))

    all_hours = zones.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(hours - 1).cast("bigint")))).withColumn(
        "week_hour", F.col("hour") % WEEK_HOURS
    )
    joined = (
        all_hours.join(own, ["pickup_location_id", "week_hour"], "left")
        .join(city.select("week_hour", "share"), "week_hour", "left")
        .join(actual, ["pickup_location_id", "hour"], "left")
        .fillna(0)
    )
    pattern = (F.col("weighted") + city_trips * F.col("share")) / (F.col("level") + city_trips)
    weeks_weight = sum(decay**k for k in range(weeks))
    return joined.select(
        "pickup_location_id", wall_time(start + F.col("hour") * HOUR).alias("pickup_hour"), "actual_trips", "naive_trips",
        (F.col("level") / weeks_weight * pattern).alias("forecast_trips"),
    )
