"""Patterns in demand: overlapping and shareable trips, unusual weeks and lasting shifts.

Each ``name(spark, tables_dir)`` returns a DataFrame; ``NAME_SQL`` is a
plainer form of the same report in DuckDB SQL over the raw tables, used as a
test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import forecast, series, traffic
from farebox.plans.inputs import WITH_CLEANED, cleaned_trips


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of trips under way at once on each date: the taxis that demand keeps busy."""
    return traffic.peak_trips_under_way(cleaned_trips(spark, tables_dir))


PEAK_TRIPS_UNDER_WAY_SQL = (
    WITH_CLEANED
    + """, trips AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM cleaned WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
dated AS (
  SELECT unnest(generate_series(date_trunc('day', tpep_pickup_datetime), tpep_dropoff_datetime, INTERVAL 1 DAY)) AS day,
         tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM trips),
parts AS (SELECT day, greatest(pickup, day) AS starts, dropoff AS ends FROM dated WHERE dropoff > day),
changes AS (
  SELECT day, moment, sum(change) AS change
  FROM (SELECT day, starts AS moment, 1 AS change FROM parts
        UNION ALL SELECT day, ends, -1 FROM parts WHERE ends < day + INTERVAL 1 DAY) GROUP BY day, moment),
running AS (SELECT day, moment, sum(change) OVER (PARTITION BY day ORDER BY moment) AS under_way FROM changes)
SELECT CAST(day AS DATE) AS trip_date, CAST(under_way AS BIGINT) AS peak_trips, CAST(moment AS TIMESTAMP) AS peak_start
FROM running QUALIFY row_number() OVER (PARTITION BY day ORDER BY under_way DESC, moment) = 1"""
)


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and hour that could have shared a taxi with another on the same route."""
    return traffic.shareable_trips(cleaned_trips(spark, tables_dir))


SHAREABLE_TRIPS_SQL = (
    WITH_CLEANED
    + """, trips AS (
  SELECT row_number() OVER () AS trip, * FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM cleaned)),
shared AS (
  SELECT DISTINCT a.trip FROM trips a JOIN trips b
    ON a.pickup_location_id = b.pickup_location_id AND a.dropoff_location_id = b.dropoff_location_id AND a.trip <> b.trip
   AND b.tpep_pickup_datetime BETWEEN a.tpep_pickup_datetime - INTERVAL 300 SECOND AND a.tpep_pickup_datetime + INTERVAL 300 SECOND
   AND a.passenger_count + b.passenger_count <= 4)
SELECT pickup_location_id, hour, count(*) AS trips, count(s.trip) AS shareable_trips
FROM trips LEFT JOIN shared s USING (trip) GROUP BY pickup_location_id, hour"""
)


def zone_hour_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones and hours of day ranked by how far one week's trips depart from the median of the other weeks."""
    return series.zone_hour_anomalies(cleaned_trips(spark, tables_dir))


ZONE_HOUR_ANOMALIES_SQL = (
    WITH_CLEANED
    + """, weekly AS (
  SELECT pickup_location_id, hour, date_diff('day', DATE '2017-01-01', CAST(tpep_pickup_datetime AS DATE)) // 7 AS week,
         count(*) AS trips
  FROM cleaned WHERE tpep_pickup_datetime >= '2017-01-01' AND tpep_pickup_datetime < '2023-01-01' GROUP BY ALL),
every_week AS (
  SELECT c.pickup_location_id, c.hour, w.week, coalesce(k.trips, 0) AS trips
  FROM (SELECT DISTINCT pickup_location_id, hour FROM weekly) c CROSS JOIN range(313) w(week)
  LEFT JOIN weekly k ON k.pickup_location_id IS NOT DISTINCT FROM c.pickup_location_id AND k.hour = c.hour AND k.week = w.week),
others AS (
  SELECT *, median(trips) OVER (PARTITION BY pickup_location_id, hour
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS middle FROM every_week),
largest AS (
  SELECT * FROM others
  QUALIFY row_number() OVER (PARTITION BY pickup_location_id, hour ORDER BY abs(trips - middle) DESC, week) = 1)
SELECT CAST(row_number() OVER (ORDER BY abs(trips - middle) DESC, pickup_location_id NULLS LAST, hour) AS INTEGER) AS rank,
       pickup_location_id, hour, CAST(DATE '2017-01-01' + CAST(7 * week AS INTEGER) AS DATE) AS week_start, trips,
       middle AS median_other_weeks, trips - middle AS departure
FROM largest"""
)


def demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates at which each pickup zone's daily demand shifted lastingly, and its level between them."""
    return series.demand_change_points(cleaned_trips(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of December 2022 as forecast from all earlier trips."""
    return forecast.zone_demand_forecast(cleaned_trips(spark, tables_dir))
