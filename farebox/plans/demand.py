"""Demand reports over cleaned and zoned trips, one function per report.

Each ``name(spark, tables_dir)`` returns a lazy DataFrame; ``NAME_SQL`` is
the same report in DuckDB SQL over the raw tables, used as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import approx as approx_ops
from farebox.operators import demand as ops
from farebox.operators import reports
from farebox.plans.inputs import (
    WITH_CLEANED,
    WITH_ZONED,
    cleaned_trips,
    zoned_trips,
)

PAYMENT_LABEL_SQL = """CASE WHEN payment_type IS NULL THEN NULL
    WHEN payment_type = 1 THEN 'Credit Card' WHEN payment_type = 2 THEN 'Cash'
    WHEN payment_type = 3 THEN 'No Charge' WHEN payment_type = 4 THEN 'Dispute'
    WHEN payment_type = 5 THEN 'Unknown' WHEN payment_type = 6 THEN 'Voided Trip'
    ELSE 'None' END"""

DAY_TYPE_SQL = "CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END"


# --- the four reports of the analysis job -----------------------------------


def trips_by_hour_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend trips per pickup hour, scaled by the distinct hours of all trips."""
    return reports.trips_by_hour(cleaned_trips(spark, tables_dir), on_weekends=True)


def trips_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday trips per pickup hour, scaled by the distinct hours of all trips."""
    return reports.trips_by_hour(cleaned_trips(spark, tables_dir), on_weekends=False)


_HOUR_SQL = (
    WITH_CLEANED
    + """SELECT hour, total_trips, round(total_trips / n_keys) AS avg_trips
FROM (SELECT hour, count(*) FILTER (WHERE is_weekend = {flag}) AS total_trips,
             count(*) OVER () AS n_keys
      FROM cleaned GROUP BY hour)
WHERE total_trips > 0"""
)
TRIPS_BY_HOUR_WEEKEND_SQL = _HOUR_SQL.format(flag="true")
TRIPS_BY_HOUR_WEEKDAY_SQL = _HOUR_SQL.format(flag="false")


def trips_by_borough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoned trips per pickup borough and month, scaled by the distinct boroughs."""
    return reports.trips_by_borough_month(zoned_trips(spark, tables_dir))


TRIPS_BY_BOROUGH_MONTH_SQL = (
    WITH_ZONED
    + """SELECT pickup_borough, month, count(*) AS total_trips,
       round(count(*) / (SELECT count(*) FROM (SELECT DISTINCT pickup_borough FROM zoned))) AS avg_trips
FROM zoned GROUP BY pickup_borough, month"""
)


def trips_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup year, scaled by the number of distinct years."""
    return reports.trips_by_year(cleaned_trips(spark, tables_dir))


TRIPS_BY_YEAR_SQL = (
    WITH_CLEANED
    + """SELECT year, count(*) AS total_trips,
       round(count(*) / (SELECT count(*) FROM (SELECT DISTINCT year FROM cleaned))) AS avg_trips
FROM cleaned GROUP BY year"""
)


def top_payment_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most used payment label on weekends and on weekdays."""
    return reports.top_payment_by_day_type(cleaned_trips(spark, tables_dir))


TOP_PAYMENT_BY_DAY_TYPE_SQL = (
    WITH_CLEANED
    + f""", counted AS (
  SELECT {DAY_TYPE_SQL} AS day_type, {PAYMENT_LABEL_SQL} AS label, count(*) AS n
  FROM cleaned GROUP BY ALL)
SELECT day_type, label AS most_used_payment_type FROM (
  SELECT *, row_number() OVER (PARTITION BY day_type ORDER BY n DESC, label ASC NULLS LAST) AS rn
  FROM counted) WHERE rn = 1"""
)


def top_payment_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most used payment code per pickup month, with the month's English name."""
    return reports.top_payment_by_month(cleaned_trips(spark, tables_dir))


TOP_PAYMENT_BY_MONTH_SQL = (
    WITH_CLEANED
    + """, counted AS (SELECT month, payment_type, count(*) AS n FROM cleaned GROUP BY ALL)
SELECT monthname(make_date(2000, month, 1)) AS month, payment_type AS most_used_payment_type FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, payment_type ASC NULLS LAST) AS rn
  FROM counted) WHERE rn = 1"""
)


# --- further demand counts ---------------------------------------------------


def trips_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup year and month."""
    return ops.trips_by_year_month(cleaned_trips(spark, tables_dir))


TRIPS_BY_YEAR_MONTH_SQL = WITH_CLEANED + "SELECT year, month, count(*) AS trips FROM cleaned GROUP BY ALL"


def trips_by_borough_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoned trips per pickup borough and pickup year."""
    return ops.trips_by_borough_year(zoned_trips(spark, tables_dir))


TRIPS_BY_BOROUGH_YEAR_SQL = WITH_ZONED + "SELECT pickup_borough, year, count(*) AS trips FROM zoned GROUP BY ALL"


def weekend_weekday_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup year and day type."""
    return ops.weekend_weekday_by_year(cleaned_trips(spark, tables_dir))


WEEKEND_WEEKDAY_BY_YEAR_SQL = (
    WITH_CLEANED + f"SELECT year, {DAY_TYPE_SQL} AS day_type, count(*) AS trips FROM cleaned GROUP BY ALL"
)


def hourly_demand_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone, day type and hour."""
    return ops.hourly_demand_by_zone(cleaned_trips(spark, tables_dir))


HOURLY_DEMAND_BY_ZONE_SQL = (
    WITH_CLEANED
    + f"SELECT pickup_location_id, {DAY_TYPE_SQL} AS day_type, hour, count(*) AS trips FROM cleaned GROUP BY ALL"
)


def borough_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoned trips per pickup borough, day type and hour."""
    return ops.borough_hour_profile(zoned_trips(spark, tables_dir))


BOROUGH_HOUR_PROFILE_SQL = (
    WITH_ZONED
    + f"SELECT pickup_borough, {DAY_TYPE_SQL} AS day_type, hour, count(*) AS trips FROM zoned GROUP BY ALL"
)


def od_borough_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoned trips per pickup and drop-off borough pair."""
    return ops.od_borough_matrix(zoned_trips(spark, tables_dir))


OD_BOROUGH_MATRIX_SQL = (
    WITH_ZONED + "SELECT pickup_borough, dropoff_borough, count(*) AS trips FROM zoned GROUP BY ALL"
)


def trips_by_payment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips per payment label."""
    return ops.trips_by_payment_label(cleaned_trips(spark, tables_dir))


TRIPS_BY_PAYMENT_LABEL_SQL = (
    WITH_CLEANED + f"SELECT {PAYMENT_LABEL_SQL} AS payment_label, count(*) AS trips FROM cleaned GROUP BY ALL"
)


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup calendar date."""
    return ops.daily_trip_counts(cleaned_trips(spark, tables_dir))


DAILY_TRIP_COUNTS_SQL = (
    WITH_CLEANED
    + "SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM cleaned GROUP BY ALL"
)


def rolling_7day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips with the trailing seven-day average."""
    return ops.rolling_7day_trips(cleaned_trips(spark, tables_dir))


ROLLING_7DAY_TRIPS_SQL = (
    WITH_CLEANED
    + """, daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM cleaned GROUP BY ALL)
SELECT pickup_date, trips,
  sum(trips) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0
    AS trailing_7day_avg
FROM daily"""
)


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips with the previous month's trips and the percent change."""
    return ops.month_over_month_growth(cleaned_trips(spark, tables_dir))


MONTH_OVER_MONTH_GROWTH_SQL = (
    WITH_CLEANED
    + """, monthly AS (SELECT year, month, count(*) AS trips FROM cleaned GROUP BY ALL)
SELECT a.year, a.month, a.trips, b.trips AS prev_trips,
       ((a.trips - b.trips) * CAST(100.0 AS DOUBLE)) / b.trips AS pct_change
FROM monthly a LEFT JOIN monthly b ON b.year * 12 + b.month = a.year * 12 + a.month - 1"""
)


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of fares, tips and totals per pickup year and month."""
    return ops.revenue_by_month(cleaned_trips(spark, tables_dir))


REVENUE_BY_MONTH_SQL = (
    WITH_CLEANED
    + """SELECT year, month, count(*) AS trips, sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum,
       sum(total_amount) AS total_sum
FROM cleaned GROUP BY ALL"""
)


def payment_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips per payment label within each pickup year."""
    return ops.payment_mix_by_year(cleaned_trips(spark, tables_dir))


PAYMENT_MIX_BY_YEAR_SQL = (
    WITH_CLEANED
    + f""", counted AS (SELECT year, {PAYMENT_LABEL_SQL} AS payment_label, count(*) AS trips
  FROM cleaned GROUP BY ALL)
SELECT year, payment_label, trips, trips / sum(trips) OVER (PARTITION BY year) AS share FROM counted"""
)


def busiest_hour_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup borough's busiest hour of day."""
    return ops.busiest_hour_per_borough(zoned_trips(spark, tables_dir))


BUSIEST_HOUR_PER_BOROUGH_SQL = (
    WITH_ZONED
    + """, counted AS (SELECT pickup_borough, hour, count(*) AS trips FROM zoned GROUP BY ALL)
SELECT pickup_borough, hour, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_borough ORDER BY trips DESC, hour ASC) AS rn
  FROM counted) WHERE rn = 1"""
)


def top_zones_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest pickup zones of every pickup borough."""
    return ops.top_zones_per_borough(zoned_trips(spark, tables_dir))


TOP_ZONES_PER_BOROUGH_SQL = (
    WITH_ZONED
    + """, counted AS (
  SELECT pickup_borough, pickup_location_id, pickup_zone, count(*) AS trips FROM zoned GROUP BY ALL)
SELECT pickup_borough, rn AS rank, pickup_location_id, pickup_zone, trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY pickup_borough
                                    ORDER BY trips DESC, pickup_location_id ASC) AS INTEGER) AS rn
  FROM counted) WHERE rn <= 5"""
)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most travelled pickup and drop-off zone pairs."""
    return ops.top_routes(cleaned_trips(spark, tables_dir))


TOP_ROUTES_SQL = (
    WITH_CLEANED
    + """, counted AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trips FROM cleaned GROUP BY ALL)
SELECT rn AS rank, pickup_location_id, dropoff_location_id, trips FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id ASC NULLS LAST,
                                    dropoff_location_id ASC NULLS LAST) AS INTEGER) AS rn
  FROM counted) WHERE rn <= 20"""
)


def airport_pickups_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport pickups and airport fees per airport zone and month."""
    return ops.airport_pickups_by_month(zoned_trips(spark, tables_dir))


AIRPORT_PICKUPS_BY_MONTH_SQL = (
    WITH_ZONED
    + """SELECT year, month, pickup_location_id, count(*) AS trips, sum(airport_fee) AS airport_fee_sum
FROM zoned WHERE pickup_service_zone = 'Airports' GROUP BY ALL"""
)


def avg_distance_duration_by_borough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance and duration per pickup borough and month."""
    return ops.avg_distance_duration_by_borough_month(zoned_trips(spark, tables_dir))


AVG_DISTANCE_DURATION_BY_BOROUGH_MONTH_SQL = (
    WITH_ZONED
    + """SELECT pickup_borough, month, count(*) AS trips, avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_in_minutes) AS avg_duration_minutes
FROM zoned GROUP BY ALL"""
)


def trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips with pickup and drop-off borough, zone and service zone."""
    return zoned_trips(spark, tables_dir)


TRIPS_WITH_ZONES_SQL = WITH_ZONED + "SELECT * EXCLUDE (source_file) FROM zoned"


# --- approximate answers and samples -----------------------------------------


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and the estimated distinct zone pairs per month."""
    return approx_ops.approx_distinct_routes(cleaned_trips(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration quantiles per pickup borough."""
    return approx_ops.duration_quantiles(zoned_trips(spark, tables_dir))


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones."""
    return approx_ops.approx_top_pickup_zones(cleaned_trips(spark, tables_dir))


def sample_trips_by_borough(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A one-percent Bernoulli sample of zoned trips inside every pickup borough."""
    zoned = zoned_trips(spark, tables_dir).select(
        "pickup_borough",
        "pickup_location_id",
        "dropoff_location_id",
        "tpep_pickup_datetime",
        "trip_distance",
        "total_amount",
    )
    return approx_ops.stratified_sample(zoned, "pickup_borough", fraction, seed)


# --- further reports of this library ------------------------------------------


def trip_speed_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips per average-speed band."""
    return ops.trip_speed_bands(cleaned_trips(spark, tables_dir))


TRIP_SPEED_BANDS_SQL = (
    WITH_CLEANED
    + """, banded AS (
  SELECT trip_distance, CASE
    WHEN trip_duration_in_minutes <= 0 THEN 'no duration'
    WHEN trip_distance / (trip_duration_in_minutes / 60.0) < 5 THEN 'under 5 mph'
    WHEN trip_distance / (trip_duration_in_minutes / 60.0) < 15 THEN '5-15 mph'
    WHEN trip_distance / (trip_duration_in_minutes / 60.0) < 30 THEN '15-30 mph'
    WHEN trip_distance / (trip_duration_in_minutes / 60.0) < 60 THEN '30-60 mph'
    WHEN trip_distance / (trip_duration_in_minutes / 60.0) < 100 THEN '60-100 mph'
    ELSE '100 mph or more' END AS speed_band
  FROM cleaned)
SELECT speed_band, count(*) AS trips, avg(trip_distance) AS avg_trip_distance FROM banded GROUP BY ALL"""
)


def tip_share_by_pickup_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card trips, tips, fares and the tip share per pickup borough."""
    return ops.tip_share_by_pickup_borough(zoned_trips(spark, tables_dir))


TIP_SHARE_BY_PICKUP_BOROUGH_SQL = (
    WITH_ZONED
    + """SELECT pickup_borough, count(*) AS card_trips, sum(tip_amount) AS tip_sum, sum(fare_amount) AS fare_sum,
       CASE WHEN sum(fare_amount) = 0 THEN NULL ELSE sum(tip_amount) / sum(fare_amount) END AS tip_share
FROM zoned WHERE payment_type = 1 GROUP BY ALL"""
)


def implausible_speed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, zoned trips at 100 mph or more, or with distance but no duration."""
    return ops.implausible_speed_trips(zoned_trips(spark, tables_dir))


IMPLAUSIBLE_SPEED_TRIPS_SQL = (
    WITH_ZONED
    + """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_borough, dropoff_borough, trip_distance,
       trip_duration_in_minutes,
       CASE WHEN trip_duration_in_minutes > 0 THEN trip_distance / (trip_duration_in_minutes / 60.0) END AS mph
FROM zoned
WHERE trip_duration_in_minutes <= 0 OR trip_distance / (trip_duration_in_minutes / 60.0) >= 100"""
)


def borough_pair_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration quantiles per pickup and drop-off borough pair."""
    return approx_ops.duration_quantiles(
        zoned_trips(spark, tables_dir), ("pickup_borough", "dropoff_borough")
    )


def hourly_average_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trips per pickup hour on a weekend day and on a weekday."""
    return ops.hourly_average_per_day(cleaned_trips(spark, tables_dir))


HOURLY_AVERAGE_PER_DAY_SQL = (
    WITH_CLEANED
    + f""", typed AS (SELECT {DAY_TYPE_SQL} AS day_type, hour, CAST(tpep_pickup_datetime AS DATE) AS d FROM cleaned),
days AS (SELECT day_type, count(DISTINCT d) AS days FROM typed GROUP BY ALL),
trips AS (SELECT day_type, hour, count(*) AS total_trips FROM typed GROUP BY ALL)
SELECT t.hour, t.day_type, t.total_trips, d.days, t.total_trips / d.days AS avg_trips_per_day
FROM trips t JOIN days d ON d.day_type = t.day_type"""
)


def borough_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean zoned trips per pickup borough and calendar month over the years with trips."""
    return ops.borough_monthly_average(zoned_trips(spark, tables_dir))


BOROUGH_MONTHLY_AVERAGE_SQL = (
    WITH_ZONED
    + """SELECT pickup_borough, month, count(*) AS total_trips, count(DISTINCT year) AS years,
       count(*) / count(DISTINCT year) AS avg_trips_per_year
FROM zoned GROUP BY ALL"""
)
