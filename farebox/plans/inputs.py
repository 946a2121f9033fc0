"""The three inputs most reports start from: canonical, cleaned and zoned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.conform import to_canonical
from farebox.operators.quality import clean
from farebox.operators.zones import join_zones
from farebox.schemas import SOURCE_FILE

TRIP_TABLES = ("trip_records", "trip_records_legacy")
ZONE_TABLE = "taxi_zones"


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_trip_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Each trip table as stored, with its own column names and types."""
    return [spark.read.parquet(table_path(tables_dir, t)) for t in TRIP_TABLES]


def canonical_trips(spark: SparkSession, tables_dir: str, with_source: bool = False) -> DataFrame:
    """Both trip tables conformed to the canonical schema and stacked.

    Each table is conformed by its own projection before the union, so the
    drifting types never meet; the union is lazy and projections and
    filters above it reach both Parquet scans.
    """
    keep = (SOURCE_FILE,) if with_source else ()
    parts = [to_canonical(t, keep) for t in raw_trip_tables(spark, tables_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical trips of both tables, cleaned (25 columns)."""
    return clean(canonical_trips(spark, tables_dir))


def zone_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup table."""
    return spark.read.parquet(table_path(tables_dir, ZONE_TABLE))


def zoned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips with pickup and drop-off zone attributes (inner lookups)."""
    return join_zones(cleaned_trips(spark, tables_dir), zone_table(spark, tables_dir))


# DuckDB SQL of the same inputs. Integer casts truncate first because DuckDB
# rounds where Spark truncates; TRY_CAST turns NaN and overflow into null.
_CANONICAL_SELECT = """
  SELECT
    TRY_CAST(trunc(VendorID) AS TINYINT) AS vendor_id,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    TRY_CAST(trunc(passenger_count) AS TINYINT) AS passenger_count,
    trip_distance,
    TRY_CAST(trunc(RatecodeID) AS TINYINT) AS rate_code_id,
    store_and_fwd_flag,
    TRY_CAST(trunc(PULocationID) AS SMALLINT) AS pickup_location_id,
    TRY_CAST(trunc(DOLocationID) AS SMALLINT) AS dropoff_location_id,
    TRY_CAST(trunc(payment_type) AS TINYINT) AS payment_type,
    fare_amount,
    extra AS extra_charges,
    mta_tax,
    tip_amount,
    tolls_amount,
    improvement_surcharge,
    total_amount,
    CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
    CAST(airport_fee AS DOUBLE) AS airport_fee,
    source_file
  FROM {table}"""

CANONICAL_TRIPS_SQL = (
    _CANONICAL_SELECT.format(table="trip_records")
    + "\n  UNION ALL"
    + _CANONICAL_SELECT.format(table="trip_records_legacy")
)

FILLED_TRIPS_SQL = """
  SELECT * REPLACE (
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0
         ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 0.0 ELSE airport_fee END AS airport_fee,
    coalesce(payment_type, CAST(5 AS TINYINT)) AS payment_type)
  FROM canonical"""

CLEANED_TRIPS_SQL = """
  SELECT
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type,
    fare_amount, extra_charges, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee,
    date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0 AS trip_duration_in_minutes,
    CAST(month(tpep_pickup_datetime) AS TINYINT) AS month,
    CAST(day(tpep_pickup_datetime) AS SMALLINT) AS day,
    CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
    CAST(hour(tpep_pickup_datetime) AS TINYINT) AS hour,
    dayofweek(tpep_pickup_datetime) IN (0, 6) AS is_weekend,
    source_file
  FROM filled
  WHERE trip_distance BETWEEN 0.00001 AND 100
    AND passenger_count > 0 AND passenger_count < 5
    AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) < 43200"""

ZONED_TRIPS_SQL = """
  SELECT c.*,
    pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
    dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
  FROM cleaned c
  JOIN (SELECT DISTINCT * FROM taxi_zones WHERE LocationID IS NOT NULL) pz
    ON pz.LocationID = c.pickup_location_id
  JOIN (SELECT DISTINCT * FROM taxi_zones WHERE LocationID IS NOT NULL) dz
    ON dz.LocationID = c.dropoff_location_id"""

# WITH clauses that queries put in front of their own SELECT.
WITH_CANONICAL = f"WITH canonical AS ({CANONICAL_TRIPS_SQL}\n)\n"
WITH_FILLED = f"WITH canonical AS ({CANONICAL_TRIPS_SQL}\n),\nfilled AS ({FILLED_TRIPS_SQL}\n)\n"
WITH_CLEANED = (
    f"WITH canonical AS ({CANONICAL_TRIPS_SQL}\n),\nfilled AS ({FILLED_TRIPS_SQL}\n),\n"
    f"cleaned AS ({CLEANED_TRIPS_SQL}\n)\n"
)
WITH_ZONED = (
    f"WITH canonical AS ({CANONICAL_TRIPS_SQL}\n),\nfilled AS ({FILLED_TRIPS_SQL}\n),\n"
    f"cleaned AS ({CLEANED_TRIPS_SQL}\n),\nzoned AS ({ZONED_TRIPS_SQL}\n)\n"
)
