"""Audits and profiles of raw, canonical and cleaned trips.

Each ``name(spark, tables_dir)`` returns a lazy DataFrame; ``NAME_SQL`` is
the same result in DuckDB SQL over the raw tables, used as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.paths import file_period_key
from farebox.operators import demand as demand_ops
from farebox.operators import profiles
from farebox.operators import quality
from farebox.operators.zones import unmatched_zone_ids as unmatched_ids
from farebox.plans.inputs import (
    WITH_CANONICAL,
    WITH_CLEANED,
    WITH_FILLED,
    canonical_trips,
    cleaned_trips,
    raw_trip_tables,
    zone_table,
)
from farebox.schemas import CANONICAL_COLUMNS, CODE_COLUMNS, NUMERIC_COLUMNS, SOURCE_FILE

_DISTANCE_SQL = "trip_distance BETWEEN 0.00001 AND 100"
_PASSENGERS_SQL = "passenger_count > 0 AND passenger_count < 5"
_ELAPSED_SQL = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) < 43200"
PERIOD_SQL = "regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$'), '[^_]*$'), '\\.parquet$', '')"


def range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in and out of the distance and passenger ranges, before any fill."""
    return quality.range_audit(canonical_trips(spark, tables_dir))


RANGE_AUDIT_SQL = (
    WITH_CANONICAL
    + f""", a AS (SELECT count(*) FILTER (WHERE {_DISTANCE_SQL}) AS d,
                  count(*) FILTER (WHERE {_PASSENGERS_SQL}) AS p, count(*) AS t FROM canonical)
SELECT 'distance' AS rule, d AS rows_in_range, t - d AS rows_out_of_range, t AS total_rows,
       round((t - d) * CAST(100.0 AS DOUBLE) / t, 2) AS pct_out_of_range FROM a
UNION ALL
SELECT 'passengers', p, t - p, t, round((t - p) * CAST(100.0 AS DOUBLE) / t, 2) FROM a"""
)


def cleaning_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept and rejected rows per cleaning rule alone and for all rules."""
    return quality.cleaning_rule_audit(canonical_trips(spark, tables_dir))


CLEANING_RULE_AUDIT_SQL = (
    WITH_FILLED
    + f""", a AS (SELECT count(*) FILTER (WHERE {_DISTANCE_SQL}) AS d,
                  count(*) FILTER (WHERE {_PASSENGERS_SQL}) AS p,
                  count(*) FILTER (WHERE {_ELAPSED_SQL}) AS e,
                  count(*) FILTER (WHERE {_DISTANCE_SQL} AND {_PASSENGERS_SQL} AND {_ELAPSED_SQL}) AS k,
                  count(*) AS t FROM filled)
SELECT 'distance' AS rule, d AS kept, t - d AS rejected, t AS total FROM a
UNION ALL SELECT 'passengers', p, t - p, t FROM a
UNION ALL SELECT 'elapsed', e, t - e, t FROM a
UNION ALL SELECT 'all', k, t - k, t FROM a"""
)


def cleaning_yield_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before cleaning, kept and rejected per source period (of the file)."""
    trips = canonical_trips(spark, tables_dir, with_source=True)
    out = quality.cleaning_yield(trips, file_period_key(SOURCE_FILE).alias("period"))
    return out.select("period", "input_rows", "kept_rows", "rejected_rows")


CLEANING_YIELD_BY_PERIOD_SQL = (
    WITH_FILLED
    + f"""SELECT {PERIOD_SQL} AS period, count(*) AS input_rows,
       count(*) FILTER (WHERE {_DISTANCE_SQL} AND {_PASSENGERS_SQL} AND {_ELAPSED_SQL}) AS kept_rows,
       count(*) - count(*) FILTER (WHERE {_DISTANCE_SQL} AND {_PASSENGERS_SQL} AND {_ELAPSED_SQL})
         AS rejected_rows
FROM filled GROUP BY ALL"""
)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, nulls and distinct values of every numeric canonical column."""
    return profiles.column_profile(canonical_trips(spark, tables_dir))


COLUMN_PROFILE_SQL = (
    WITH_CANONICAL
    + ", src AS (SELECT "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_COLUMNS)
    + """ FROM canonical),
u AS (FROM src UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (WHERE value IS NULL) AS null_rows, count(DISTINCT value) AS distinct_values
FROM u GROUP BY column_name"""
)


def distinct_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values per code column, null counting as one value."""
    return profiles.distinct_value_counts(canonical_trips(spark, tables_dir))


DISTINCT_VALUE_COUNTS_SQL = (
    WITH_CANONICAL
    + ", src AS (SELECT "
    + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CODE_COLUMNS)
    + """ FROM canonical),
u AS (FROM src UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       count(DISTINCT value) + CAST(bool_or(value IS NULL) AS BIGINT) AS distinct_values,
       bool_or(value IS NULL) AS has_null
FROM u GROUP BY column_name"""
)


def invalid_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per column and value outside the documented code lists."""
    return profiles.invalid_code_report(canonical_trips(spark, tables_dir))


INVALID_CODE_REPORT_SQL = (
    WITH_CANONICAL
    + ", src AS (SELECT "
    + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in profiles.VALID_CODES)
    + """ FROM canonical),
u AS (FROM src UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, value, count(*) AS trips FROM u
WHERE value IS NULL
   OR (column_name = 'vendor_id' AND value NOT IN ('1', '2'))
   OR (column_name IN ('rate_code_id', 'payment_type') AND value NOT IN ('1', '2', '3', '4', '5', '6'))
   OR (column_name = 'store_and_fwd_flag' AND value NOT IN ('Y', 'N'))
GROUP BY ALL"""
)


def null_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per raw column in every source file, columns named as stored."""
    parts = [profiles.null_profile_by_file(t) for t in raw_trip_tables(spark, tables_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_RAW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge",
]
NULL_PROFILE_BY_FILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_file, '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS null_rows,
       count(*) AS total_rows FROM {t} GROUP BY source_file"""
    for t, fee in (("trip_records", "airport_fee"), ("trip_records_legacy", "Airport_fee"))
    for c in _RAW_COLUMNS + [fee]
)


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per file whose pickup lies before or after the file's month."""
    parts = [t.select(SOURCE_FILE, "tpep_pickup_datetime") for t in raw_trip_tables(spark, tables_dir)]
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    return profiles.late_rows_by_file(raw)


LATE_ROWS_BY_FILE_SQL = f"""
WITH raw AS (SELECT source_file, tpep_pickup_datetime FROM trip_records
             UNION ALL SELECT source_file, tpep_pickup_datetime FROM trip_records_legacy),
p AS (SELECT *, {PERIOD_SQL} AS period FROM raw),
s AS (SELECT *, strptime(period || '-01', '%Y-%m-%d') AS start FROM p)
SELECT source_file, period, count(*) AS total_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime < start) AS rows_before,
       count(*) FILTER (WHERE tpep_pickup_datetime >= start + INTERVAL 1 MONTH) AS rows_after
FROM s GROUP BY ALL"""


def amount_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, trips whose total differs from the sum of its charges."""
    return profiles.amount_consistency_check(canonical_trips(spark, tables_dir, with_source=True))


AMOUNT_CONSISTENCY_CHECK_SQL = (
    WITH_FILLED
    + """, s AS (SELECT source_file, total_amount,
  fare_amount + extra_charges + mta_tax + tip_amount + tolls_amount + improvement_surcharge
    + congestion_surcharge + airport_fee AS parts FROM filled)
SELECT source_file, count(*) AS total_rows,
       count(*) FILTER (WHERE parts IS NULL OR total_amount IS NULL OR abs(total_amount - parts) > 0.005)
         AS mismatched_rows
FROM s GROUP BY ALL"""
)


def deduplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct canonical rows with the number of their copies."""
    return profiles.deduplicate_trips(canonical_trips(spark, tables_dir))


DEDUPLICATE_TRIPS_SQL = (
    WITH_CANONICAL + f"SELECT {', '.join(CANONICAL_COLUMNS)}, count(*) AS copies FROM canonical GROUP BY ALL"
)


def unmatched_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per role and location id whose id is null or has no zone."""
    return unmatched_ids(canonical_trips(spark, tables_dir), zone_table(spark, tables_dir))


UNMATCHED_ZONE_IDS_SQL = (
    WITH_CANONICAL
    + """, ids AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL),
r AS (SELECT 'pickup' AS role, pickup_location_id AS location_id FROM canonical
      UNION ALL SELECT 'dropoff', dropoff_location_id FROM canonical)
SELECT role, location_id, count(*) AS trips FROM r
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM ids)
GROUP BY ALL"""
)


def decode_trip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per vendor, rate and payment code combination, with labels."""
    return profiles.decode_trip_codes(canonical_trips(spark, tables_dir))


def _label_sql(col: str, labels: dict) -> str:
    cases = " ".join(f"WHEN {col} = {k} THEN '{v}'" for k, v in labels.items())
    return f"CASE WHEN {col} IS NULL THEN NULL {cases} ELSE 'None' END"


def _decode_sql() -> str:
    from farebox.functions.codes import PAYMENT_LABELS, RATE_LABELS, VENDOR_LABELS

    return (
        WITH_CANONICAL
        + f"""SELECT vendor_id, rate_code_id, payment_type,
       {_label_sql('vendor_id', VENDOR_LABELS)} AS vendor_label,
       {_label_sql('rate_code_id', RATE_LABELS)} AS rate_label,
       {_label_sql('payment_type', PAYMENT_LABELS)} AS payment_label,
       count(*) AS trips
FROM canonical GROUP BY ALL"""
    )


DECODE_TRIP_CODES_SQL = _decode_sql()


def top_distance_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 longest trips before cleaning."""
    return demand_ops.top_distance_outliers(canonical_trips(spark, tables_dir))


TOP_DISTANCE_OUTLIERS_SQL = (
    WITH_CANONICAL
    + """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY trip_distance DESC, pickup_location_id ASC NULLS FIRST,
           dropoff_location_id ASC NULLS FIRST, tpep_pickup_datetime ASC NULLS FIRST,
           tpep_dropoff_datetime ASC NULLS FIRST, passenger_count ASC NULLS FIRST,
           total_amount ASC NULLS FIRST) AS INTEGER) AS rank,
         pickup_location_id, dropoff_location_id, tpep_pickup_datetime, tpep_dropoff_datetime,
         passenger_count, trip_distance, total_amount
  FROM canonical WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)) WHERE rank <= 20"""
)


def multi_day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that end more than one calendar day after they start."""
    return demand_ops.multi_day_trips(canonical_trips(spark, tables_dir))


MULTI_DAY_TRIPS_SQL = (
    WITH_CANONICAL
    + """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       CAST(date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(tpep_dropoff_datetime AS DATE)) AS INTEGER)
         AS datediff
FROM canonical
WHERE date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(tpep_dropoff_datetime AS DATE)) > 1"""
)


def rule_rejections_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter provider: input rows, rows failing each cleaning rule and rows kept."""
    return quality.rule_rejections(canonical_trips(spark, tables_dir), "vendor_id")


RULE_REJECTIONS_BY_VENDOR_SQL = (
    WITH_FILLED
    + f"""SELECT vendor_id, count(*) AS input_rows,
       count(*) FILTER (WHERE NOT coalesce({_DISTANCE_SQL}, false)) AS failed_distance,
       count(*) FILTER (WHERE NOT coalesce({_PASSENGERS_SQL}, false)) AS failed_passengers,
       count(*) FILTER (WHERE NOT coalesce({_ELAPSED_SQL}, false)) AS failed_elapsed,
       count(*) FILTER (WHERE {_DISTANCE_SQL} AND {_PASSENGERS_SQL} AND {_ELAPSED_SQL}) AS kept_rows
FROM filled GROUP BY ALL"""
)


def speed_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup year, cleaned trips a 100 mph speed rule would keep and reject."""
    return quality.speed_rule_audit(cleaned_trips(spark, tables_dir))


SPEED_RULE_AUDIT_SQL = (
    WITH_CLEANED
    + """, a AS (SELECT year, count(*) AS trips,
                  count(*) FILTER (WHERE trip_duration_in_minutes > 0
                                   AND trip_distance / (trip_duration_in_minutes / 60.0) < 100) AS kept
           FROM cleaned GROUP BY year)
SELECT year, trips, kept, trips - kept AS rejected, (trips - kept) / trips AS rejected_share FROM a"""
)
