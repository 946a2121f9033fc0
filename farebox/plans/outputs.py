"""Jobs that write tables and return them read back, over a folder of trip tables.

Outputs go to a fresh folder below ``spark.checkpoint.dir`` per run; the
returned DataFrame reads what was committed, so it reflects the files, not
the plan that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.quality import quarantine_split
from farebox.plans.inputs import WITH_CLEANED, WITH_FILLED, canonical_trips, cleaned_trips
from farebox.sources.readers import scan_cleaned_trips
from farebox.sources.scratch import scratch_dir
from farebox.sources.sinks import sink_parquet


def write_cleaned_trips(spark: SparkSession, tables_dir: str, output_path: str) -> str:
    """Clean both trip tables and write the 25-column cleaned table."""
    return sink_parquet(cleaned_trips(spark, tables_dir), output_path, [tables_dir])


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips, written as Parquet under the declared schema and read back."""
    out = write_cleaned_trips(spark, tables_dir, scratch_dir(spark, "cleaned"))
    return scan_cleaned_trips(spark, out)


def scan_cleaned_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder written by :func:`clean_trips`, read under the 25-column schema."""
    return clean_trips(spark, tables_dir)


def sink_parquet_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips written to one folder twice; the folder holds them once."""
    out = scratch_dir(spark, "sink")
    rows = cleaned_trips(spark, tables_dir)
    sink_parquet(rows, out, [tables_dir])
    sink_parquet(rows, out, [tables_dir])
    return scan_cleaned_trips(spark, out)


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split trips into the cleaned table and a quarantine folder of rejected
    rows with the rules they broke; returns the quarantine read back."""
    base = scratch_dir(spark, "quarantine")
    kept, rejected = quarantine_split(canonical_trips(spark, tables_dir))
    sink_parquet(kept, f"{base}/cleaned", [tables_dir])
    sink_parquet(rejected, f"{base}/quarantine", [tables_dir])
    return spark.read.parquet(f"{base}/quarantine")



# DuckDB SQL of the same results over the raw tables.

CLEANED_TRIPS_RESULT_SQL = WITH_CLEANED + "SELECT * EXCLUDE (source_file) FROM cleaned"

_DIST = "coalesce(trip_distance BETWEEN 0.00001 AND 100, false)"
_PASS = "coalesce(passenger_count > 0 AND passenger_count < 5, false)"
_ELAP = "coalesce(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) < 43200, false)"
QUARANTINE_REJECTED_TRIPS_SQL = (
    WITH_FILLED
    + f"""SELECT * EXCLUDE (source_file),
  list_filter([CASE WHEN NOT {_DIST} THEN 'distance' END, CASE WHEN NOT {_PASS} THEN 'passengers' END,
               CASE WHEN NOT {_ELAP} THEN 'elapsed' END], lambda x: x IS NOT NULL) AS failed_rules
FROM filled WHERE NOT ({_DIST} AND {_PASS} AND {_ELAP})"""
)
