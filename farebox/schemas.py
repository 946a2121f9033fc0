"""Schemas of the trip tables and the names the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw column name (as the monthly files spell it, matched ignoring case)
# -> canonical column name.
RAW_TO_CANONICAL = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "extra": "extra_charges",
}

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.ByteType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.ByteType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("rate_code_id", T.ByteType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_location_id", T.ShortType()),
        T.StructField("dropoff_location_id", T.ShortType()),
        T.StructField("payment_type", T.ByteType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra_charges", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
CANONICAL_COLUMNS = CANONICAL_SCHEMA.fieldNames()

FEATURE_FIELDS = [
    T.StructField("trip_duration_in_minutes", T.DoubleType()),
    T.StructField("month", T.ByteType()),
    T.StructField("day", T.ShortType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("hour", T.ByteType()),
    T.StructField("is_weekend", T.BooleanType()),
]
CLEANED_SCHEMA = T.StructType(list(CANONICAL_SCHEMA.fields) + FEATURE_FIELDS)
CLEANED_COLUMNS = CLEANED_SCHEMA.fieldNames()

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.ShortType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Columns whose values are codes from a short documented list.
CODE_COLUMNS = [
    "vendor_id",
    "passenger_count",
    "rate_code_id",
    "payment_type",
    "pickup_location_id",
    "dropoff_location_id",
    "store_and_fwd_flag",
]

# Numeric canonical columns: all but the two timestamps and the flag.
NUMERIC_COLUMNS = [
    f.name
    for f in CANONICAL_SCHEMA.fields
    if isinstance(f.dataType, T.NumericType)
]

PERIOD = "period"
SOURCE_FILE = "source_file"


def canonical_raw_name(canonical: str) -> str:
    """The raw spelling of a canonical column (``vendor_id`` -> ``VendorID``)."""
    for raw, name in RAW_TO_CANONICAL.items():
        if name == canonical:
            return raw
    return canonical
