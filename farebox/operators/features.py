"""Derived trip features: duration, weekend flag and calendar parts.

All are row-local column expressions over the pickup wall-clock time, so
adding them never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import seconds_between

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def trip_duration(df: DataFrame, name: str = "trip_duration_in_minutes") -> DataFrame:
    """Signed, unrounded minutes between pickup and drop-off (whole seconds / 60)."""
    return df.withColumn(name, seconds_between(DROPOFF, PICKUP) / F.lit(60.0))


def weekend_flag(df: DataFrame, name: str = "is_weekend") -> DataFrame:
    """True when the pickup falls on a Saturday or Sunday; null pickup gives null."""
    return df.withColumn(name, F.dayofweek(PICKUP).isin(1, 7))


def date_parts(df: DataFrame) -> DataFrame:
    """Month, day of month, year and hour of the pickup, in their declared types."""
    ts = F.col(PICKUP)
    return df.withColumns(
        {
            "month": F.month(ts).cast("tinyint"),
            "day": F.dayofmonth(ts).cast("smallint"),
            "year": F.year(ts).cast("int"),
            "hour": F.hour(ts).cast("tinyint"),
        }
    )


def add_features(df: DataFrame) -> DataFrame:
    """Duration, weekend flag and calendar parts in one projection."""
    return date_parts(weekend_flag(trip_duration(df)))
