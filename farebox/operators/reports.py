"""The demand reports and the per-group mode.

``avg_trips`` in these reports is not a mean: it is a group's count divided
by the number of distinct keys (null counting as a key), rounded half away
from zero. The divisor is taken from the grouped rows themselves, so each
report scans its input once. The window that spreads the divisor runs over
the grouped rows only, whose number is bounded by the key domain (hours,
years, boroughs x months), never by the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import day_type_label, month_name, rounded_ratio
from farebox.functions.codes import payment_label
from farebox.operators.zones import join_zones


def _all_rows():
    return Window.partitionBy()


def distinct_with_null(column: Column | str) -> Column:
    """Exact distinct count in which null counts as one value."""
    c = F.col(column) if isinstance(column, str) else column
    return F.count_distinct(F.struct(c))


def trip_counts(cleaned: DataFrame, zones: DataFrame, keys=()) -> DataFrame:
    """Trips per combination of everything the four demand reports group by.

    ``zoned`` tells trips whose two zones are both known; only these carry a
    pickup borough. Further ``keys`` of the trips are kept. The rows are
    bounded by hours x months x boroughs, so all reports can be derived from
    one read of the trips.
    """
    looked_up = join_zones(cleaned, zones, "left", attributes=(("LocationID", "zone_id"), ("Borough", "borough")))
    zoned = F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull()
    return looked_up.groupBy(
        *keys, "hour", "is_weekend", "year", "month",
        zoned.alias("zoned"), F.when(zoned, F.col("pickup_borough")).alias("pickup_borough"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def reports_from_counts(counts: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The four demand reports from :func:`trip_counts` rows, each with its sort keys."""
    def trips_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("trips"))), F.lit(0))

    hours = counts.groupBy("hour").agg(
        trips_where(F.col("is_weekend")).alias("weekend_trips"), trips_where(~F.col("is_weekend")).alias("weekday_trips")
    )
    total = F.sum("trips").alias("total_trips")
    return {
        "average_by_hour_weekends": (hour_report(hours, True), ["hour"]),
        "average_by_hour_weekdays": (hour_report(hours, False), ["hour"]),
        "average_trips_by_borough": (
            borough_month_report(counts.where("zoned").groupBy("pickup_borough", "month").agg(total)),
            ["pickup_borough", "month"],
        ),
        "average_trips_by_year": (year_report(counts.groupBy("year").agg(total)), ["year"]),
    }


def stacked_reports(parts: dict[str, DataFrame]) -> DataFrame:
    """The four reports in one table, with a ``report`` column; columns a report lacks are null."""
    out = None
    for name, part in parts.items():
        df = part.withColumn("report", F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out.select(
        "report",
        F.col("hour").cast("tinyint"),
        F.col("year").cast("int"),
        F.col("pickup_borough").cast("string"),
        F.col("month").cast("tinyint"),
        F.col("total_trips").cast("bigint"),
        F.col("avg_trips").cast("double"),
    )


def hour_counts(cleaned: DataFrame) -> DataFrame:
    """Weekend and weekday trips per pickup hour (a null flag counts in neither)."""
    return cleaned.groupBy("hour").agg(
        F.count_if(F.col("is_weekend") == F.lit(True)).alias("weekend_trips"),
        F.count_if(F.col("is_weekend") == F.lit(False)).alias("weekday_trips"),
    )


def hour_report(counts: DataFrame, on_weekends: bool = True) -> DataFrame:
    """The hour report from :func:`hour_counts` rows (one row per hour seen).

    The divisor is the number of hour rows, i.e. the distinct hours among all
    trips whatever their day type.
    """
    column = "weekend_trips" if on_weekends else "weekday_trips"
    with_divisor = counts.withColumn("n_keys", F.count(F.lit(1)).over(_all_rows()))
    return with_divisor.where(F.col(column) > 0).select(
        F.col("hour").cast("tinyint").alias("hour"),
        F.col(column).cast("bigint").alias("total_trips"),
        rounded_ratio(column, "n_keys").alias("avg_trips"),
    )


def trips_by_hour(cleaned: DataFrame, on_weekends: bool = True) -> DataFrame:
    """Weekend (or weekday) trips per pickup hour, scaled by the number of
    distinct hours among all trips, whatever their day type."""
    return hour_report(hour_counts(cleaned), on_weekends)


def borough_month_counts(zoned: DataFrame) -> DataFrame:
    """Zoned trips per pickup borough and month (years pooled)."""
    return zoned.groupBy("pickup_borough", "month").agg(F.count(F.lit(1)).alias("total_trips"))


def borough_month_report(counts: DataFrame) -> DataFrame:
    """The borough report from :func:`borough_month_counts` rows."""
    n_boroughs = F.size(F.collect_set(F.struct("pickup_borough")).over(_all_rows()))
    return counts.select(
        "pickup_borough",
        F.col("month").cast("tinyint").alias("month"),
        F.col("total_trips").cast("bigint").alias("total_trips"),
        rounded_ratio(F.col("total_trips"), n_boroughs).alias("avg_trips"),
    )


def trips_by_borough_month(zoned: DataFrame) -> DataFrame:
    """Zoned trips per pickup borough and month (years pooled), scaled by the
    number of distinct pickup boroughs."""
    return borough_month_report(borough_month_counts(zoned))


def year_counts(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup year."""
    return cleaned.groupBy("year").agg(F.count(F.lit(1)).alias("total_trips"))


def year_report(counts: DataFrame) -> DataFrame:
    """The year report from :func:`year_counts` rows (one row per year seen)."""
    return counts.select(
        F.col("year").cast("int").alias("year"),
        F.col("total_trips").cast("bigint").alias("total_trips"),
        rounded_ratio(F.col("total_trips"), F.count(F.lit(1)).over(_all_rows())).alias("avg_trips"),
    )


def trips_by_year(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup year, scaled by the number of distinct years."""
    return year_report(year_counts(cleaned))


def sort_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order a report by its keys (the last step before writing it)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def mode_by_group(df: DataFrame, keys: list[str], value: Column | str, name: str) -> DataFrame:
    """Most frequent ``value`` per group of ``keys``.

    Ties go to the smallest value, null last. Two aggregations, both with
    map-side partial counts, and no global sort.
    """
    v = F.col(value) if isinstance(value, str) else value
    counted = df.groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct((-F.col("_n")).alias("n"), F.col("_v").isNull().alias("null_last"), F.col("_v").alias("v"))
    return counted.groupBy(*keys).agg(F.min_by("_v", order).alias(name))


def top_payment_by_day_type(cleaned: DataFrame) -> DataFrame:
    """Most used payment label on weekends and on weekdays.

    Codes are labelled before counting, so unlisted codes pool under None.
    """
    labelled = cleaned.select(
        day_type_label("is_weekend").alias("day_type"), payment_label("payment_type").alias("label")
    )
    return mode_by_group(labelled, ["day_type"], "label", "most_used_payment_type")


def top_payment_by_month(cleaned: DataFrame) -> DataFrame:
    """Most used payment code per pickup month (years pooled), with the
    month's English name in place of its number."""
    top = mode_by_group(cleaned, ["month"], "payment_type", "most_used_payment_type")
    return top.select(
        month_name("month").alias("month"),
        F.col("most_used_payment_type").cast("tinyint").alias("most_used_payment_type"),
    )
