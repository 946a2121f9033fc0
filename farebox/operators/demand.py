"""Demand counts over cleaned or zoned trips.

Every report here is a grouped count (or sum) with map-side partial
aggregation, so a hot key (a busy pickup zone, a busy month) is collapsed
inside each task before the shuffle. Windows and joins run on grouped rows
only, whose number is bounded by the key domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import day_type_label
from farebox.functions.codes import payment_label

def _count_all():
    return F.count(F.lit(1)).cast("bigint")


def _count(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(_count_all().alias("trips"))


def with_day_type(df: DataFrame) -> DataFrame:
    """Add ``day_type``: Weekend for a weekend pickup, else Weekday."""
    return df.withColumn("day_type", day_type_label("is_weekend"))


def trips_by_year_month(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup year and month."""
    return _count(cleaned, "year", "month")


def trips_by_borough_year(zoned: DataFrame) -> DataFrame:
    """Zoned trips per pickup borough and pickup year."""
    return _count(zoned, "pickup_borough", "year")


def weekend_weekday_by_year(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup year and day type."""
    return _count(with_day_type(cleaned), "year", "day_type")


def hourly_demand_by_zone(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup zone id, day type and hour (a null id is a key of its own)."""
    return _count(with_day_type(cleaned), "pickup_location_id", "day_type", "hour")


def borough_hour_profile(zoned: DataFrame) -> DataFrame:
    """Zoned trips per pickup borough, day type and hour."""
    return _count(with_day_type(zoned), "pickup_borough", "day_type", "hour")


def od_borough_matrix(zoned: DataFrame) -> DataFrame:
    """Zoned trips per (pickup borough, drop-off borough) pair."""
    return _count(zoned, "pickup_borough", "dropoff_borough")


def trips_by_payment_label(cleaned: DataFrame) -> DataFrame:
    """Trips per payment label (unlisted codes pool under None)."""
    return _count(cleaned.select(payment_label("payment_type").alias("payment_label")), "payment_label")


def daily_trip_counts(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup calendar date (wall clock)."""
    return _count(cleaned.select(F.to_date("tpep_pickup_datetime").alias("pickup_date")), "pickup_date")


def rolling_7day_trips(cleaned: DataFrame, days: int = 7) -> DataFrame:
    """Daily counts with the trailing ``days``-day average (missing days count 0).

    Each day's count is sent to the ``days`` dates it contributes to and
    summed there, which is a distributed aggregation rather than a window
    over the whole calendar in one task, and reads the trips once.
    """
    later = F.sequence(F.col("pickup_date"), F.date_add("pickup_date", days - 1))
    spread = daily_trip_counts(cleaned).select(F.posexplode(later).alias("days_later", "pickup_date"), "trips")
    summed = spread.groupBy("pickup_date").agg(
        F.sum(F.when(F.col("days_later") == 0, F.col("trips"))).alias("trips"), F.sum("trips").alias("window_trips")
    )
    return summed.where(F.col("trips").isNotNull()).select(
        "pickup_date", "trips", (F.col("window_trips") / F.lit(float(days))).alias("trailing_7day_avg")
    )


def month_over_month_growth(cleaned: DataFrame) -> DataFrame:
    """Monthly counts with the previous calendar month's count and the
    percent change (null when the previous month has no trips).

    Each month's count is sent to its own month and to the next one, so the
    trips are read once.
    """
    month_number = F.col("year") * 12 + F.col("month") - 1
    spread = trips_by_year_month(cleaned).select(
        "year", "month", "trips", month_number.alias("_m"), F.explode(F.array(F.lit(0), F.lit(1))).alias("_later")
    ).where((F.col("_later") == 0) | F.col("_m").isNotNull())

    def sent(name, later):
        return F.max(F.when(F.col("_later") == later, F.col(name)))

    joined = spread.groupBy((F.col("_m") + F.col("_later")).alias("_m")).agg(
        sent("year", 0).alias("year"), sent("month", 0).alias("month"),
        sent("trips", 0).alias("trips"), sent("trips", 1).alias("prev_trips"),
    ).where(F.col("trips").isNotNull())
    pct = F.try_divide((F.col("trips") - F.col("prev_trips")) * F.lit(100.0), F.col("prev_trips"))
    return joined.select("year", "month", "trips", "prev_trips", pct.alias("pct_change"))


def revenue_by_month(cleaned: DataFrame) -> DataFrame:
    """Trips and sums of fares, tips and totals per pickup year and month."""
    return cleaned.groupBy("year", "month").agg(
        _count_all().alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


def payment_mix_by_year(cleaned: DataFrame) -> DataFrame:
    """Share of trips per payment label within each pickup year."""
    counted = _count(cleaned.select("year", payment_label("payment_type").alias("payment_label")),
                     "year", "payment_label")
    per_year = Window.partitionBy("year")
    return counted.withColumn("share", F.col("trips") / F.sum("trips").over(per_year))


def busiest_hour_per_borough(zoned: DataFrame) -> DataFrame:
    """Each pickup borough's hour of most trips; ties go to the smallest hour."""
    counted = _count(zoned, "pickup_borough", "hour")
    best = F.min_by(F.struct("hour", "trips"), F.struct(-F.col("trips"), F.col("hour")))
    return counted.groupBy("pickup_borough").agg(best.alias("b")).select(
        "pickup_borough", F.col("b.hour").alias("hour"), F.col("b.trips").alias("trips")
    )


def top_zones_per_borough(zoned: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest pickup zones of every pickup borough (ties by id)."""
    counted = zoned.groupBy("pickup_borough", "pickup_location_id").agg(
        F.first("pickup_zone").alias("pickup_zone"), _count_all().alias("trips")
    )
    w = Window.partitionBy("pickup_borough").orderBy(F.desc("trips"), F.asc("pickup_location_id"))
    ranked = counted.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "pickup_borough", "rank", "pickup_location_id", "pickup_zone", "trips"
    )


def top_routes(cleaned: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most travelled (pickup, drop-off) id pairs, nulls a value of their own."""
    counted = _count(cleaned, "pickup_location_id", "dropoff_location_id")
    order = [
        F.desc("trips"),
        F.asc_nulls_last("pickup_location_id"),
        F.asc_nulls_last("dropoff_location_id"),
    ]
    top = counted.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "pickup_location_id",
        "dropoff_location_id",
        "trips",
    )


def airport_pickups_by_month(zoned: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Trips and airport fees per airport pickup zone and month."""
    airports = zoned.where(F.col("pickup_service_zone") == F.lit(service_zone))
    return airports.groupBy("year", "month", "pickup_location_id").agg(
        _count_all().alias("trips"), F.sum("airport_fee").alias("airport_fee_sum")
    )


def avg_distance_duration_by_borough_month(zoned: DataFrame) -> DataFrame:
    """Mean distance and duration per pickup borough and month (years pooled)."""
    return zoned.groupBy("pickup_borough", "month").agg(
        _count_all().alias("trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_in_minutes").alias("avg_duration_minutes"),
    )


def top_distance_outliers(canonical: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` longest trips before cleaning (distributed top-k).

    Ties are broken by every other output column, nulls first, so the list is
    repeatable even though trips have no key.
    """
    cols = [
        "pickup_location_id",
        "dropoff_location_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "total_amount",
    ]
    valid = canonical.where(F.col("trip_distance").isNotNull() & ~F.isnan("trip_distance")).select(*cols)
    order = [F.desc("trip_distance")] + [F.asc_nulls_first(c) for c in cols if c != "trip_distance"]
    top = valid.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def multi_day_trips(canonical: DataFrame, min_days: int = 1) -> DataFrame:
    """Trips ending more than ``min_days`` calendar days after they start."""
    diff = F.datediff(F.to_date("tpep_dropoff_datetime"), F.to_date("tpep_pickup_datetime"))
    return canonical.where(diff > min_days).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", diff.alias("datediff")
    )


# Upper bounds (mph, exclusive) of the speed bands; faster trips fall in the last band.
SPEED_BANDS = [(5.0, "under 5 mph"), (15.0, "5-15 mph"), (30.0, "15-30 mph"), (60.0, "30-60 mph"),
               (100.0, "60-100 mph")]


def trip_speed_bands(cleaned: DataFrame) -> DataFrame:
    """Trips per average-speed band (distance over duration).

    Trips with a zero or negative duration get their own band; the bands
    expose trips that pass every cleaning rule yet are physically implausible.
    """
    minutes = F.col("trip_duration_in_minutes")
    mph = F.col("trip_distance") / (minutes / F.lit(60.0))
    band = F.when(minutes <= 0, F.lit("no duration"))
    for bound, label in SPEED_BANDS:
        band = band.when(mph < bound, F.lit(label))
    band = band.otherwise(F.lit("100 mph or more"))
    return cleaned.groupBy(band.alias("speed_band")).agg(
        _count_all().alias("trips"), F.avg("trip_distance").alias("avg_trip_distance")
    )


def tip_share_by_pickup_borough(zoned: DataFrame, card_code: int = 1) -> DataFrame:
    """Card trips per pickup borough with tips as a share of fares.

    Only card trips record tips, so other payment types are left out.
    """
    card = zoned.where(F.col("payment_type") == F.lit(card_code))
    return card.groupBy("pickup_borough").agg(
        _count_all().alias("card_trips"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("fare_amount").alias("fare_sum"),
    ).withColumn("tip_share", F.try_divide(F.col("tip_sum"), F.col("fare_sum")))


def implausible_speed_trips(zoned: DataFrame, min_mph: float = 100.0) -> DataFrame:
    """Zoned trips whose average speed is at least ``min_mph`` (or that cover
    distance in no time): they pass every cleaning rule yet cannot be real."""
    minutes = F.col("trip_duration_in_minutes")
    mph = F.col("trip_distance") / (minutes / F.lit(60.0))
    fast = (minutes <= 0) | (mph >= F.lit(min_mph))
    return zoned.where(fast).select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pickup_borough",
        "dropoff_borough",
        "trip_distance",
        "trip_duration_in_minutes",
        F.when(minutes > 0, mph).alias("mph"),
    )


def hourly_average_per_day(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup hour and day type divided by the number of distinct
    pickup dates of that day type: the mean trips of that hour on a day.

    Both counts come from one read, grouped by day type, date and hour; each
    date is counted at its first hour only.
    """
    typed = with_day_type(cleaned).select("day_type", "hour", F.to_date("tpep_pickup_datetime").alias("d"))
    hours_of_date = Window.partitionBy("day_type", "d").orderBy("hour")
    grouped = _count(typed, "day_type", "d", "hour").withColumn("_nth", F.row_number().over(hours_of_date))
    trips = grouped.groupBy("day_type", "hour").agg(
        F.sum("trips").alias("total_trips"), F.count_if(F.col("_nth") == 1).alias("_first")
    )
    return trips.withColumn("days", F.sum("_first").over(Window.partitionBy("day_type"))).select(
        "hour", "day_type", "total_trips", "days", (F.col("total_trips") / F.col("days")).alias("avg_trips_per_day")
    )


def borough_monthly_average(zoned: DataFrame) -> DataFrame:
    """Zoned trips per pickup borough and month divided by the number of
    years in which that borough has trips in that month."""
    per_year = zoned.groupBy("pickup_borough", "month", "year").agg(_count_all().alias("n"))
    return per_year.groupBy("pickup_borough", "month").agg(
        F.sum("n").cast("bigint").alias("total_trips"),
        _count_all().alias("years"),
    ).withColumn("avg_trips_per_year", F.col("total_trips") / F.col("years"))
