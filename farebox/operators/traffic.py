"""Trips that overlap in time or follow the same route: how many taxis demand needs.

Each operator takes cleaned trips and counts equal records as one trip. Time
is handled in short stretches (an hour, a day) that are worked on side by
side, so neither a busy day nor a busy route ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import cut_down, wall_micros, wall_time
from farebox.schemas import CANONICAL_COLUMNS

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def distinct_trips(cleaned: DataFrame) -> DataFrame:
    """One row per trip, with its pickup and drop-off in microseconds (``start``, ``end``).

    The six features follow from the canonical columns, so those decide what is equal.
    """
    trips = cleaned.select(*CANONICAL_COLUMNS, "hour").distinct()
    return trips.withColumns({"start": wall_micros("tpep_pickup_datetime"), "end": wall_micros("tpep_dropoff_datetime")})


def peak_trips_under_way(cleaned: DataFrame) -> DataFrame:
    """Each date's greatest number of trips under way at once, and when it was first reached.

    A trip is under way from its pickup until just before its drop-off. Trips
    are cut at full hours. Each hour then has its own running count of starts
    and ends, which begins with the trips that were already under way.
    """
    trips = distinct_trips(cleaned.where("tpep_dropoff_datetime > tpep_pickup_datetime")).select("start", "end")
    hours = trips.withColumn("clock_hour", F.explode(F.sequence(cut_down("start", HOUR), cut_down(F.col("end") - 1, HOUR), F.lit(HOUR))))
    begins = F.struct(F.greatest("start", "clock_hour").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    events = hours.select("clock_hour", F.inline(F.array(begins, ends))).where(F.col("at") < F.col("clock_hour") + HOUR)
    changes = events.groupBy("clock_hour", "at").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("clock_hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = changes.select("at", F.sum("change").over(running).alias("trips"))
    peak = F.max(F.struct("trips", (-F.col("at")).alias("earlier")))
    by_date = under_way.groupBy(cut_down("at", DAY).alias("day")).agg(peak.alias("peak")).where("peak.trips > 0")
    return by_date.select(
        wall_time("day").cast("date").alias("trip_date"),
        F.col("peak.trips").alias("peak_trips"),
        wall_time(-F.col("peak.earlier")).alias("peak_start"),
    )


def shareable_trips(cleaned: DataFrame, within_seconds: int = 300, seats: int = 4) -> DataFrame:
    """Trips per pickup zone and hour, and those that could have shared a taxi.

    Two trips can share if they run between the same two zones, are picked up
    within ``within_seconds`` and have at most ``seats`` passengers together.
    A trip has a partner if the nearest earlier or later pickup on its route
    with few enough passengers is close enough, so no pairs are formed. Pickups
    of one instant are counted together first. Routes are worked on day by
    day, with the pickups just outside a day as onlookers.
    """
    near = within_seconds * SECOND
    sizes = range(1, seats)
    trips = distinct_trips(cleaned)
    instants = trips.groupBy("pickup_location_id", "dropoff_location_id", "hour", "start").agg(
        F.count(F.lit(1)).alias("trips"), *[F.count_if(F.col("passenger_count") == p).alias(f"with_{p}") for p in sizes]
    )
    days = F.array_distinct(F.array(*[cut_down(F.col("start") + shift, DAY) for shift in (0, -near, near)]))
    spread = instants.withColumn("day", F.explode(days))

    route = Window.partitionBy("pickup_location_id", "dropoff_location_id", "day").rowsBetween(Window.unboundedPreceding, -1)
    at_most = {k: sum(F.col(f"with_{p}") for p in range(1, k + 1)) for k in sizes}
    pickup = {k: F.when(at_most[k] > 0, F.col("start")) for k in sizes}
    spread = spread.withColumns(
        {f"before_{k}": F.max(pickup[k]).over(route.orderBy("start")) for k in sizes}
        | {f"after_{k}": F.min(pickup[k]).over(route.orderBy(F.desc("start"))) for k in sizes}
    )
    shared = F.lit(0)
    for p in sizes:
        k = seats - p
        others = at_most[k] - (1 if p <= k else 0)
        close = (F.col("start") - F.col(f"before_{k}") <= near) | (F.col(f"after_{k}") - F.col("start") <= near)
        shared = shared + F.when((others > 0) | close, F.col(f"with_{p}")).otherwise(0)
    known_route = F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    own = spread.where(F.col("day") == cut_down("start", DAY))
    return own.groupBy("pickup_location_id", "hour").agg(
        F.sum("trips").alias("trips"), F.sum(F.when(known_route, shared).otherwise(0)).cast("bigint").alias("shareable_trips")
    )
