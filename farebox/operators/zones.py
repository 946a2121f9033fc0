"""Lookups of trips into the taxi zone table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = (("pickup", "pickup_location_id"), ("dropoff", "dropoff_location_id"))
ZONE_ATTRIBUTES = (("Borough", "borough"), ("Zone", "zone"), ("service_zone", "service_zone"))


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone rows with a usable id, one per id (copies of a row collapse).

    The all-null last record of the lookup has no id and matches nothing.
    """
    return zones.where(F.col("LocationID").isNotNull()).dropDuplicates(["LocationID"])


def join_zones(
    trips: DataFrame,
    zones: DataFrame,
    how: str = "inner",
    roles=ROLES,
    attributes=ZONE_ATTRIBUTES,
) -> DataFrame:
    """Attach ``<role>_borough``, ``<role>_zone`` and ``<role>_service_zone``.

    Two independent lookups, one per role, each a join on the role's id. With
    the default inner join a trip lacking either zone is dropped. Spark
    broadcasts the zone table while its bytes are below the session's
    threshold, so the trip side doesn't shuffle and a hot pickup zone cannot
    skew the join.
    """
    dim = zone_dimension(zones)
    out = trips
    added = []
    for role, key in roles:
        side = dim.select(
            F.col("LocationID").alias(key),
            *[F.col(src).alias(f"{role}_{name}") for src, name in attributes],
        )
        out = out.join(side, on=key, how=how)
        added += [f"{role}_{name}" for _, name in attributes]
    return out.select(*trips.columns, *added)


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame, roles=ROLES) -> DataFrame:
    """Trips per (role, location_id) whose id is null or has no zone.

    One scan: each trip yields one row per role, an anti join against the
    zone ids keeps the unmatched ones, and partial aggregation
    counts them before the shuffle.
    """
    ids = zone_dimension(zones).select(F.col("LocationID").alias("location_id"))
    pairs = ", ".join(f"'{role}', {key}" for role, key in roles)
    per_role = trips.selectExpr(f"stack({len(roles)}, {pairs}) as (role, location_id)")
    missing = per_role.join(ids, on="location_id", how="left_anti")
    return missing.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
