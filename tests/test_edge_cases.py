"""Boundaries, nulls and ties of the operators, on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import file_period_key, month_name, payment_label, seconds_between
from farebox.operators import reports
from farebox.operators.conform import cast_columns, to_canonical
from farebox.operators.features import add_features
from farebox.operators.quality import (
    clean,
    fill_defaults,
    filter_distance,
    filter_elapsed_days,
    filter_passengers,
    quarantine_split,
    range_audit,
)
from farebox.operators.zones import join_zones
from farebox.schemas import CANONICAL_SCHEMA, CLEANED_COLUMNS, ZONE_SCHEMA

T0 = dt.datetime(2021, 3, 5, 10, 0, 0)


def trips(spark, rows):
    """Canonical trips from partial dicts; missing columns are null."""
    full = [tuple(r.get(f.name) for f in CANONICAL_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, CANONICAL_SCHEMA)


def test_distance_bounds(spark):
    values = [0.00001, 0.00005, 100.0, -1.0, 0.0, 100.01, float("nan"), None]
    df = trips(spark, [{"trip_distance": v} for v in values])
    kept = sorted(r.trip_distance for r in filter_distance(df).collect())
    assert kept == [0.00001, 0.00005, 100.0]


def test_passenger_bounds_drop_five(spark):
    df = trips(spark, [{"passenger_count": v} for v in [1, 4, 0, 5, 6, None]])
    assert sorted(r.passenger_count for r in filter_passengers(df).collect()) == [1, 4]


def test_elapsed_rule_is_under_twelve_hours(spark):
    cases = [
        (T0, T0 + dt.timedelta(seconds=43199), True),
        (dt.datetime(2021, 3, 5, 23, 50), dt.datetime(2021, 3, 6, 0, 10), True),
        (T0, T0, True),
        (T0, T0 - dt.timedelta(days=3), True),
        (T0, T0 + dt.timedelta(seconds=43200), False),
        (dt.datetime(2021, 3, 5, 1), dt.datetime(2021, 3, 5, 14), False),
        (T0, None, False),
    ]
    df = trips(spark, [{"tpep_pickup_datetime": p, "tpep_dropoff_datetime": d, "trip_distance": float(i)}
                       for i, (p, d, _) in enumerate(cases)])
    kept = {int(r.trip_distance) for r in filter_elapsed_days(df).collect()}
    assert kept == {i for i, (_, _, k) in enumerate(cases) if k}


def test_fill_defaults(spark):
    df = trips(spark, [{"congestion_surcharge": None, "airport_fee": float("nan"), "payment_type": None,
                        "passenger_count": None}])
    r = fill_defaults(df).collect()[0]
    assert (r.congestion_surcharge, r.airport_fee, r.payment_type, r.passenger_count) == (0.0, 0.0, 5, None)


def test_seconds_and_duration(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 0, 0, 0, 900000), dt.datetime(2021, 1, 1, 0, 0, 1, 100000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(seconds_between("b", "a")).first()[0] == 1
    d = trips(spark, [{"tpep_pickup_datetime": T0, "tpep_dropoff_datetime": T0 + dt.timedelta(seconds=90)},
                      {"tpep_pickup_datetime": T0, "tpep_dropoff_datetime": T0 - dt.timedelta(seconds=600)}])
    assert sorted(r.trip_duration_in_minutes for r in add_features(d).collect()) == [-10.0, 1.5]


def test_weekend_flag(spark):
    stamps = [dt.datetime(2021, 3, 5, 23, 59, 59), dt.datetime(2021, 3, 6), dt.datetime(2021, 3, 7, 23, 59, 59),
              dt.datetime(2021, 3, 8), None]
    df = trips(spark, [{"tpep_pickup_datetime": s, "trip_distance": float(i)} for i, s in enumerate(stamps)])
    got = [r.is_weekend for r in add_features(df).orderBy("trip_distance").collect()]
    assert got == [False, True, True, False, None]


def test_casts_truncate_and_null_out_of_range(spark):
    raw = spark.createDataFrame([(1.9, 3), (300.0, 4), (float("nan"), 5)], "passenger_count double, Airport_fee bigint")
    rows = cast_columns(raw).collect()
    assert [r.passenger_count for r in rows] == [1, None, None]
    assert dict(cast_columns(raw).dtypes)["Airport_fee"] == "double"
    assert to_canonical(raw).schema == CANONICAL_SCHEMA


def test_labels_and_month_names(spark):
    df = spark.createDataFrame([(1,), (5,), (0,), (99,), (None,)], "c tinyint")
    assert [r[0] for r in df.select(payment_label("c")).collect()] == ["Credit Card", "Unknown", "None", "None", None]
    m = spark.createDataFrame([(2,), (9,), (0,), (13,), (None,)], "m int")
    assert [r[0] for r in m.select(month_name("m")).collect()] == ["February", "September", None, None, None]


def test_file_period_key(spark):
    df = spark.createDataFrame([("a/trips_2020-01.parquet",), ("x_y/b/trips_2021-12.parquet",)], "p string")
    assert [r[0] for r in df.select(file_period_key("p")).collect()] == ["2020-01", "2021-12"]


def _cleaned(spark, rows):
    schema = T.StructType([T.StructField(c, T.ByteType() if c == "hour" else T.BooleanType()) for c in ("hour", "is_weekend")])
    return spark.createDataFrame(rows, schema)


def test_hour_report_divides_by_all_hours(spark):
    df = _cleaned(spark, [(1, True)] * 5 + [(2, False)])
    assert [tuple(r) for r in reports.trips_by_hour(df, True).collect()] == [(1, 5, 3.0)]
    assert [tuple(r) for r in reports.trips_by_hour(df, False).collect()] == [(2, 1, 1.0)]


def test_borough_report_divides_by_boroughs(spark):
    rows = [("A", 1)] * 3 + [("A", 2)] + [("B", 1)] * 2
    df = spark.createDataFrame(rows, "pickup_borough string, month tinyint")
    got = sorted(tuple(r) for r in reports.trips_by_borough_month(df).collect())
    assert got == [("A", 1, 3, 2.0), ("A", 2, 1, 1.0), ("B", 1, 2, 1.0)]


def test_distinct_count_counts_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "v int")
    assert df.agg(reports.distinct_with_null("v")).first()[0] == 2


def test_reports_on_empty_input(spark):
    empty = _cleaned(spark, [])
    assert reports.trips_by_hour(empty).count() == 0
    years = spark.createDataFrame([], "year int")
    assert reports.trips_by_year(years).count() == 0


def test_top_payment_ties_and_pooling(spark):
    days = [(1, True), (2, True)]
    df = spark.createDataFrame([(1, p, w) for p, w in days], "month tinyint, payment_type tinyint, is_weekend boolean")
    assert reports.top_payment_by_month(df).first().most_used_payment_type == 1
    assert reports.top_payment_by_day_type(df).first().most_used_payment_type == "Cash"
    pooled = [(1, 0, True)] * 2 + [(1, 99, True)] * 2 + [(1, 1, True)] * 3
    df2 = spark.createDataFrame(pooled, "month tinyint, payment_type tinyint, is_weekend boolean")
    assert reports.top_payment_by_day_type(df2).first().most_used_payment_type == "None"


def test_join_zones_two_independent_lookups(spark):
    zones = spark.createDataFrame([(1, "A", "z1", "s1"), (2, "B", "z2", "s2"), (None, None, None, None)], ZONE_SCHEMA)
    df = trips(spark, [{"pickup_location_id": 1, "dropoff_location_id": 2},
                       {"pickup_location_id": 1, "dropoff_location_id": 7},
                       {"pickup_location_id": 1, "dropoff_location_id": None}])
    rows = join_zones(df, zones).collect()
    assert len(rows) == 1
    assert (rows[0].pickup_borough, rows[0].dropoff_borough) == ("A", "B")


def test_clean_is_idempotent_and_quarantine_complements(spark, tables_dir):
    from farebox.plans.inputs import canonical_trips

    canonical = canonical_trips(spark, tables_dir)
    once = clean(canonical)
    twice = clean(once.select(*CANONICAL_SCHEMA.fieldNames()))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    kept, rejected = quarantine_split(canonical)
    assert kept.count() + rejected.count() == canonical.count()
    assert rejected.where(F.size("failed_rules") == 0).count() == 0
    assert kept.columns == CLEANED_COLUMNS


def test_range_audit_empty_input(spark):
    rows = range_audit(trips(spark, [])).collect()
    assert [(r.rule, r.total_rows, r.pct_out_of_range) for r in rows] == [("distance", 0, None), ("passengers", 0, None)]


@pytest.mark.parametrize("bad", ["", "   "])
def test_sink_refuses_empty_path(spark, bad):
    from farebox.sources.sinks import sink_parquet

    with pytest.raises(ValueError):
        sink_parquet(trips(spark, []), bad)


def test_sort_report_orders_by_all_keys(spark):
    rows = [("B", 2), ("A", 3), (None, 1), ("A", 1), ("B", 1)]
    df = spark.createDataFrame(rows, "pickup_borough string, month tinyint").repartition(3)
    got = [tuple(r) for r in reports.sort_report(df, ["pickup_borough", "month"]).collect()]
    assert got == [(None, 1), ("A", 1), ("A", 3), ("B", 1), ("B", 2)]


def test_written_reports_are_sorted(spark, tables_dir, work_dir):
    from farebox.plans import jobs
    from farebox.plans.outputs import write_cleaned_trips

    cleaned = write_cleaned_trips(spark, tables_dir, f"{work_dir}/cleaned")
    zones = f"{work_dir}/zones.csv"
    pdf = spark.read.parquet(f"{tables_dir}/taxi_zones.parquet").toPandas()
    pdf["LocationID"] = pdf["LocationID"].astype("Int64")
    pdf.to_csv(zones, index=False)
    written = jobs.run_reports_job(spark, cleaned, zones, f"{work_dir}/reports")
    keys = {"average_by_hour_weekends": ["hour"], "average_by_hour_weekdays": ["hour"],
            "average_trips_by_borough": ["pickup_borough", "month"], "average_trips_by_year": ["year"]}
    assert spark.read.parquet(written["average_trips_by_borough"]).count() > 0
    for name, path in written.items():
        parts = sorted(f for f in __import__("os").listdir(path) if f.startswith("part-"))
        seen = []
        for part in parts:
            seen += [tuple(r) for r in spark.read.parquet(f"{path}/{part}").select(*keys[name]).collect()]
        assert seen == sorted(seen, key=lambda t: tuple((v is not None, v) for v in t)), name


def test_every_report_is_empty_on_empty_input(spark):
    from farebox.schemas import CLEANED_SCHEMA

    cleaned = spark.createDataFrame([], CLEANED_SCHEMA)
    zoned = cleaned.withColumn("pickup_borough", F.lit(None).cast("string"))
    assert reports.trips_by_hour(cleaned, True).count() == 0
    assert reports.trips_by_hour(cleaned, False).count() == 0
    assert reports.trips_by_borough_month(zoned).count() == 0
    assert reports.trips_by_year(cleaned).count() == 0
    assert reports.top_payment_by_day_type(cleaned).count() == 0
    assert reports.top_payment_by_month(cleaned).count() == 0


def test_weekend_and_weekday_hours_add_up_to_years(spark, tables_dir):
    from farebox.plans.inputs import cleaned_trips

    cleaned = cleaned_trips(spark, tables_dir)
    weekend = reports.trips_by_hour(cleaned, True).agg(F.sum("total_trips")).first()[0]
    weekday = reports.trips_by_hour(cleaned, False).agg(F.sum("total_trips")).first()[0]
    years = reports.trips_by_year(cleaned).agg(F.sum("total_trips")).first()[0]
    assert weekend + weekday == years == cleaned.count()


def test_partition_sizing_grows_with_input():
    from farebox.settings import cluster_conf, shuffle_partitions_for

    assert shuffle_partitions_for(10 * 1024**2) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 10 * shuffle_partitions_for(10 * 1024**4) == 409_600
    assert cluster_conf(1)["spark.sql.adaptive.enabled"] == "true"
