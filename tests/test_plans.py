"""Physical plan properties: pushdown, broadcast lookups, no Python in the
hot path, and one scan of each trip table per report."""

from __future__ import annotations

import re

import pytest

from farebox.plans import audits, demand


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    demand.trips_by_hour_weekend,
    demand.trips_by_hour_weekday,
    demand.trips_by_borough_month,
    demand.trips_by_year,
    demand.top_payment_by_day_type,
    demand.top_payment_by_month,
    demand.od_borough_matrix,
    demand.hourly_demand_by_zone,
    demand.rolling_7day_trips,
    demand.month_over_month_growth,
    demand.hourly_average_per_day,
]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_report_scans_each_trip_table_once_and_pushes_ranges(spark, tables_dir, query):
    plan = formatted(query(spark, tables_dir))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(trip_records\w*)\.parquet\]", plan)
    assert sorted(scans) == ["trip_records", "trip_records_legacy"]
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    trip_pushed = [p for p in pushed if "trip_distance" in p]
    assert len(trip_pushed) == 2
    assert all("GreaterThanOrEqual(trip_distance,1.0E-5)" in p and "LessThanOrEqual(trip_distance,100.0)" in p
               for p in trip_pushed)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_zone_lookups_are_broadcast(spark, tables_dir):
    plan = formatted(demand.trips_with_zones(spark, tables_dir))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = formatted(demand.trips_by_year(spark, tables_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "tpep_" in line]
    assert schemas
    for s in schemas:
        assert "fare_amount" not in s and "tip_amount" not in s and "store_and_fwd_flag" not in s


def test_profiles_take_one_pass(spark, tables_dir):
    plan = formatted(audits.column_profile(spark, tables_dir))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(trip_records\w*)\.parquet\]", plan)
    assert sorted(scans) == ["trip_records", "trip_records_legacy"]


def test_report_counts_read_the_trips_once(spark, tables_dir):
    from farebox.operators import reports
    from farebox.plans.inputs import cleaned_trips, zone_table

    plan = formatted(reports.trip_counts(cleaned_trips(spark, tables_dir), zone_table(spark, tables_dir)))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(trip_records\w*)\.parquet\]", plan)
    assert sorted(scans) == ["trip_records", "trip_records_legacy"]
    assert "SortMergeJoin" not in plan
