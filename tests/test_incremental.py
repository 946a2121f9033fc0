"""Reports kept from per-period partial counts equal a full recomputation,
also after some periods are refreshed. Files are slices of the sf0.001
tables written here (test input only)."""

from __future__ import annotations

import os

from farebox.operators import reports
from farebox.operators.zones import join_zones
from farebox.plans import incremental, jobs
from farebox.plans.inputs import table_path
from farebox.schemas import CLEANED_SCHEMA
from farebox.sources.readers import scan_partitioned
from tests.compare import rows_equal
from tests.test_streaming import PERIODS, _deliver


def _expected(spark, cleaned_root, zones):
    cleaned = scan_partitioned(spark, cleaned_root, CLEANED_SCHEMA).drop("period")
    parts = [
        ("average_by_hour_weekends", reports.trips_by_hour(cleaned, True)),
        ("average_by_hour_weekdays", reports.trips_by_hour(cleaned, False)),
        ("average_trips_by_borough", reports.trips_by_borough_month(join_zones(cleaned, zones))),
        ("average_trips_by_year", reports.trips_by_year(cleaned)),
    ]
    rows = []
    for name, df in parts:
        for r in df.collect():
            d = r.asDict()
            rows.append((name, d.get("hour"), d.get("year"), d.get("pickup_borough"), d.get("month"),
                         d["total_trips"], d["avg_trips"]))
    return rows


def test_counts_table_gives_the_full_reports(spark, work_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw, inbox = f"{work_dir}/raw", f"{work_dir}/inbox"
    canonical, cleaned, counts = f"{work_dir}/canonical", f"{work_dir}/cleaned", f"{work_dir}/counts"
    zone_csv = f"{work_dir}/zones.csv"
    pdf = spark.read.parquet(table_path(tables, "taxi_zones")).toPandas()
    pdf["LocationID"] = pdf["LocationID"].astype("Int64")
    pdf.to_csv(zone_csv, index=False)
    zones = spark.read.parquet(table_path(tables, "taxi_zones"))

    _deliver(spark, tables, raw, PERIODS)
    jobs.reconcile_schemas(spark, raw, canonical)
    jobs.refresh_cleaned_periods(spark, canonical, cleaned)
    incremental.write_partial_counts(spark, cleaned, zone_csv, counts)
    got = [tuple(r) for r in incremental.reports_from_counts(spark, counts).collect()]
    rows_equal(got, _expected(spark, cleaned, zones))

    refreshed = PERIODS[-2:]
    _deliver(spark, tables, inbox, refreshed)
    jobs.reconcile_schemas(spark, inbox, canonical, refreshed)
    jobs.refresh_cleaned_periods(spark, canonical, cleaned, refreshed)
    before = sorted(os.listdir(f"{counts}/period={PERIODS[0]}"))
    incremental.write_partial_counts(spark, cleaned, zone_csv, counts, refreshed)
    assert sorted(os.listdir(f"{counts}/period={PERIODS[0]}")) == before
    got = [tuple(r) for r in incremental.reports_from_counts(spark, counts).collect()]
    rows_equal(got, _expected(spark, cleaned, zones))
