"""The file jobs on small drifting trees written by the tests themselves.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farebox.plans import jobs
from farebox.schemas import CANONICAL_SCHEMA
from farebox.sources.files import file_schemas, list_source_files
from farebox.sources.paths import scanned_file_name
from farebox.sources.readers import scan_canonical_tree, scan_partitioned, scan_zone_csv
from farebox.sources.sinks import finish_replacement, sink_parquet, sink_periods

T0 = dt.datetime(2021, 1, 3, 8, 0, 0)


def _write_file(spark, df, path):
    """Write ``df`` as exactly one Parquet file at ``path``."""
    staging = path + ".staging"
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    os.replace(os.path.join(staging, part), path)


def _tree(spark, root):
    newer = spark.createDataFrame(
        [(2, T0, T0 + dt.timedelta(minutes=5), 1.0, 2.5, 1.0, "N", 10, 20, 1, 9.0, 0.5, 0.5, 1.0, 0.0, 0.3, 11.3, 2.5, 0.0)],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
        "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, airport_fee double",
    )
    legacy = spark.createDataFrame(
        [(1, T0, T0 + dt.timedelta(minutes=7), 300, 1.0, 1, "Y", 10, 20, 2, 7.0, 0.0, 0.5, 0.0, 0.0, 0.3, 7.8, None, None)],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge bigint, Airport_fee bigint",
    )
    _write_file(spark, newer, f"{root}/2021/trips_2021-01.parquet")
    _write_file(spark, legacy, f"{root}/2019 data/trips_2019-12.parquet")


def test_list_and_drift(spark, work_dir):
    root = f"{work_dir}/raw"
    _tree(spark, root)
    files = sorted(tuple(r) for r in list_source_files(spark, root).select("file_path", "period").collect())
    assert files == [("2019 data/trips_2019-12.parquet", "2019-12"), ("2021/trips_2021-01.parquet", "2021-01")]
    ids = {r.file_path: r.schema_id for r in list_source_files(spark, root).collect()}
    assert ids == {r.file_path: r.schema_id for r in list_source_files(spark, root).collect()}
    assert len(set(ids.values())) == 2
    drift = {(r.file_path, r.column_name): r.column_type for r in file_schemas(list_source_files(spark, root)).collect()}
    assert drift[("2021/trips_2021-01.parquet", "passenger_count")] == "double"
    assert drift[("2019 data/trips_2019-12.parquet", "passenger_count")] == "bigint"
    assert drift[("2019 data/trips_2019-12.parquet", "Airport_fee")] == "bigint"
    assert drift[("2021/trips_2021-01.parquet", "tpep_pickup_datetime")] == "timestamp_ntz"


def test_reconcile_and_refresh(spark, work_dir):
    root, out = f"{work_dir}/raw", f"{work_dir}/canonical"
    _tree(spark, root)
    assert jobs.reconcile_schemas(spark, root, out) == ["2019-12", "2021-01"]
    rows = {r.period: r for r in scan_partitioned(spark, out, CANONICAL_SCHEMA).collect()}
    assert rows["2019-12"].passenger_count is None
    assert rows["2019-12"].airport_fee is None and rows["2021-01"].passenger_count == 1
    assert scan_canonical_tree(spark, out).schema == CANONICAL_SCHEMA
    before = os.listdir(f"{out}/period=2019-12")
    jobs.reconcile_schemas(spark, root, out, ["2021-01"])
    assert os.listdir(f"{out}/period=2019-12") == before
    assert scan_canonical_tree(spark, out).count() == 2
    counts = sorted(tuple(r) for r in jobs.reconcile_row_counts(spark, root, out).collect())
    assert counts == [("2019-12", 1, 1), ("2021-01", 1, 1)]


def test_reconcile_rejects_collisions_and_bad_outputs(spark, work_dir):
    root = f"{work_dir}/raw"
    _tree(spark, root)
    _write_file(spark, spark.createDataFrame([(1,)], "VendorID int"), f"{root}/other/trips_2021-01.parquet")
    out = f"{work_dir}/canonical"
    with pytest.raises(jobs.PeriodCollision):
        jobs.reconcile_schemas(spark, root, out)
    assert not os.path.exists(out)
    with pytest.raises(ValueError):
        jobs.reconcile_schemas(spark, root, "")
    with pytest.raises(ValueError):
        jobs.reconcile_schemas(spark, root, f"{root}/inside")


def test_sink_overwrites(spark, work_dir):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    target = f"{work_dir}/out"
    sink_parquet(df, target)
    sink_parquet(df, target)
    assert spark.read.parquet(target).count() == 2
    with pytest.raises(ValueError):
        sink_parquet(df, target, inputs=[work_dir])


def test_periods_are_written_without_sorting(spark, work_dir, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, write = spark.conf.get(name), [], DataFrameWriter.parquet

    def noted(writer, *args, **options):
        during.append(int(spark.conf.get(name)))
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    # More periods than a task may write at a time.
    rows = spark.range(0, 1200, 1, 1).select("id", F.concat(F.lit("p"), F.col("id") % 120).alias("period"))
    sink_periods(rows, f"{work_dir}/periods")
    assert during[0] > 1 and spark.conf.get(name) == before
    assert sorted(map(tuple, spark.read.parquet(f"{work_dir}/periods").collect())) == sorted(map(tuple, rows.collect()))


def test_zone_csv_keeps_text(spark, work_dir):
    path = f"{work_dir}/zones.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,Airfield,North Runway,Airfield\n'
                '2,Eastmere,"Salt Marsh, East",Outer Zone\n3,Northreach,Café Row ,N/A\n264,Unknown,NA,N/A\n,,,\n')
    rows = scan_zone_csv(spark, path).collect()
    assert len(rows) == 5
    assert rows[1].Zone == "Salt Marsh, East"
    assert rows[2].Zone == "Café Row "
    assert rows[3].Zone == "NA" and rows[3].service_zone == "N/A"
    assert tuple(rows[4]) == (None, None, None, None)


def test_command_line_runs_the_jobs(spark, work_dir):
    from farebox.__main__ import main
    from farebox.sources.readers import scan_cleaned_trips

    root = f"{work_dir}/raw"
    _tree(spark, root)
    from farebox.settings import cluster_conf

    before = {k: spark.conf.get(k, None) for k in cluster_conf(1)}
    assert main(["reconcile", "--input", root, "--output", f"{work_dir}/canonical"]) == 0
    assert main(["refresh", "--input", root, "--output", f"{work_dir}/canonical", "--periods", "2021-01", "--tune"]) == 0
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    assert main(["clean", "--input", f"{work_dir}/canonical", "--output", f"{work_dir}/cleaned"]) == 0
    assert scan_cleaned_trips(spark, f"{work_dir}/cleaned").count() == 1
    assert main(["stream-clean", "--input", root, "--output", f"{work_dir}/streamed",
                 "--checkpoint", f"{work_dir}/ckpt"]) == 0
    assert spark.read.parquet(f"{work_dir}/streamed").count() == 1


def test_refresh_empties_a_period_that_lost_all_rows(spark, work_dir):
    from farebox.plans.inputs import canonical_trips
    from farebox.plans.jobs import refresh_cleaned_periods
    from tests.conftest import data_dir

    canonical, cleaned = f"{work_dir}/canonical", f"{work_dir}/cleaned"
    trips = canonical_trips(spark, data_dir("sf0.001")).limit(200)
    for period in ("2021-01", "2021-02"):
        trips.write.parquet(f"{canonical}/period={period}")
    refresh_cleaned_periods(spark, canonical, cleaned)
    before = dict(map(tuple, spark.read.parquet(cleaned).groupBy("period").count().collect()))
    # A made-up re-delivery in which the cleaning rules reject every trip.
    trips.withColumn("trip_distance", F.lit(0.0)).write.mode("overwrite").parquet(f"{canonical}/period=2021-02")
    refresh_cleaned_periods(spark, canonical, cleaned, ["2021-02"])
    after = dict(map(tuple, spark.read.parquet(cleaned).groupBy("period").count().collect()))
    assert before.keys() == {"2021-01", "2021-02"} and after == {"2021-01": before["2021-01"]}


def test_file_names_are_decoded(spark, work_dir):
    for name in ("trips_2021 01.parquet", "trips_a+b%20.parquet"):
        pq.write_table(pa.table({"n": [1]}), f"{work_dir}/{name}")
    found = spark.read.parquet(work_dir).select(scanned_file_name().alias("name")).collect()
    assert sorted(r.name for r in found) == ["trips_2021 01.parquet", "trips_a+b%20.parquet"]


def test_failed_overwrite_leaves_the_old_table(spark, work_dir):
    target = f"{work_dir}/table"
    sink_parquet(spark.range(5), target)
    # A made-up failure in the middle of the rows.
    failing = spark.range(100).select(F.when(F.col("id") == 77, F.raise_error(F.lit("no"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        sink_parquet(failing, target)
    assert spark.read.parquet(target).count() == 5
    sink_parquet(spark.range(7), target)
    assert spark.read.parquet(target).count() == 7


def test_replacing_keeps_one_previous_table_and_survives_a_kill(spark, work_dir):
    target = f"{work_dir}/table"
    for rows in (5, 6, 7):
        sink_parquet(spark.range(rows), target)
    assert sorted(os.listdir(work_dir)) == ["_previous-table", "table"]
    assert spark.read.parquet(f"{work_dir}/_previous-table").count() == 6
    # Killed after the first move: the old table is aside and nothing stands under its name.
    os.rename(target, f"{work_dir}/_replaced-table")
    finish_replacement(spark, target)
    assert spark.read.parquet(target).count() == 7
    # Killed after the second move.
    os.rename(f"{work_dir}/_previous-table", f"{work_dir}/_replaced-table")
    sink_parquet(spark.range(8), target)
    assert spark.read.parquet(target).count() == 8
    assert sorted(os.listdir(work_dir)) == ["_previous-table", "table"]


def test_processed_period_without_rows_is_emptied(spark, work_dir):
    from farebox.sources.sinks import sink_periods

    target = f"{work_dir}/periods"
    rows = spark.createDataFrame([(1, "2020-01"), (2, "2020 02"), (3, "2020-03")], "n int, period string")
    sink_periods(rows, target)
    sink_periods(rows.where("n = 1"), target, processed=["2020-01", "2020 02"])
    assert sorted(r[0] for r in spark.read.schema("n int, period string").parquet(target).select("n").collect()) == [1, 3]
    sink_periods(rows.limit(0), target, processed=["2020-03"])
    assert [r[0] for r in spark.read.schema("n int, period string").parquet(target).select("n").collect()] == [1]
