"""Streaming jobs over monthly files that arrive in two waves, restarted
from their checkpoints in between, compared with the batch jobs.

Files are slices of the sf0.001 tables written here (test input only).
"""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farebox.operators import reports
from farebox.operators.profiles import deduplicate_trips
from farebox.operators.quality import clean
from farebox.plans.inputs import canonical_trips, table_path
from farebox.schemas import CANONICAL_COLUMNS, CANONICAL_SCHEMA, CLEANED_SCHEMA
from farebox.sources.readers import scan_partitioned
from farebox.streaming import arrivals, continuous, hourly
from tests.compare import rows_equal
from tests.test_file_jobs import _write_file

PERIODS = ["2019-11", "2019-12", "2021-01", "2021-02"]


@pytest.fixture(scope="module")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _deliver(spark, tables, raw, periods):
    for table in ("trip_records", "trip_records_legacy"):
        df = spark.read.parquet(table_path(tables, table))
        for period in periods:
            source = f"{period[:4]}/trips_{period}.parquet"
            rows = df.where(F.col("source_file") == source).drop("source_file")
            if rows.limit(1).count():
                _write_file(spark, rows, f"{raw}/{source}")


def _expected_canonical(spark, tables):
    files = [f"{p[:4]}/trips_{p}.parquet" for p in PERIODS]
    return canonical_trips(spark, tables, with_source=True).where(F.col("source_file").isin(files))


def _two_waves(spark, tables, raw, run):
    for wave in (PERIODS[:2], PERIODS[2:]):
        _deliver(spark, tables, raw, wave)
        run()


def test_ingest_then_restart(spark, small_tables, work_dir):
    raw, out, ckpt = f"{work_dir}/raw", f"{work_dir}/canonical", f"{work_dir}/ckpt"
    _two_waves(spark, small_tables, raw,
               lambda: arrivals.ingest_monthly_files(spark, raw, out, ckpt, files_per_trigger=1).awaitTermination())
    got = scan_partitioned(spark, out, CANONICAL_SCHEMA).drop("period")
    expected = _expected_canonical(spark, small_tables).select(*CANONICAL_COLUMNS)
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_stateful_streams_match_batch(spark, small_tables, work_dir):
    raw, staged = f"{work_dir}/raw", f"{work_dir}/staged"

    def run():
        arrivals.stage_canonical_batches(spark, raw, staged, f"{work_dir}/stage-ckpt", 2).awaitTermination()
        stream = arrivals.canonical_stream(spark, staged)
        continuous.stream_clean_trips(stream, f"{work_dir}/cleaned", f"{work_dir}/clean-ckpt").awaitTermination()
        continuous.stream_dedupe_trips(stream, f"{work_dir}/distinct", f"{work_dir}/dedupe-ckpt").awaitTermination()
        continuous.stream_hour_counts(stream, f"{work_dir}/hours", f"{work_dir}/hours-ckpt").awaitTermination()

    _two_waves(spark, small_tables, raw, run)
    canonical = _expected_canonical(spark, small_tables).select(*CANONICAL_COLUMNS)

    cleaned = spark.read.schema(CLEANED_SCHEMA).parquet(f"{work_dir}/cleaned")
    rows_equal([tuple(r) for r in cleaned.collect()], [tuple(r) for r in clean(canonical).collect()])

    distinct = spark.read.schema(CANONICAL_SCHEMA).parquet(f"{work_dir}/distinct")
    expected = deduplicate_trips(canonical).drop("copies")
    rows_equal([tuple(r) for r in distinct.collect()], [tuple(r) for r in expected.collect()])

    report = continuous.read_hour_report(spark, f"{work_dir}/hours", on_weekends=True)
    rows_equal([tuple(r) for r in report.collect()],
               [tuple(r) for r in reports.trips_by_hour(clean(canonical), True).collect()])


def test_replayed_batch_after_a_crash_is_not_duplicated(spark, small_tables, work_dir):
    from farebox.sources.sinks import sink_parquet_once

    raw, staged, ckpt = f"{work_dir}/raw", f"{work_dir}/staged", f"{work_dir}/ckpt"
    _deliver(spark, small_tables, raw, PERIODS)
    crashed = []

    def write_then_crash(batch, batch_id):
        trips = arrivals.reconcile_arrivals(batch, raw).drop("period")
        sink_parquet_once(trips, f"{staged}/batch={batch_id}")
        if not crashed:
            crashed.append(batch_id)
            # A made-up failure after the write and before the batch is committed.
            raise RuntimeError("simulated crash")

    query = (
        arrivals.file_arrivals(spark, raw, 1)
        .writeStream.foreachBatch(write_then_crash)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        query.awaitTermination()
    assert crashed == [0]
    arrivals.stage_canonical_batches(spark, raw, staged, ckpt, 1).awaitTermination()
    got = spark.read.schema(CANONICAL_SCHEMA).option("recursiveFileLookup", "true").parquet(staged)
    expected = _expected_canonical(spark, small_tables).select(*CANONICAL_COLUMNS)
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


@pytest.mark.parametrize("files_per_trigger", [1, 2])
def test_second_file_of_a_period_is_refused(spark, small_tables, work_dir, files_per_trigger):
    raw, out = f"{work_dir}/raw", f"{work_dir}/canonical"
    _deliver(spark, small_tables, raw, PERIODS[:1])
    ingest = lambda: arrivals.ingest_monthly_files(spark, raw, out, f"{work_dir}/ckpt", files_per_trigger).awaitTermination()
    ingest()
    first = spark.read.parquet(out).count()
    _deliver(spark, small_tables, f"{raw}/again", PERIODS[:1])
    with pytest.raises(Exception, match="several arriving files"):
        ingest()
    assert first > 0 and spark.read.parquet(out).count() == first


def test_hours_are_final_once_written(spark, work_dir):
    # Made-up trips: (month of the file, pickup).
    files = [
        ("2021-01", ["2020-12-31 00:00:00", "2021-01-05 10:59:59", "2021-01-05 10:00:00", "2021-02-01 23:59:59", "2021-02-02 00:00:00", "2009-01-01 00:10:00"]),
        ("2021-02", ["2021-01-31 00:00:00", "2021-02-01 23:00:00", "2021-01-30 23:59:59", "2021-02-14 08:00:00", "2098-06-01 00:00:00"]),
        ("2021-03", ["2021-03-03 08:30:00", "2021-02-28 01:00:00", "2009-01-01 00:50:00"]),
    ]
    staged, out, ckpt = f"{work_dir}/staged", f"{work_dir}/demand", f"{work_dir}/ckpt"
    expected, seen = Counter(), []

    def count():
        trips = arrivals.canonical_stream(spark, staged, with_period=True)
        for query in hourly.count_hours(trips, out, ckpt):
            query.awaitTermination()
        return {(r.pickup_location_id, r.pickup_hour, r.misdated): r.trips for r in hourly.read_hours(spark, out).collect()}

    for number, (period, pickups) in enumerate(files):
        first = datetime.strptime(period, "%Y-%m")
        following = (first + timedelta(days=31)).replace(day=1)
        rows = []
        for place, text in enumerate(pickups):
            pickup, zone = datetime.fromisoformat(text), None if place == 1 else 7
            misdated = not first - timedelta(days=1) <= pickup < following + timedelta(days=1)
            expected[zone, pickup.replace(minute=0, second=0), misdated] += 1
            values = {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup, "passenger_count": 1, "trip_distance": 2.0, "pickup_location_id": zone}
            rows.append([values.get(c) for c in CANONICAL_COLUMNS])
        spark.createDataFrame(rows, CANONICAL_SCHEMA).withColumn("period", F.lit(period)).write.parquet(f"{staged}/batch={number}")
        seen.append(count())
    hourly.end_stream(spark, staged)
    last = count()
    assert last == dict(expected)
    # What was written of well-dated trips never changed, and hours were written before the end.
    for before in seen:
        assert all(last[key] == trips for key, trips in before.items() if not key[2])
    assert any(not key[2] for key in seen[1])


def test_misdated_trips_are_told_by_their_day(spark):
    # Made-up pickups around both limits of a file of January.
    pickups = {"2020-12-30 23:59:59": True, "2020-12-31 00:00:00": False, "2021-02-01 23:59:59": False, "2021-02-02 00:00:00": True}
    rows = spark.createDataFrame([(p, "2021-01") for p in pickups], "at string, period string").repartition(2)
    told = rows.select("at", hourly.is_misdated(F.col("at").cast("timestamp_ntz")).alias("misdated"))
    assert dict(map(tuple, told.collect())) == pickups
    # Parsing a timestamp by a pattern for each trip takes longer than all other steps of the count.
    assert "gettimestamp" not in told._jdf.queryExecution().toString()
