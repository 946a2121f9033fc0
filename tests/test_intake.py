"""Damaged files are set apart and never change what other files publish."""

import os
from datetime import datetime

from farebox.plans import intake
from farebox.plans.jobs import reconcile_schemas
from farebox.schemas import CANONICAL_SCHEMA
from farebox.sources.readers import scan_partitioned
from tests.compare import rows_equal
from tests.test_file_jobs import _write_file


def _trips(spark, month, rows=3, schema="VendorID int, TPEP_pickup_datetime timestamp_ntz, trip_distance double"):
    return spark.createDataFrame([(i, datetime(2021, month, i + 1), i + 0.5) for i in range(rows)], schema)


def _published(spark, out):
    return [tuple(r) for r in scan_partitioned(spark, out, CANONICAL_SCHEMA).collect()]


def _report(rows):
    return {r.file_path: (r.reason, r.rows_published) for r in rows.collect()}


def test_broken_files_are_set_apart(spark, work_dir):
    sound, mixed = f"{work_dir}/sound", f"{work_dir}/mixed"
    for root in (sound, mixed):
        _write_file(spark, _trips(spark, 1), f"{root}/2021/trips_2021-01.parquet")
        _write_file(spark, _trips(spark, 2, rows=0), f"{root}/2021/trips_2021-02.parquet")
        _write_file(spark, _trips(spark, 8).drop("VendorID"), f"{root}/2021/trips_2021-08.parquet")
    # Made-up damage: a cut file, an empty one, a lost column, text for a number, and two files of one month.
    for month in (3, 4, 5, 6, 7):
        _write_file(spark, _trips(spark, month), f"{mixed}/2021/trips_2021-0{month}.parquet")
    with open(f"{mixed}/2021/trips_2021-03.parquet", "r+b") as file:
        file.truncate(os.path.getsize(file.name) // 2)
    open(f"{mixed}/2021/trips_2021-09.parquet", "wb").close()
    _write_file(spark, _trips(spark, 4).drop("TPEP_pickup_datetime"), f"{mixed}/2021/trips_2021-04.parquet")
    _write_file(spark, _trips(spark, 5).selectExpr("VendorID", "TPEP_pickup_datetime", "string(trip_distance) trip_distance"), f"{mixed}/2021/trips_2021-05.parquet")
    _write_file(spark, _trips(spark, 6), f"{mixed}/late/again_2021-06.parquet")
    # A broken file doesn't count as a second one of its month.
    _write_file(spark, _trips(spark, 7).drop("TPEP_pickup_datetime"), f"{mixed}/late/again_2021-07.parquet")
    _write_file(spark, _trips(spark, 7), f"{sound}/2021/trips_2021-07.parquet")

    out, apart = f"{work_dir}/canonical", f"{work_dir}/quarantine"
    report = _report(intake.publish_sound_files(spark, mixed, out, apart))
    broken = {
        "2021/trips_2021-03.parquet": "unreadable",
        "2021/trips_2021-09.parquet": "unreadable",
        "2021/trips_2021-04.parquet": "missing_column",
        "late/again_2021-07.parquet": "missing_column",
        "2021/trips_2021-05.parquet": "wrong_type",
        "2021/trips_2021-06.parquet": "same_period",
        "late/again_2021-06.parquet": "same_period",
    }
    sound_rows = {"01": 3, "02": 0, "07": 3, "08": 3}
    assert report == {path: (reason, 0) for path, reason in broken.items()} | {
        f"2021/trips_2021-{month}.parquet": (None, rows) for month, rows in sound_rows.items()
    }
    for path in broken:
        with open(f"{mixed}/{path}", "rb") as file, open(f"{apart}/{path}", "rb") as copy:
            assert file.read() == copy.read()
    reconcile_schemas(spark, sound, f"{work_dir}/expected")
    rows_equal(_published(spark, out), _published(spark, f"{work_dir}/expected"))
