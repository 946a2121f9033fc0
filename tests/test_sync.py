"""A cleaned table follows a changing tree of files by their content."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farebox.plans.sync import sync_cleaned_periods
from farebox.schemas import CANONICAL_SCHEMA, CLEANED_SCHEMA
from farebox.sources.readers import scan_partitioned

# Made-up trips: (vendor, passengers) per monthly file; 9 passengers are rejected by cleaning.
OLD = {"2021-01": [(1, 1)], "2021-02": [(1, 1), (2, 2), (2, 2)], "2021-03": [(1, 1), (2, 2)], "2021-04": [(1, 1)], "2021-05": [(None, 1)]}
NEW = {"2021-02": [(2, 2), (1, 1), (2, 2)], "2021-03": [(1, 1), (1, 1), (2, 2)], "2021-04": [(1, 9)], "2021-05": [(1, 1)],
       "2021-06": [], "2021-07": [(2, 3)]}


def deliver(spark, root, files):
    for period, rows in files.items():
        at = dt.datetime.fromisoformat(f"{period}-10")
        blank = {f: None for f in CANONICAL_SCHEMA.fieldNames()}
        trips = [tuple((blank | {"vendor_id": v, "passenger_count": p, "trip_distance": 2.0, "tpep_pickup_datetime": at,
                                 "tpep_dropoff_datetime": at}).values()) for v, p in rows]
        df = spark.createDataFrame(trips, CANONICAL_SCHEMA).withColumnRenamed("vendor_id", "VendorID")
        df.coalesce(1).write.parquet(f"{root}-{period}")
        part = next(f for f in os.listdir(f"{root}-{period}") if f.startswith("part-"))
        os.makedirs(root, exist_ok=True)
        os.rename(f"{root}-{period}/{part}", f"{root}/trips_{period}.parquet")


def test_only_changed_periods_are_written(spark, work_dir):
    deliver(spark, f"{work_dir}/old", OLD)
    deliver(spark, f"{work_dir}/new", NEW)
    table, prints = f"{work_dir}/cleaned", f"{work_dir}/prints"
    run = lambda tree: [tuple(r) for r in sync_cleaned_periods(spark, f"{work_dir}/{tree}", table, prints).collect()]
    assert run("old") == [(p, "added", 0, len(rows)) for p, rows in OLD.items()]
    untouched = sorted(os.listdir(f"{table}/period=2021-02"))
    changes = [
        ("2021-01", "removed", 1, 0), ("2021-02", "unchanged", 3, 3), ("2021-03", "replaced", 2, 3),
        ("2021-04", "replaced", 1, 0), ("2021-05", "replaced", 1, 1), ("2021-07", "added", 0, 1),
    ]
    assert run("new") == changes
    assert sorted(os.listdir(f"{table}/period=2021-02")) == untouched
    rows = scan_partitioned(spark, table, CLEANED_SCHEMA).groupBy("period").agg(F.count("passenger_count")).collect()
    assert sorted(map(tuple, rows)) == [(p, after) for p, _, _, after in changes if after]
    assert all(action == "unchanged" for _, action, _, _ in run("new"))
