"""Parquet sinks: a whole-folder overwrite and a per-period overwrite.

A new table is complete before it takes the old one's place, so a run that
fails leaves the old table, and a rerun replaces what an earlier run left.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farebox.schemas import PERIOD
from farebox.sources.paths import check_output_path


#: Files that one task may write at a time; with rows of more periods, it sorts the rest.
OPEN_FILES = 100


@contextmanager
def unsorted_writes(spark):
    """Let a task write to several folders at once instead of sorting its rows by folder in memory."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _file_system(spark, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def _hidden_sibling(path: str) -> str:
    """A new folder name beside ``path`` that Spark's readers skip."""
    parent, _, name = path.rstrip("/").rpartition("/")
    hidden = f"_new-{name}-{uuid.uuid4().hex[:12]}"
    return f"{parent}/{hidden}" if parent or path.startswith("/") else hidden


def _folder_name(key: str) -> str:
    """A partition value as it stands in a folder name: special characters percent-encoded."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", key)


def _beside(path: str, role: str) -> str:
    """The folder next to ``path`` that holds another version of its table; Spark's readers skip it."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{role}-{name}"


def _move(spark, source: str, target: str) -> None:
    fs, path = _file_system(spark, source)
    if not fs.rename(path, _file_system(spark, target)[1]):
        raise RuntimeError(f"could not move {source} to {target}")


def finish_replacement(spark, path: str) -> None:
    """Make the table at ``path`` readable again if a replacement was killed while it changed places.

    Between its two moves a killed run leaves no folder under the table's
    name. The old table is put back then; its next replacement does this too.
    """
    fs, table = _file_system(spark, path)
    if fs.exists(_file_system(spark, _beside(path, "replaced"))[1]):
        _move(spark, _beside(path, "replaced"), _beside(path, "previous") if fs.exists(table) else path)


def sink_parquet(df: DataFrame, output_path: str, inputs=()) -> str:
    """Overwrite ``output_path`` with ``df`` as Parquet.

    An empty path, or one overlapping any of ``inputs``, is refused before
    anything is written. Where a table exists, the new rows are written once,
    to the folder ``_previous-<name>`` beside it. Then the two folders change
    places, so that folder keeps the replaced table until the next
    replacement. A run that fails before or between the moves leaves the old
    table (see :func:`finish_replacement` for killed ones).
    """
    check_output_path(output_path, inputs)
    spark = df.sparkSession
    finish_replacement(spark, output_path)
    fs, target = _file_system(spark, output_path)
    if not fs.exists(target):
        df.write.mode("overwrite").parquet(output_path)
        return output_path
    previous, replaced = _beside(output_path, "previous"), _beside(output_path, "replaced")
    df.write.mode("overwrite").parquet(previous)
    _move(spark, output_path, replaced)
    try:
        _move(spark, previous, output_path)
    except Exception:
        _move(spark, replaced, output_path)
        raise
    _move(spark, replaced, previous)
    return output_path


def sink_periods(df: DataFrame, output_path: str, inputs=(), partition: str = PERIOD, processed=()) -> str:
    """Write ``df`` into ``<output_path>/<partition>=<key>`` folders.

    Only the folders of keys present in ``df`` or named in ``processed`` are
    replaced; other periods stay untouched. A processed period without rows
    ends up empty. There is no shuffle before the write: the inputs are
    monthly files, so each scan task already writes into one or two period
    folders, and a hot period is written by as many tasks as it has input
    splits.
    """
    check_output_path(output_path, inputs)
    seen = Observation()
    with unsorted_writes(df.sparkSession):
        (
            df.observe(seen, F.collect_set(partition).alias("keys"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(output_path)
        )
    if processed:
        # Dynamic overwrite leaves the folder of a period that has no rows now as it was.
        for key in sorted(set(processed) - set(seen.get["keys"])):
            folder = f"{output_path.rstrip('/')}/{partition}={_folder_name(key)}"
            df.drop(partition).limit(0).write.mode("overwrite").parquet(folder)
    return output_path


def make_folder(spark, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)


def sink_parquet_once(df: DataFrame, output_path: str) -> bool:
    """Write ``df`` to ``output_path`` unless an earlier write is already there.

    The folder appears under its name only when it is complete, so a stream
    that watches its parent never sees part of a batch, and a replayed
    micro-batch writes nothing. Returns True when it wrote.
    """
    spark = df.sparkSession
    fs, target = _file_system(spark, output_path)
    if fs.exists(target):
        return False
    staged = _hidden_sibling(output_path)
    df.write.parquet(staged)
    fs.mkdirs(target.getParent())
    if not fs.rename(_file_system(spark, staged)[1], target):
        raise RuntimeError(f"could not move {staged} to {output_path}")
    return True
