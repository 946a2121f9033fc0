"""Streams of arriving monthly files and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from farebox.plans.jobs import PeriodCollision, read_reconciled
from farebox.schemas import CANONICAL_SCHEMA, PERIOD
from farebox.sources.files import describe_listing, schema_fingerprints
from farebox.sources.sinks import make_folder, sink_parquet_once, sink_periods


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_arrivals(spark: SparkSession, root: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files appearing below ``root`` (column ``path``).

    The file contents are not read by this source; the checkpoint records
    which files were seen, so each file is delivered once.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(root)
        .select("path")
    )


def _arrived_before(periods: DataFrame, arrived: str, batch_id: int) -> list:
    """One of ``periods`` that another batch has recorded, if there is any; otherwise record them."""
    spark = periods.sparkSession
    make_folder(spark, arrived)
    known = spark.read.schema("period string, batch bigint").parquet(arrived).where(F.col("batch") != batch_id)
    clash = periods.join(known, "period").limit(1).collect()
    if not clash:
        sink_parquet_once(periods, f"{arrived}/batch={batch_id}")
    return clash


def reconcile_arrivals(batch: DataFrame, root: str, arrived: str | None = None, batch_id: int = 0) -> DataFrame:
    """Canonical rows (plus period) of the files in one micro-batch of arrivals.

    Two files of one period are an error before any row is written, whether
    they arrive in one batch or in different ones: ``arrived`` names the
    folder that records each batch's periods. A replayed batch finds its own
    record and passes. Re-delivered periods go through the refresh jobs.
    """
    spark = batch.sparkSession
    files = schema_fingerprints(describe_listing(batch, root)).persist()
    clash = files.groupBy("period").count().where(F.col("count") > 1).limit(1).collect()
    if not clash and arrived:
        clash = _arrived_before(files.select("period"), arrived, batch_id)
    if clash:
        files.unpersist()
        raise PeriodCollision(f"several arriving files give period {clash[0]['period']}")
    trips = read_reconciled(spark, files)
    files.unpersist()
    return trips


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_monthly_files(
    spark: SparkSession,
    raw_root: str,
    canonical_root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Reconcile each arriving file and write its rows into its period folder.

    A replayed batch rewrites the same period folders (dynamic overwrite), so
    a restart neither loses nor repeats a file.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        trips = reconcile_arrivals(batch, raw_root, f"{checkpoint.rstrip('/')}/arrived", batch_id)
        sink_periods(trips, canonical_root, [raw_root])

    return _start(file_arrivals(spark, raw_root, files_per_trigger), handle, checkpoint, available_now,
                  f"ingest-{abs(hash(canonical_root)) % 10**6}")


def stage_canonical_batches(
    spark: SparkSession,
    raw_root: str,
    staged_root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    with_period: bool = False,
) -> StreamingQuery:
    """Append the canonical rows of arriving files as one folder per micro-batch.

    The folder of a batch is written once: a replayed batch finds it
    committed and writes nothing, so a stream reading ``staged_root`` sees
    every row exactly once. ``with_period`` keeps the month of each row's file.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        trips = reconcile_arrivals(batch, raw_root, f"{checkpoint.rstrip('/')}/arrived", batch_id)
        trips = trips if with_period else trips.drop("period")
        sink_parquet_once(trips, f"{staged_root.rstrip('/')}/batch={batch_id}")

    return _start(file_arrivals(spark, raw_root, files_per_trigger), handle, checkpoint, available_now,
                  f"stage-{abs(hash(staged_root)) % 10**6}")


def canonical_stream(
    spark: SparkSession, staged_root: str, files_per_trigger: int | None = None, with_period: bool = False
) -> DataFrame:
    """Canonical trips as a stream over the staged batch folders.

    The folder is created if the first batch hasn't arrived yet. ``with_period``
    reads the month of each row's file too, if it was staged.
    """
    make_folder(spark, staged_root)
    schema = StructType([*CANONICAL_SCHEMA.fields, StructField(PERIOD, StringType())]) if with_period else CANONICAL_SCHEMA
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(staged_root)
