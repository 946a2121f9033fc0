"""Continuous cleaning, deduplication and report counts over canonical streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import reports
from farebox.operators.quality import CleaningRules, DEFAULT_RULES, clean
from farebox.operators.zones import join_zones
from farebox.schemas import CANONICAL_COLUMNS
from farebox.sources.sinks import sink_parquet


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def stream_clean_trips(
    trips: DataFrame, output_path: str, checkpoint: str, rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean a canonical stream row by row and append to a Parquet table.

    The file sink commits each batch in its own log, so a restart neither
    loses nor duplicates rows.
    """
    writer = (
        clean(trips, rules)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def stream_dedupe_trips(
    trips: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Emit each distinct canonical row once for the whole stream.

    The state holds every distinct row seen (no watermark), keyed by the full
    row and spread over the state store's partitions; it lives in the
    checkpoint, so a restart does not re-emit rows.
    """
    writer = (
        trips.dropDuplicates(CANONICAL_COLUMNS)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def _snapshot_writer(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sink_parquet(batch, output_path)

    return write


def stream_hour_counts(
    trips: DataFrame, output_path: str, checkpoint: str, rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep weekend and weekday trips per hour up to date over a canonical stream.

    The running counts are streaming state (one row per hour); each batch
    rewrites the full, small result, so a replayed batch is harmless.
    """
    counts = reports.hour_counts(clean(trips, rules))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def stream_borough_month_counts(
    trips: DataFrame, zones: DataFrame, output_path: str, checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES, available_now: bool = True,
) -> StreamingQuery:
    """Keep zoned trips per pickup borough and month up to date over a stream.

    The zone table is static and broadcast into the stream-static join.
    """
    counts = reports.borough_month_counts(join_zones(clean(trips, rules), zones))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_hour_report(spark: SparkSession, counts_path: str, on_weekends: bool = True) -> DataFrame:
    """The hour report from the running counts written by :func:`stream_hour_counts`."""
    return reports.hour_report(spark.read.parquet(counts_path), on_weekends)


def read_borough_month_report(spark: SparkSession, counts_path: str) -> DataFrame:
    """The borough report from the running counts written by :func:`stream_borough_month_counts`."""
    return reports.borough_month_report(spark.read.parquet(counts_path))
