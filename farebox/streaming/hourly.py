"""Trips per pickup zone and hour over a stream of monthly files, each hour written once.

A month's file may hold trips from a day before the month to a day after it.
The watermark trails the latest such trip by two days, so it never passes the
first trip that the next file may hold, and the state keeps only hours that
can still get trips. Trips further from their file's month are misdated. They
would close hours too early or come too late, so they stay out of the state:
each micro-batch writes its own counts of them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.quality import DEFAULT_RULES, CleaningRules, clean
from farebox.schemas import CANONICAL_SCHEMA, PERIOD
from farebox.sources.sinks import make_folder, sink_parquet_once

HOURS_SCHEMA = "pickup_location_id smallint, pickup_hour timestamp_ntz, trips bigint"
#: A month after all real ones; a trip in it closes every earlier hour.
LAST_PERIOD = datetime(9998, 1, 1)


def is_misdated(pickup: str = "tpep_pickup_datetime", period: str = PERIOD):
    """Whether a pickup lies a day or more outside the month (``YYYY-MM``) of its file."""
    # Whole days decide, and dates take far less time for each trip than parsed timestamps.
    month, day = F.concat(F.col(period), F.lit("-01")).cast("date"), F.to_date(pickup)
    return (day < F.date_sub(month, 1)) | (day > F.add_months(month, 1))


def count_hours(
    trips: DataFrame, output_path: str, checkpoint: str, rules: CleaningRules = DEFAULT_RULES, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start counting a canonical stream with periods; files come in ascending order of period.

    The first query appends each hour when no later file can change it, the
    second each batch's counts of misdated trips. Both go on from their
    checkpoints after a stop; a repeated batch is not written again.
    """
    # Watermarks need an instant, so wall-clock times count as UTC ones here.
    instant = F.expr("timestamp_seconds(timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', tpep_pickup_datetime))")
    cleaned = clean(trips, rules, keep=(PERIOD,)).select(
        "pickup_location_id", instant.alias("pickup"), is_misdated().alias("misdated")
    )
    start = F.expr("timestampadd(SECOND, unix_seconds(hour.start), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    counted = lambda rows: rows.groupBy(F.window("pickup", "1 hour").alias("hour"), "pickup_location_id").agg(F.count(F.lit(1)).alias("trips")).select(
        "pickup_location_id", start.alias("pickup_hour"), "trips"
    )

    def write_misdated(batch: DataFrame, batch_id: int) -> None:
        sink_parquet_once(counted(batch), f"{output_path}/misdated/batch={batch_id}")

    final = counted(cleaned.where("NOT misdated").withWatermark("pickup", "48 hours"))
    writers = (
        final.writeStream.format("parquet").option("path", f"{output_path}/final").outputMode("append"),
        cleaned.where("misdated").writeStream.foreachBatch(write_misdated),
    )
    when = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return tuple(
        writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(**when).start()
        for name, writer in zip(("final", "misdated"), writers)
    )


def end_stream(spark: SparkSession, staged_root: str) -> None:
    """Tell the counts that no further file comes, so that the last hours are written too.

    This adds one row, a trip in a month after all others, whose own hour is never written.
    """
    values = {
        "tpep_pickup_datetime": LAST_PERIOD, "tpep_dropoff_datetime": LAST_PERIOD, "passenger_count": 1, "trip_distance": 1.0,
    }
    row = [values.get(name) for name in CANONICAL_SCHEMA.fieldNames()]
    end = spark.createDataFrame([row], CANONICAL_SCHEMA).withColumn(PERIOD, F.lit(f"{LAST_PERIOD:%Y-%m}"))
    sink_parquet_once(end, f"{staged_root.rstrip('/')}/batch=end")


def read_hours(spark: SparkSession, output_path: str) -> DataFrame:
    """The counts so far: pickup_location_id, pickup_hour, misdated, trips."""
    make_folder(spark, f"{output_path}/misdated")
    final = spark.read.schema(HOURS_SCHEMA).parquet(f"{output_path}/final")
    apart = spark.read.schema(HOURS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{output_path}/misdated")
    apart = apart.groupBy("pickup_location_id", "pickup_hour").agg(F.sum("trips").alias("trips"))
    columns = lambda rows, misdated: rows.select("pickup_location_id", "pickup_hour", F.lit(misdated).alias("misdated"), "trips")
    return columns(final, False).union(columns(apart, True))
