"""Charges that a later negative record takes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.schemas import CANONICAL_COLUMNS
from farebox.sources.paths import check_output_path

RIDE = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_location_id", "dropoff_location_id"]


def match_reversals(canonical: DataFrame) -> DataFrame:
    """Canonical trips with the number of their pair (``pair``), null where a record has no partner.

    A negative total reverses one record of the same ride with the opposite
    total. The records of each sign are numbered within ride and amount; a
    number that both signs have is a pair, so as many pairs form as there can
    be and no record is used twice. Null, NaN and zero totals have no
    partner; each is numbered on its own, so they don't gather in one task.
    """
    total = F.col("total_amount")
    signed = F.when(~F.isnan(total) & (total != 0), total)
    keyed = canonical.withColumns({"amount": F.abs(signed), "alone": F.when(signed.isNull(), F.monotonically_increasing_id())})
    same = [*RIDE, "amount", "alone"]
    together = Window.partitionBy(*same)
    pairs = F.least(F.count_if(total > 0).over(together), F.count_if(total < 0).over(together))
    # Equal records are interchangeable, so this order gives the same pairs on every run.
    number = F.row_number().over(Window.partitionBy(*same, F.signum("total_amount")).orderBy(*CANONICAL_COLUMNS))
    numbered = keyed.withColumn("pairs", pairs).withColumn("pair", number)
    return numbered.select(*canonical.columns, F.when(F.col("pair") <= F.col("pairs"), F.col("pair")).alias("pair"))


def split_reversals(canonical: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the records that stand and the struck-out pairs to two folders below ``output_path``.

    Returns both tables, read back. One pass over the trips writes both.
    """
    check_output_path(output_path)
    matched = match_reversals(canonical).withColumn("stands", F.col("pair").isNull())
    matched.write.mode("overwrite").partitionBy("stands").parquet(output_path)
    written = canonical.sparkSession.read.schema(matched.schema).parquet(output_path)
    return written.where("stands").drop("pair", "stands"), written.where("NOT stands").drop("stands")
