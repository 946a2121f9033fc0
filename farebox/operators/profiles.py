"""Data-quality profiles of raw and canonical trips.

Profiles over many columns unpivot the columns into (column_name, value)
rows and aggregate once, so a single scan serves every column and partial
aggregation collapses repeated values inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import payment_label, rate_label, vendor_label
from farebox.functions.paths import file_period_key, month_index, period_month_index
from farebox.operators.quality import TRIP_DEFAULTS, fill_defaults
from farebox.schemas import CANONICAL_COLUMNS, CODE_COLUMNS, NUMERIC_COLUMNS, SOURCE_FILE

def _count_all():
    return F.count(F.lit(1)).cast("bigint")

# Documented codes per column; anything else (null included) is invalid.
VALID_CODES = {
    "vendor_id": ["1", "2"],
    "rate_code_id": ["1", "2", "3", "4", "5", "6"],
    "payment_type": ["1", "2", "3", "4", "5", "6"],
    "store_and_fwd_flag": ["Y", "N"],
}


def melt(df: DataFrame, columns: list[str], value_type: str, ids: list[str] | None = None) -> DataFrame:
    """(ids..., column_name, value) rows, one per input row and column."""
    ids = ids or []
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(ids, columns, "column_name", "value")


def column_profile(canonical: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Min, max, null rows and distinct non-null values per numeric column."""
    columns = columns or NUMERIC_COLUMNS
    per_value = melt(canonical, columns, "double").groupBy("column_name", "value").agg(_count_all().alias("n"))
    return per_value.groupBy("column_name").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )


def distinct_value_counts(canonical: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct values per code column, null counting as one value."""
    columns = columns or CODE_COLUMNS
    per_value = melt(canonical, columns, "string").groupBy("column_name", "value").agg(_count_all().alias("n"))
    return per_value.groupBy("column_name").agg(
        _count_all().alias("distinct_values"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )


def invalid_code_report(canonical: DataFrame, valid: dict[str, list[str]] | None = None) -> DataFrame:
    """Trips per (column, value) for values outside the documented code lists."""
    valid = valid or VALID_CODES
    melted = melt(canonical, list(valid), "string")
    ok = None
    for name, values in valid.items():
        cond = (F.col("column_name") == F.lit(name)) & F.col("value").isin(values)
        ok = cond if ok is None else ok | cond
    invalid = melted.where(~F.coalesce(ok, F.lit(False)))
    return invalid.groupBy("column_name", "value").agg(_count_all().alias("trips"))


def null_profile_by_file(raw: DataFrame, file_column: str = SOURCE_FILE) -> DataFrame:
    """Null rows per (file, column) over a raw table's own columns.

    One aggregation pass per table: a null count per column, grouped by
    file, then unpivoted. NaN is a value, not a null.
    """
    columns = [c for c in raw.columns if c != file_column]
    counts = raw.groupBy(file_column).agg(
        _count_all().alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns],
    )
    return counts.unpivot([file_column, "total_rows"], columns, "column_name", "null_rows").select(
        file_column, "column_name", "null_rows", "total_rows"
    )


def late_rows_by_file(raw: DataFrame, file_column: str = SOURCE_FILE) -> DataFrame:
    """Rows per file whose pickup lies before or after the file's month.

    Rows are first counted per (file, pickup month), a tiny result; the
    comparison with the file's period then runs on those groups, which is
    exact because the period bounds are month boundaries.
    """
    by_month = raw.groupBy(file_column, month_index("tpep_pickup_datetime").alias("pickup_month")).agg(
        _count_all().alias("n")
    )
    with_period = by_month.withColumn("period", file_period_key(file_column)).withColumn(
        "_start", period_month_index("period")
    )
    pm = F.col("pickup_month")
    return with_period.groupBy(file_column, "period").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(pm < F.col("_start"), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.when(pm > F.col("_start"), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_after"),
    )


CHARGE_COLUMNS = [
    "fare_amount",
    "extra_charges",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]


def amount_consistency_check(
    canonical: DataFrame, file_column: str = SOURCE_FILE, tolerance: float = 0.005
) -> DataFrame:
    """Per file, trips whose total differs from the sum of its charges by
    more than ``tolerance`` (or where either side is null)."""
    filled = fill_defaults(canonical, {k: v for k, v in TRIP_DEFAULTS.items() if k != "payment_type"})
    parts = None
    for c in CHARGE_COLUMNS:
        parts = F.col(c) if parts is None else parts + F.col(c)
    total = F.col("total_amount")
    bad = parts.isNull() | total.isNull() | (F.abs(total - parts) > F.lit(tolerance))
    return filled.groupBy(file_column).agg(
        _count_all().alias("total_rows"), F.count_if(bad).cast("bigint").alias("mismatched_rows")
    )


def deduplicate_trips(canonical: DataFrame) -> DataFrame:
    """One row per distinct canonical row with the number of its copies.

    Grouping treats null as equal to null and NaN as equal to NaN. Partial
    aggregation collapses the copies inside each task before the shuffle, so
    even a row repeated a billion times sends one row per task.
    """
    return canonical.groupBy(*CANONICAL_COLUMNS).agg(_count_all().alias("copies"))


def decode_trip_codes(canonical: DataFrame) -> DataFrame:
    """Trips per (vendor, rate, payment) code combination with their labels.

    The labels are attached after the aggregation, to the few grouped rows.
    """
    keys = ["vendor_id", "rate_code_id", "payment_type"]
    counted = canonical.groupBy(*keys).agg(_count_all().alias("trips"))
    return counted.select(
        *keys,
        vendor_label("vendor_id").alias("vendor_label"),
        rate_label("rate_code_id").alias("rate_label"),
        payment_label("payment_type").alias("payment_label"),
        "trips",
    )
