"""Incremental maintenance of the four demand reports.

Each period of the cleaned table contributes a small table of trip counts per
combination of the reports' keys, kept in a table partitioned by period. When
some periods are re-delivered, only their counts are computed again (reading
only those periods, pruned by partition) and the reports are derived from the
counts table, whose size is bounded by periods x key domain. The result
equals recomputing the reports over all cleaned trips: counts add up exactly
and every divisor is taken from the union of keys over all periods.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import reports
from farebox.schemas import CLEANED_SCHEMA, PERIOD
from farebox.sources.files import period_folders
from farebox.sources.paths import check_output_path
from farebox.sources.readers import scan_partitioned, scan_zone_csv
from farebox.sources.sinks import sink_parquet, sink_periods

COUNTS_SCHEMA = (
    "hour tinyint, is_weekend boolean, year int, month tinyint, zoned boolean, pickup_borough string, trips bigint"
)


def write_partial_counts(
    spark: SparkSession,
    cleaned_root: str,
    zone_csv: str,
    counts_root: str,
    periods: Iterable[str] | None = None,
) -> str:
    """Compute the partial counts of ``periods`` (all when None) of a
    period-partitioned cleaned table and replace only their partitions."""
    check_output_path(counts_root, [cleaned_root, zone_csv])
    cleaned = scan_partitioned(spark, cleaned_root, CLEANED_SCHEMA)
    if periods is not None:
        periods = list(periods)
        cleaned = cleaned.where(F.col(PERIOD).isin(periods))
    counts = reports.trip_counts(cleaned, scan_zone_csv(spark, zone_csv), [PERIOD])
    typed = counts.select(*[F.col(f.name).cast(f.dataType) for f in T.StructType.fromDDL(COUNTS_SCHEMA)], PERIOD)
    return sink_periods(typed, counts_root, [cleaned_root, zone_csv],
                        processed=period_folders(spark, cleaned_root, periods))


def reports_from_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The four reports, stacked as the report job writes them, from the counts table."""
    counts = scan_partitioned(spark, counts_root, T.StructType.fromDDL(COUNTS_SCHEMA))
    return reports.stacked_reports({name: df for name, (df, _) in reports.reports_from_counts(counts).items()})


def write_reports(spark: SparkSession, counts_root: str, output_path: str) -> dict[str, str]:
    """Write each report, sorted by its keys, from the counts table to ``output_path/<report>``."""
    check_output_path(output_path, [counts_root])
    counts = scan_partitioned(spark, counts_root, T.StructType.fromDDL(COUNTS_SCHEMA))
    written = {}
    for name, (df, keys) in reports.reports_from_counts(counts).items():
        written[name] = sink_parquet(reports.sort_report(df, keys), f"{output_path.rstrip('/')}/{name}", [counts_root])
    return written
