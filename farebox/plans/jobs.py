"""The three batch jobs and their compositions, over folders of files.

* :func:`reconcile_schemas` - a drifting tree of monthly files -> one
  canonical folder per period.
* :func:`clean_trips_job` - canonical tree -> cleaned trips table.
* :func:`run_reports_job` - cleaned trips + zone CSV -> four report folders.

Each stage reads only what the previous one wrote, and every write goes
through a Spark committer, so rerunning a stage after a stop is safe.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.paths import file_period_key
from farebox.operators import reports
from farebox.operators.conform import to_canonical
from farebox.operators.quality import CleaningRules, DEFAULT_RULES, clean, quarantine_split
from farebox.schemas import CANONICAL_COLUMNS, CANONICAL_SCHEMA, CLEANED_SCHEMA, PERIOD
from farebox.sources.files import list_source_files, parquet_files, period_folders
from farebox.sources.paths import check_output_path, scanned_file_name
from farebox.sources.readers import (
    scan_canonical_tree,
    scan_cleaned_trips,
    scan_partitioned,
    scan_zone_csv,
)
from farebox.sources.scratch import ensure_checkpoint_dir
from farebox.sources.sinks import sink_parquet, sink_periods


class PeriodCollision(ValueError):
    """Two source files map to the same period key."""


def plan_source_files(spark: SparkSession, input_root: str, periods: Iterable[str] | None = None) -> DataFrame:
    """Source files of ``input_root`` (optionally only ``periods``) with a schema id.

    Raises :class:`PeriodCollision` when two files share a period, before
    anything is written.
    """
    files = list_source_files(spark, input_root)
    if periods is not None:
        files = files.where(F.col("period").isin(list(periods)))
    # One small row per file; kept so that the footers are read only once.
    files = files.persist()
    clash = files.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"), F.min("file_path").alias("first"), F.max("file_path").alias("last")
    )
    bad = clash.where(F.col("n") > 1).limit(5).collect()
    if bad:
        files.unpersist()
        detail = "; ".join(f"{r['period']}: {r['n']} files, {r['first']} ... {r['last']}" for r in bad)
        raise PeriodCollision(f"several files give the same period: {detail}")
    return files


def read_reconciled(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Canonical rows of ``files`` (from :func:`plan_source_files`) plus ``period``.

    Files are read in one relation per distinct physical schema, so no scan
    ever sees two types for one column; each relation is conformed by its
    own projection and the relations are stacked. Only the file list (paths,
    not rows) reaches the driver, which needs it to plan the scans anyway.
    """
    groups: dict[str, list[str]] = {}
    for r in files.select("schema_id", "file_uri").collect():
        groups.setdefault(r["schema_id"], []).append(r["file_uri"])
    parts = []
    for schema_id in sorted(groups):
        raw = spark.read.parquet(*sorted(groups[schema_id]))
        tagged = raw.withColumn(PERIOD, file_period_key(scanned_file_name()))
        parts.append(to_canonical(tagged, (PERIOD,)))
    if not parts:
        empty = spark.createDataFrame([], CLEANED_SCHEMA).select(*CANONICAL_COLUMNS)
        return empty.withColumn(PERIOD, F.lit(None).cast("string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_schemas(
    spark: SparkSession, input_root: str, output_root: str, periods: Iterable[str] | None = None
) -> list[str]:
    """Rewrite a drifting tree of monthly files into ``period=<key>`` folders.

    Only the folders of the periods processed are replaced; with ``periods``
    only those files are read. Returns the periods written.
    """
    check_output_path(output_root, [input_root])
    periods = None if periods is None else list(periods)
    files = plan_source_files(spark, input_root, periods)
    written = sorted(r["period"] for r in files.select("period").distinct().collect())
    trips = read_reconciled(spark, files)
    files.unpersist()
    # Files without rows are not among the source files, yet they empty their period.
    delivered = {r["period"] for r in parquet_files(spark, input_root).select("period").distinct().collect()}
    processed = delivered if periods is None else delivered & set(periods)
    sink_periods(trips, output_root, [input_root], processed=processed)
    return written


def clean_trips_job(
    spark: SparkSession, canonical_root: str, output_path: str, rules: CleaningRules = DEFAULT_RULES
) -> str:
    """Clean a canonical tree into a 25-column Parquet table."""
    check_output_path(output_path, [canonical_root])
    cleaned = clean(scan_canonical_tree(spark, canonical_root), rules)
    return sink_parquet(cleaned, output_path, [canonical_root])


def quarantine_job(
    spark: SparkSession, canonical_root: str, cleaned_path: str, quarantine_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> tuple[str, str]:
    """Write kept rows as the cleaned table and rejected rows, with the rules
    they broke, to a separate quarantine folder."""
    for p in (cleaned_path, quarantine_path):
        check_output_path(p, [canonical_root])
    check_output_path(quarantine_path, [cleaned_path])
    kept, rejected = quarantine_split(scan_canonical_tree(spark, canonical_root), rules)
    sink_parquet(kept, cleaned_path, [canonical_root])
    sink_parquet(rejected, quarantine_path, [canonical_root])
    return cleaned_path, quarantine_path


# Folder names of the four reports, in reporting order.
REPORT_NAMES = (
    "average_by_hour_weekends",
    "average_by_hour_weekdays",
    "average_trips_by_borough",
    "average_trips_by_year",
)


def run_reports_job(spark: SparkSession, cleaned_path: str, zone_csv: str, output_path: str) -> dict[str, str]:
    """Write each report, sorted by its keys, to ``output_path/<report>``.

    The trips are read once, into a small table of counts that all reports share.
    """
    check_output_path(output_path, [cleaned_path, zone_csv])
    ensure_checkpoint_dir(spark)
    counts = reports.trip_counts(scan_cleaned_trips(spark, cleaned_path), scan_zone_csv(spark, zone_csv)).checkpoint()
    written = {}
    for name, (df, keys) in reports.reports_from_counts(counts).items():
        target = f"{output_path.rstrip('/')}/{name}"
        sink_parquet(reports.sort_report(df, keys), target, [cleaned_path, zone_csv])
        written[name] = target
    return written


def read_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """The four written reports in one table."""
    return reports.stacked_reports(
        {name: spark.read.parquet(f"{output_path.rstrip('/')}/{name}") for name in REPORT_NAMES}
    )


def raw_to_reports(spark: SparkSession, raw_root: str, zone_csv: str, work_root: str) -> DataFrame:
    """Reconcile, clean and report, each stage reading the previous output.

    Writes ``canonical/``, ``cleaned/`` and ``reports/`` under ``work_root``
    and returns the reports read back.
    """
    base = work_root.rstrip("/")
    canonical, cleaned, out = f"{base}/canonical", f"{base}/cleaned", f"{base}/reports"
    reconcile_schemas(spark, raw_root, canonical)
    clean_trips_job(spark, canonical, cleaned)
    run_reports_job(spark, cleaned, zone_csv, out)
    return read_reports(spark, out)


def refresh_cleaned_periods(
    spark: SparkSession,
    canonical_root: str,
    cleaned_root: str,
    periods: Iterable[str] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> str:
    """Clean the given periods of a canonical tree into a period-partitioned
    cleaned table, replacing only those partitions (all periods when None).

    The period filter prunes canonical folders, so a refresh reads only the
    re-delivered months.
    """
    check_output_path(cleaned_root, [canonical_root])
    canonical = scan_partitioned(spark, canonical_root, CANONICAL_SCHEMA)
    if periods is not None:
        periods = list(periods)
        canonical = canonical.where(F.col(PERIOD).isin(periods))
    cleaned = clean(canonical, rules, keep=(PERIOD,))
    return sink_periods(cleaned, cleaned_root, [canonical_root], processed=period_folders(spark, canonical_root, periods))


class RowCountMismatch(AssertionError):
    """Reconciliation lost or added rows for some period."""


def reconcile_row_counts(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Input and output rows per period of a reconciliation; fails on a difference.

    Input rows are counted from the raw files' metadata column only, so the
    drifting data columns are never decoded; output rows come from the
    period folders, pruned by partition.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(input_root)
        .select(scanned_file_name().alias("f"))
    )
    inputs = raw.groupBy(file_period_key("f").alias(PERIOD)).agg(F.count(F.lit(1)).alias("input_rows"))
    outputs = scan_partitioned(spark, output_root, CANONICAL_SCHEMA).groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("output_rows")
    )
    both = inputs.join(outputs, PERIOD, "full_outer").select(
        PERIOD,
        F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce("output_rows", F.lit(0)).cast("bigint").alias("output_rows"),
    )
    bad = both.where(F.col("input_rows") != F.col("output_rows")).limit(5).collect()
    if bad:
        raise RowCountMismatch(f"row counts differ for periods {[tuple(r) for r in bad]}")
    return both
