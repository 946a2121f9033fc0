"""Keep a cleaned trips table in line with a tree of monthly files that changes without notice.

Files are compared by content, not by date or size: a fingerprint of each
period's rows, whatever their order, is kept beside the table. The next run
reads the tree once to take new fingerprints, and only periods whose
fingerprint changed are cleaned and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.quality import CleaningRules, DEFAULT_RULES, clean
from farebox.plans.jobs import plan_source_files, read_reconciled
from farebox.schemas import CANONICAL_COLUMNS, CLEANED_SCHEMA, PERIOD
from farebox.sources.paths import check_output_path
from farebox.sources.readers import scan_partitioned
from farebox.sources.sinks import finish_replacement, make_folder, sink_parquet, sink_periods

CHANGES_SCHEMA = "period string, action string, rows_before bigint, rows_after bigint"


def period_fingerprints(trips: DataFrame) -> DataFrame:
    """One row per period of canonical trips: number of rows and two sums of row hashes.

    Sums don't depend on the rows' order and count repeated rows as often as
    they occur. Nulls leave Spark's hash as it was, so their places are
    hashed too.
    """
    nulls = F.array(*[F.col(c).isNull() for c in CANONICAL_COLUMNS])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *CANONICAL_COLUMNS).cast("decimal(20,0)")).alias(f"hash_{seed}") for seed in (1, 2)]
    return trips.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("n_rows"), *sums)


def _by_period(rows: DataFrame) -> dict[str, tuple]:
    """Rows of a table with one row per period, by period."""
    return {r[PERIOD]: tuple(r[c] for c in rows.columns if c != PERIOD) for r in rows.collect()}


def sync_cleaned_periods(
    spark: SparkSession, input_root: str, cleaned_root: str, fingerprint_path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Make the period-partitioned table at ``cleaned_root`` equal the cleaned trips of the files below ``input_root``.

    Returns one row per period, old or new: ``action`` (``added``,
    ``removed``, ``replaced`` or ``unchanged``) and the table's rows before
    and after. Withdrawn periods end up empty; the folders of unchanged ones
    aren't touched. Files without rows count as missing. The fingerprints at
    ``fingerprint_path`` are replaced last, so a run after a stopped one
    finds the same changes and repeats them.
    """
    for path in (cleaned_root, fingerprint_path):
        check_output_path(path, [input_root])
    check_output_path(fingerprint_path, [cleaned_root])
    finish_replacement(spark, fingerprint_path)
    for path in (cleaned_root, fingerprint_path):
        make_folder(spark, path)
    table_rows = lambda: _by_period(
        scan_partitioned(spark, cleaned_root, CLEANED_SCHEMA).groupBy(PERIOD).agg(F.count(F.lit(1)))
    )

    files = plan_source_files(spark, input_root)
    found = period_fingerprints(read_reconciled(spark, files))
    known = _by_period(spark.read.schema(found.schema).parquet(fingerprint_path))
    current = _by_period(found)
    action = {
        p: "removed" if p not in current else "added" if p not in known else "replaced" if current[p] != known[p] else "unchanged"
        for p in sorted({*known, *current})
    }
    changed = [p for p, a in action.items() if a != "unchanged"]
    before = after = table_rows()
    if changed:
        trips = read_reconciled(spark, files.where(F.col(PERIOD).isin(changed)))
        sink_periods(clean(trips, rules, keep=(PERIOD,)), cleaned_root, [input_root], processed=changed)
        kept = [(p, *values) for p, values in current.items()]
        sink_parquet(spark.createDataFrame(kept, found.schema).coalesce(1), fingerprint_path, [input_root, cleaned_root])
        after = table_rows()
    files.unpersist()
    count = lambda rows, period: rows.get(period, (0,))[0]
    return spark.createDataFrame([(p, a, count(before, p), count(after, p)) for p, a in action.items()], CHANGES_SCHEMA)
