"""Run a farebox job from the command line.

    spark-submit --py-files farebox.zip farebox/__main__.py reconcile --input RAW --output CANONICAL
    python -m farebox clean --input CANONICAL --output CLEANED
    python -m farebox reports --input CLEANED --zones taxi_zone_lookup.csv --output REPORTS
    python -m farebox all --input RAW --zones taxi_zone_lookup.csv --output WORK
    python -m farebox refresh --input RAW --output CANONICAL --periods 2022-10 2022-11
    python -m farebox stream-ingest --input RAW --output CANONICAL --checkpoint CKPT [--continuous]
    python -m farebox stream-clean --input RAW --output CLEANED --checkpoint CKPT [--continuous]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or
``spark-defaults.conf`` set.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from farebox.plans import jobs
from farebox.settings import tune_for_input
from farebox.streaming import arrivals, continuous


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="farebox", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name, needs_zones in (("reconcile", False), ("clean", False), ("reports", True), ("all", True),
                              ("refresh", False), ("refresh-cleaned", False)):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True)
        s.add_argument("--output", required=True)
        if needs_zones:
            s.add_argument("--zones", required=True, help="zone lookup CSV with a header")
        if name.startswith("refresh"):
            s.add_argument("--periods", nargs="*", default=None, help="period keys such as 2022-11")
    for name in ("stream-ingest", "stream-clean"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="folder the monthly files arrive in")
        s.add_argument("--output", required=True)
        s.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
        s.add_argument("--files-per-trigger", type=int, default=1)
        s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when idle")
    for action in sub.choices.values():
        action.add_argument(
            "--tune", action="store_true", help="size shuffle partitions and splits from the input's bytes"
        )
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and return the exit status."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    if args.tune:
        tune_for_input(spark, args.input)
    if args.job == "reconcile":
        jobs.reconcile_schemas(spark, args.input, args.output)
    elif args.job == "clean":
        jobs.clean_trips_job(spark, args.input, args.output)
    elif args.job == "reports":
        jobs.run_reports_job(spark, args.input, args.zones, args.output)
    elif args.job == "all":
        jobs.raw_to_reports(spark, args.input, args.zones, args.output)
    elif args.job == "refresh":
        jobs.reconcile_schemas(spark, args.input, args.output, args.periods)
    elif args.job == "refresh-cleaned":
        jobs.refresh_cleaned_periods(spark, args.input, args.output, args.periods)
    elif args.job == "stream-ingest":
        arrivals.ingest_monthly_files(
            spark, args.input, args.output, args.checkpoint, args.files_per_trigger, not args.continuous
        ).awaitTermination()
    elif args.job == "stream-clean":
        ckpt = args.checkpoint.rstrip("/")
        staged = f"{ckpt}/staged"
        stage = arrivals.stage_canonical_batches(
            spark, args.input, staged, f"{ckpt}/stage", args.files_per_trigger, not args.continuous
        )
        if not args.continuous:
            stage.awaitTermination()
        cleaning = continuous.stream_clean_trips(
            arrivals.canonical_stream(spark, staged), args.output, f"{ckpt}/clean", available_now=not args.continuous
        )
        cleaning.awaitTermination()
        stage.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
