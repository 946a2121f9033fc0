"""Intake of monthly files of which some may be damaged.

Sound files are published by period as ``reconcile_schemas`` does; each broken
one is copied, unchanged, to a quarantine folder with its reason in the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farebox.plans.jobs import read_reconciled
from farebox.schemas import CANONICAL_SCHEMA, PERIOD, canonical_raw_name
from farebox.sources.files import FILE_COLUMNS, describe_listing, file_footers
from farebox.sources.paths import check_output_path
from farebox.sources.readers import scan_partitioned
from farebox.sources.sinks import sink_periods

REQUIRED = "tpep_pickup_datetime"
#: Columns that hold numbers or times, as the files spell them, in lower case.
TYPED = {canonical_raw_name(f.name).lower() for f in CANONICAL_SCHEMA if not isinstance(f.dataType, StringType)}


def delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file below ``root``, those of no bytes included, which scans leave out."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    listing = spark.createDataFrame([(path,) for path in reader.load(root).inputFiles()], "path string")
    # Decoding would turn a plus sign into a space.
    return describe_listing(listing.select(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path")), root)


def inspect_files(files: DataFrame) -> DataFrame:
    """``files`` with the reason why each can't be published; null for a sound one.

    A file is ``unreadable`` if its footer is damaged, lacks the pickup time
    (``missing_column``), or stores text where a number or time belongs
    (``wrong_type``). Of the remaining ones, those that share a period are all
    set apart (``same_period``). Only footers are read, by the executors; an
    error in reaching a file is raised, not taken for damage.
    """
    columns, required, typed = list(FILE_COLUMNS), REQUIRED, set(TYPED)

    # Self-contained, so that the Python workers need no copy of this package.
    def judge(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs

        def fault(uri, local_path):
            filesystem, path = fs.LocalFileSystem(), local_path
            if "://" in uri and not uri.startswith("file:"):
                filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))
            with filesystem.open_input_file(path) as f:
                try:
                    schema = pq.read_schema(f)
                except pa.ArrowInvalid:
                    return "unreadable"
            text = {c.name.lower() for c in schema if pa.types.is_string(c.type) or pa.types.is_large_string(c.type) or pa.types.is_binary(c.type)}
            if required not in {name.lower() for name in schema.names}:
                return "missing_column"
            return "wrong_type" if text & typed else None

        for batch in batches:
            yield batch[columns].assign(reason=[fault(u, p) for u, p in zip(batch["file_uri"], batch["local_path"])])

    judged = files.select(*columns).mapInPandas(judge, ", ".join(f"{c} string" for c in [*columns, "reason"]))
    sound = F.count(F.when(F.col("reason").isNull(), 1)).over(Window.partitionBy("period"))
    return judged.withColumn("sound", sound).select(
        *columns, F.coalesce("reason", F.when(F.col("sound") > 1, "same_period")).alias("reason")
    )


def copy_files(files: DataFrame, target_root: str) -> int:
    """Copy ``files`` byte by byte below ``target_root``, under their relative paths; returns their number.

    The executors copy piece by piece. A repeated task writes the same file again.
    """

    def copy(batches):
        import posixpath
        import shutil

        from pyarrow import fs

        def place(location):
            if "://" in location and not location.startswith("file:"):
                return fs.FileSystem.from_uri(location.replace("s3a://", "s3://"))
            path = location.removeprefix("file:")
            return fs.LocalFileSystem(), "/" + path.lstrip("/") if path.startswith("/") else path

        for batch in batches:
            for uri, relative in zip(batch["file_uri"], batch["file_path"]):
                (source, path), (target, copied) = place(uri), place(f"{target_root.rstrip('/')}/{relative}")
                target.create_dir(posixpath.dirname(copied), recursive=True)
                with source.open_input_stream(path) as read, target.open_output_stream(copied) as write:
                    shutil.copyfileobj(read, write, 1 << 22)
            yield batch[["file_path"]]

    return files.select("file_uri", "file_path").mapInPandas(copy, "file_path string").count()


def publish_sound_files(spark: SparkSession, input_root: str, output_root: str, quarantine_root: str) -> DataFrame:
    """Publish the sound files of a tree and set the broken ones apart.

    Returns file_path, reason and rows_published, the file's rows in the
    canonical table. The period of a broken file keeps what was published
    before; no other file is affected.
    """
    for path in (output_root, quarantine_root):
        check_output_path(path, [input_root])
    check_output_path(quarantine_root, [output_root])
    files = inspect_files(delivered_files(spark, input_root)).persist()
    copy_files(files.where("reason IS NOT NULL"), quarantine_root)
    sound = file_footers(files.where("reason IS NULL")).persist()
    periods = [r["period"] for r in sound.select("period").collect()]
    if periods:
        trips = read_reconciled(spark, sound.where("num_rows > 0"))
        sink_periods(trips, output_root, [input_root], processed=periods)
        published = scan_partitioned(spark, output_root, CANONICAL_SCHEMA).groupBy(PERIOD).agg(F.count(F.lit(1)).alias("rows"))
    else:
        published = spark.createDataFrame([], f"{PERIOD} string, rows bigint")
    rows = F.when(F.col("reason").isNull(), F.coalesce("rows", F.lit(0))).otherwise(0)
    return files.join(published, PERIOD, "left").select("file_path", "reason", rows.cast("long").alias("rows_published"))
