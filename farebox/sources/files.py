"""Listing monthly trip files and reading their footers.

The listing uses Spark's ``binaryFile`` source without its content column,
so it returns paths and sizes without opening a file. Footers (row count
and physical schema) are then read on the executors, one task per batch of
files. No data row is read, so the cost grows with the number of files,
never with the number of trips, and drifting types never meet in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.paths import file_period_key
from farebox.schemas import PERIOD
from farebox.sources.paths import plain_path, relative_to

FILE_COLUMNS = ["file_uri", "local_path", "file_path", "period"]


def describe_listing(listing: DataFrame, root: str, uri_column: str = "path") -> DataFrame:
    """File URIs -> (file_uri, local_path, file_path relative to ``root``, period)."""
    local = plain_path(uri_column)
    rel = relative_to(local, root)
    return listing.select(
        F.col(uri_column).alias("file_uri"),
        local.alias("local_path"),
        rel.alias("file_path"),
        file_period_key(rel).alias("period"),
    )


def parquet_files(spark: SparkSession, root: str, glob: str = "*.parquet", tasks_per_core: int = 4) -> DataFrame:
    """Every file below ``root`` (any depth) matching ``glob``, without reading it.

    The listing's splits are sized by file bytes although no content is
    read, so a tree of large files would get one task per file; the splits
    are merged into a few tasks per core instead (no shuffle).
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path")
        .coalesce(max(1, spark.sparkContext.defaultParallelism * tasks_per_core))
    )
    return describe_listing(listing, root)


def period_folders(spark: SparkSession, root: str, periods=None) -> list[str]:
    """Keys of the ``period=<key>`` folders of ``root`` (those among ``periods``, unless None).

    Folders whose files hold no row count too.
    """
    name = F.regexp_extract("file_path", f"^{PERIOD}=([^/]*)/", 1)
    # Decoding would turn a plus sign into a space; folder names keep it as it is.
    key = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    found = {r[0] for r in parquet_files(spark, root).select(key).distinct().collect()} - {""}
    return sorted(found if periods is None else found & set(periods))


FOOTER_SCHEMA = (
    "file_uri string, local_path string, file_path string, period string, num_rows bigint, parquet_schema string"
)


def file_footers(files: DataFrame) -> DataFrame:
    """One row per file with its row count and a ``schema_id`` fingerprint
    of its exact Parquet schema (names, physical and logical types), read
    from the footers by the executors."""
    columns = list(FILE_COLUMNS)

    # Defined here, with its imports inside, so Spark ships the function
    # itself to the Python workers and they need no copy of this package.
    def read_footers(batches):
        import pyarrow.parquet as pq
        from pyarrow import fs

        def metadata(local_path, uri):
            if uri.startswith("file:") or "://" not in uri:
                return pq.read_metadata(local_path)
            filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))
            with filesystem.open_input_file(path) as f:
                return pq.read_metadata(f)

        for batch in batches:
            rows, schemas = [], []
            for uri, local in zip(batch["file_uri"], batch["local_path"]):
                meta = metadata(local, uri)
                rows.append(meta.num_rows)
                leaves = [meta.schema.column(i) for i in range(len(meta.schema))]
                schemas.append(
                    "\n".join(f"{c.path}|{c.physical_type}|{c.logical_type}|{c.converted_type}" for c in leaves)
                )
            out = batch[columns].copy()
            out["num_rows"] = rows
            out["parquet_schema"] = schemas
            yield out

    footers = files.select(*columns).mapInPandas(read_footers, FOOTER_SCHEMA)
    return footers.select(*columns, "num_rows", F.sha2("parquet_schema", 256).alias("schema_id"))


def list_source_files(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Distinct Parquet files below ``root`` that hold at least one row.

    Columns: ``file_uri``, ``local_path``, ``file_path`` (relative to
    ``root``, ``/`` separators, never percent-encoded), ``period`` (base
    name after its last ``_`` without ``.parquet``) and ``schema_id`` (a
    fingerprint of the file's physical schema).
    """
    footers = file_footers(parquet_files(spark, root, glob)).where(F.col("num_rows") > 0)
    return footers.select(*FILE_COLUMNS, "schema_id")


def file_schemas(files: DataFrame) -> DataFrame:
    """One row per (file, column) as stored: position, name and the Spark
    SQL type the column reads as.

    Spark itself reads the schema of one file per distinct physical schema
    (there are few), and that answer is joined back to every file.
    """
    spark = files.sparkSession
    footers = file_footers(files)
    representatives = footers.groupBy("schema_id").agg(F.min("file_uri").alias("file_uri")).collect()
    described = []
    for r in representatives:
        schema = spark.read.parquet(r["file_uri"]).schema
        described += [(r["schema_id"], i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    columns = spark.createDataFrame(
        described, "schema_id string, position int, column_name string, column_type string"
    )
    out = footers.join(columns, "schema_id").select(
        *FILE_COLUMNS, "position", "column_name", "column_type"
    )
    return out


def schema_fingerprints(files: DataFrame) -> DataFrame:
    """``files`` with a ``schema_id`` fingerprint of each file's physical schema."""
    if "schema_id" in files.columns:
        return files
    return file_footers(files).select(*FILE_COLUMNS, "schema_id")
