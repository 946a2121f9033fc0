"""Readers of the canonical tree, the cleaned table and the zone CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.schemas import CANONICAL_SCHEMA, CLEANED_SCHEMA, PERIOD, ZONE_SCHEMA


def scan_parquet_tree(spark: SparkSession, root: str, schema: T.StructType = CANONICAL_SCHEMA) -> DataFrame:
    """Every Parquet file below ``root``, at any depth, under a fixed schema.

    Columns match by name ignoring case and a missing column reads as null.
    Recursive lookup turns partition discovery off, so folder names such as
    ``period=...`` do not become columns.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def scan_canonical_tree(spark: SparkSession, root: str) -> DataFrame:
    """A reconciled per-period tree under the 19-column canonical schema."""
    return scan_parquet_tree(spark, root, CANONICAL_SCHEMA)


def scan_cleaned_trips(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned trips folder under the declared 25-column schema."""
    return scan_parquet_tree(spark, root, CLEANED_SCHEMA)


def scan_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A ``period=<key>`` partitioned folder with ``period`` as a string column.

    Filters on ``period`` prune whole folders before any file is opened.
    """
    with_period = T.StructType(list(schema.fields) + [T.StructField(PERIOD, T.StringType())])
    return spark.read.schema(with_period).parquet(root)


def scan_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from a CSV file with a header, under a fixed schema.

    Text is kept exactly (no trimming); ``NA`` and ``N/A`` stay strings, and
    an empty last record reads as an all-null row.
    """
    return (
        spark.read.schema(ZONE_SCHEMA)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("multiLine", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .csv(path)
    )
