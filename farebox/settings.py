"""Session settings sized for the input volume.

Spark's defaults suit small data: 200 shuffle partitions would put about
500 GB into each partition of a full shuffle of 100 TB (deduplication, the
reconciled write), far beyond executor memory. These helpers size the
initial shuffle partition count from the input bytes and let adaptive
execution coalesce the small shuffles (every report after partial
aggregation) back down at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

MB = 1024 * 1024
TARGET_PARTITION_BYTES = 256 * MB
MIN_PARTITIONS = 200


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions so that a full shuffle of the input gives
    partitions of about ``target_bytes`` (Parquet expands in memory, so the
    compressed input size is a conservative lower bound)."""
    wanted = -(-int(input_bytes) // target_bytes)
    return max(MIN_PARTITIONS, wanted)


def cluster_conf(input_bytes: int) -> dict[str, str]:
    """SQL settings for a job reading ``input_bytes`` of Parquet."""
    n = shuffle_partitions_for(input_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def input_bytes(spark: SparkSession, root: str, glob: str = "*.parquet") -> int:
    """Total size of the files below ``root``, from a listing (no file is opened)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .agg(F.sum("length"))
        .first()[0]
    )
    return int(listing or 0)


def tune_for_input(spark: SparkSession, root: str) -> dict[str, str]:
    """Apply :func:`cluster_conf` for the files below ``root`` to the session."""
    conf = cluster_conf(input_bytes(spark, root))
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
