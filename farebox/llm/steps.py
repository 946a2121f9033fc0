"""Settings for jobs of several steps, in force while a job runs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def finished_shuffles_removed(spark: SparkSession):
    """Let Spark delete the shuffle files of each query that ends inside the block.

    A checkpointed result no longer needs them, and a job of many steps would
    otherwise fill the executors' disks. A table that is computed twice without
    a checkpoint is computed anew. The session's setting is put back afterwards.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


@contextmanager
def small_batches(spark: SparkSession):
    """Send rows to Python functions in batches of 4 MB inside the block.

    Each task holds a batch several times, in Spark and in Python, outside the
    memory that Spark manages. The session's setting is put back afterwards.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)
