"""Work folders for intermediate tables, under the cluster's shared folder.

Jobs that must cut lineage or hand files from one stage to the next write
below ``spark.checkpoint.dir``, the folder every executor can reach. The
setting is read from the session. Only with a local master, where the
driver's disk is the only disk, is a temporary folder set when none is
configured; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (see the module notes)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        root = tempfile.mkdtemp(prefix="farebox-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/farebox/{name}-{uuid.uuid4().hex[:12]}"
