"""Where jobs keep the files they write between steps.

Jobs that land files (indicators, the raw zone, stream checkpoints, iteration checkpoints) put
them under the shared folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session; when the session has none, the SparkContext's checkpoint directory is used.
Each call makes a fresh sub-folder, so concurrent or repeated runs never touch each other's
files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job output, from the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir (a folder every executor can reach) before running jobs "
            "that land intermediate files."
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at the shared folder if they have no folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/flightdeck/{job}/{uuid.uuid4().hex}"
