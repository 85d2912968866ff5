"""Where jobs keep their output and lineage cuts.

Jobs write to the shared folder named by ``spark.checkpoint.dir``, the same
folder that reliable ``DataFrame.checkpoint()`` uses, so every executor and a
restarted driver see the same files. Only a local-mode session without that
setting gets a fresh folder in its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that all executors share"
        )
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/reelframe-{uuid.uuid4().hex}"
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's tables."""
    return "/".join([shared_dir(spark), "reelframe", *parts])
