"""Shared storage locations for jobs that write tables.

Jobs that materialise tables (loads, round trips, lineage cuts) write under the
shared folder the cluster names in ``spark.checkpoint.dir``. Every run takes a
fresh sub-folder, so concurrent or repeated runs never collide and no job ever
deletes a path it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    machine-local folder would not be visible to other executors. Only a local
    session without the setting gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for written tables"
        )
    local = tempfile.mkdtemp(prefix="encore-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/encore-{label}-{uuid.uuid4().hex[:12]}"
