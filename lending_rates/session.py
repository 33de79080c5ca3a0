"""Session settings every job relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results (UTC hours) and for plans
# that adapt to data size at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Of repeated keys in a JSON object the last one counts; else the object could not be read.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and enable adaptive execution.

    Hours are UTC calendar hours; Parquet timestamps without a zone are read
    as UTC wall-clock time only when the session zone is UTC.
    """
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Jobs
    that must cut lineage or stage a write put their files below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
