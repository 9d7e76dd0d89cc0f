"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.ledgerlake.warehouse.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so dates of instants are UTC calendar dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session: `spark.checkpoint.dir`, or the SparkContext's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            f"{WAREHOUSE_CONF}) to a location every executor can reach"
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root of the layer tables: `spark.ledgerlake.warehouse.dir`, else under the checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/ledgerlake-warehouse"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Where one run of a job keeps its tables and stream progress.

    With `spark.ledgerlake.warehouse.dir` set, every run of the job uses the same folder there, so it
    replaces its tables and resumes its streams. Otherwise each run gets a fresh folder.
    """
    if spark.conf.get(WAREHOUSE_CONF, None):
        return f"{warehouse_root(spark)}/{label}"
    return f"{warehouse_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
