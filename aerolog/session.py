"""Session helpers: UTC pinning and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; buckets, formats and bounds are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Taken from the session: ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  When neither is set, the session's warehouse folder
    -- where Spark itself keeps managed tables -- is used, but on a cluster
    only if it is not a machine's own disk.  Jobs that stage or write
    intermediate tables put them here, on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_work_folder(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/")


def warehouse_work_folder(master: str, warehouse: str) -> str:
    """The work folder inside the warehouse; an error where executors could not share it."""
    if not master.startswith("local") and warehouse.startswith("file:"):
        raise ValueError(f"set spark.checkpoint.dir to storage that all executors share; {warehouse} is local to each machine")
    return f"{warehouse}/aerolog-work"


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/aerolog/{name}-{uuid.uuid4().hex[:12]}"
