"""Session defaults and the shared storage locations a job may use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cohortkit.output.dir"


def build_session(master: str | None = None, app_name: str = "cohortkit",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are written for.

    AQE re-plans joins and coalesces small shuffles at run time and splits
    skewed partitions; timestamps are wall-clock (UTC session zone).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (`spark.checkpoint.dir`). Only when the session has
    none, a `checkpoints` folder under the job output root is used, which is
    shared storage wherever the output root is.
    """
    jdir = spark.sparkContext.getCheckpointDir()
    if jdir:
        return jdir
    conf = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables: `cohortkit.output.dir`, else the
    session's warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cohortkit"
    return root.rstrip("/")


def fresh_run_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root for one write of `name`.

    Every write goes to its own folder, so no job ever overwrites or deletes
    earlier output.
    """
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"
