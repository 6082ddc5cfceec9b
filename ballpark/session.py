"""Session helpers: building a session for command-line use and locating the
shared folders a job may write to.

Jobs never pick machine-local scratch space. Checkpoints go to the folder the
cluster names in ``spark.checkpoint.dir``; written tables go under the SQL
warehouse folder (shared storage on a cluster) unless the caller passes a path.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession


def build_session(app_name: str = "ballpark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    AQE is on so small dimension sides become broadcasts only after their
    runtime size is measured, and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Root for tables and stream checkpoints written by jobs: the checkpoint
    folder when set, else the SQL warehouse folder."""
    cp = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if cp:
        return cp.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/ballpark_runs/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` writes its tables for the inputs in ``data_dir`` unless it
    is told another folder: the same one each time, so that a run replaces the
    tables of the one before."""
    return f"{shared_root(spark)}/ballpark/{job}/{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
