"""Spark session and shared-folder helpers.

Jobs never pick a machine-local folder on their own: scratch outputs go to the
shared folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent (a laptop or a test) is a fresh local folder chosen.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS: dict[str, str] = {
    # Naive wall-clock timestamps are used throughout; a fixed session zone keeps
    # every date/hour expression independent of the machine's zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A task writes this many partitions (months) side by side instead of sorting all its rows in memory first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of a session are removed by Spark once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "meterline", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


# Runtime settings the jobs rely on; writers set their own codec and overwrite mode per write.
RUNTIME_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                    "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.adaptive.skewJoin.enabled",
                    "spark.sql.maxConcurrentOutputFileWriters")


def apply_session_settings(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and turn on adaptive execution and unsorted writes in an existing session."""
    for key in RUNTIME_SETTINGS:
        spark.conf.set(key, SESSION_DEFAULTS[key])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if none is named."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="meterline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/meterline/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of input tables."""
    return os.path.join(data_dir, f"{name}.parquet")
