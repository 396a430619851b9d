"""Releases: several tables stored together, which readers see change over together.

Each release has a folder of its own with one Parquet table per name. It counts once its marker exists, an empty
file that is created in one step after everything else is written. Readers take the newest release with a marker, so a run that
stops early leaves them with the one before. Old releases stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.fs import create_marker, list_subdirs, path_exists
from meterline.sources.layers import write_layer

MARKER = "_RELEASED"


def _released(spark: SparkSession, root: str) -> list[str]:
    return [name for name in list_subdirs(spark, root) if path_exists(spark, f"{root.rstrip('/')}/{name}/{MARKER}")]


def write_release(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Store ``tables`` as the newest release below ``root``; returns its folder."""
    number = max((int(name.split("-")[0]) for name in _released(spark, root)), default=0) + 1
    folder = f"{root.rstrip('/')}/{number:08d}-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        write_layer(table, f"{folder}/{name}")
    create_marker(spark, f"{folder}/{MARKER}")
    return folder


def current_release(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest finished release, None if there is none."""
    names = _released(spark, root)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def open_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Make the tables of the newest release readable by name in this session.

    All of them belong to one release, also if another one is finished while the session reads.
    """
    folder = current_release(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no finished release below {root}")
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in list_subdirs(spark, folder)}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables
