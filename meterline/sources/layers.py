"""Writing, publishing and reading the stored layers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterline.sources.fs import is_committed


def write_layer(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: tuple[str, ...] = (), dynamic: bool = False) -> None:
    """ZSTD Parquet sink. ``dynamic`` replaces only the partitions present in ``df``."""
    w = (df.write.mode(mode).option("compression", "zstd")
         .option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Writes ``df`` to a new folder below ``root`` and makes it the catalog table ``name``.

    The table changes over only after the write: a stopped rebuild leaves the earlier rows readable, and
    earlier folders are left for readers that still use them. The table outlives the session wherever the catalog
    does, as with a metastore. Another session that already read it sees the new rows after ``REFRESH TABLE``.
    """
    path = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex[:12]}"
    write_layer(df, path)
    location = path.replace("'", "\\'")
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name) and spark.table(name).schema != spark.read.parquet(path).schema:
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Makes a lazily evaluated DataFrame readable by ``name`` (a view, nothing stored)."""
    df.createOrReplaceTempView(name)
    return df


def scan_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a committed result, or an empty table of the same schema if none exists yet."""
    if is_committed(spark, path):
        df = spark.read.parquet(path)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.createDataFrame([], schema)


def read_ordered(spark: SparkSession, path: str, key: str) -> DataFrame:
    """A stored mart in key order (hourly demand by ``ts_hour``, features by ``zone_id``).

    Stored tables keep no order, so the order is applied on read.
    """
    return spark.read.parquet(path).orderBy(key)
