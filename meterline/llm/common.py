"""Helpers shared by the training-data operators."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import new_work_dir, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work before it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def with_running_start(df: DataFrame, group: str, value: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` that come before each row.

    Rows come in hash order of ``order``. Each group is dealt into parts by that hash, so a group
    that holds most rows is still summed by many tasks; only the parts' totals are summed in one. There
    are about as many parts as rows in a part, so neither sum grows faster than the root of the table.
    ``df`` must be a stored table, as it is read three times.
    """
    from pyspark.sql import Window

    parts = max(1, isqrt(df.count()))
    dealt = df.withColumn("_h", F.xxhash64(*order)).withColumn("_part", F.pmod("_h", F.lit(parts)))
    totals = dealt.groupBy(group, "_part").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col(group).alias("_group"), F.col("_part").alias("_p"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy(group, "_part").orderBy("_h", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (summed.join(starts, summed[group].eqNullSafe(starts["_group"]) & (summed["_part"] == starts["_p"]))
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_h", "_part", "_group", "_p", "_before", "_inside"))
