"""Incremental maintenance after months are landed again.

Silver trips and the stored zone-hour table are partitioned by month, so a
re-landed file month only rewrites the pickup months it touches (dynamic
partition overwrite); every other partition is left as it is. Late rows
delivered in another month's file are kept because an affected partition is
rebuilt from all landed months, with the pickup-time filter pushed to the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import DEFAULT_MONTHS
from meterline.operators import cleaning, marts
from meterline.sources import trips as trip_src
from meterline.sources.layers import write_layer

PARTITION_COUNT_SCHEMA = T.StructType([T.StructField("pickup_month", T.StringType(), False),
                                       T.StructField("rows", T.LongType(), False)])


def _month_ranges(col: F.Column, months: list[str]) -> F.Column:
    cond = F.lit(False)
    for m in months:
        lo = F.to_timestamp_ntz(F.lit(f"{m}-01 00:00:00"))
        hi = F.to_timestamp_ntz(F.lit(f"{m}-01 00:00:00")) + F.expr("INTERVAL 1 MONTH")
        cond = cond | ((col >= lo) & (col < hi))
    return cond


def replace_partitions(df: DataFrame, path: str, key: str, values: list[str]) -> dict[str, int]:
    """Replace the partitions ``values`` of ``key`` by the rows of ``df``; returns the rows of each.

    A dynamic overwrite leaves a partition alone when it gets no rows, so such
    a partition is overwritten with an empty table.
    """
    written = Observation("replaced partitions")
    counts = [F.count_if(F.col(key) == v).alias(v) for v in values]
    write_layer(df.observe(written, *counts), path, partition_by=(key,), dynamic=True)
    rows = {v: int(written.get[v]) for v in values}
    for value in (v for v in values if not rows[v]):
        write_layer(df.sparkSession.createDataFrame([], df.drop(key).schema), f"{path.rstrip('/')}/{key}={value}")
    return rows


def affected_pickup_months(spark: SparkSession, bronze_root: str, silver_path: str, relanded: list[str],
                           months=DEFAULT_MONTHS) -> list[str]:
    """Pickup months of the clean rows that the re-landed files bring, or brought before (a short list).

    Silver rows name the file month they came from, so rows that the new copy
    no longer holds are found although the old copy is gone.
    """
    files = sorted(set(relanded))
    brings = cleaning.silver_rows(trip_src.scan_landed_trips(spark, bronze_root, files), months)
    brought = spark.read.parquet(silver_path).filter(F.col("file_month").isin(files))
    touched = brings.select("pickup_month").union(brought.select(F.col("pickup_month").cast("string")))
    return sorted(r[0] for r in touched.distinct().collect())


def replace_month_partition(spark: SparkSession, bronze_root: str, silver_path: str,
                            relanded: list[str], months=DEFAULT_MONTHS) -> DataFrame:
    """Rebuilds only the pickup-month partitions of silver touched by ``relanded``.

    Returns one row per affected partition with its row count afterwards, 0
    for one that lost all its rows.
    """
    affected = affected_pickup_months(spark, bronze_root, silver_path, relanded, months)
    rows: dict[str, int] = {}
    if affected:
        raw = trip_src.scan_landed_trips(spark, bronze_root)
        rebuilt = cleaning.silver_rows(raw.filter(_month_ranges(F.col("tpep_pickup_datetime"), affected)), months)
        rows = replace_partitions(rebuilt, silver_path, "pickup_month", affected)
    return spark.createDataFrame(sorted(rows.items()), PARTITION_COUNT_SCHEMA)


def zone_hourly_for_months(silver: DataFrame, staged_weather: DataFrame, months_in: list[str] | None,
                           months=DEFAULT_MONTHS) -> DataFrame:
    trips = silver if months_in is None else silver.filter(F.col("pickup_month").isin(months_in))
    zh = marts.zone_hourly(marts.stage_trips(trips.select(*cleaning.SILVER_TRIP_COLUMNS)),
                           staged_weather, months)
    return zh.withColumn("ts_month", F.date_format("ts_hour", "yyyy-MM"))


def store_zone_hourly(spark: SparkSession, silver_path: str, staged_weather: DataFrame,
                      store_path: str, months=DEFAULT_MONTHS) -> None:
    """Writes the full zone-hour table, partitioned by the month of its hour."""
    silver = spark.read.parquet(silver_path)
    write_layer(zone_hourly_for_months(silver, staged_weather, None, months), store_path,
                partition_by=("ts_month",))


def upsert_zone_hourly(spark: SparkSession, silver_path: str, staged_weather: DataFrame,
                       store_path: str, affected_months: list[str], months=DEFAULT_MONTHS) -> DataFrame:
    """Merges recomputed zone-hours of the affected months into the stored table.

    Every key of an affected month is recomputed from all silver trips of that
    month: keys with trips are inserted or updated, keys left without trips
    vanish with the old partition contents, and unaffected months are not
    rewritten. Applying the same merge twice changes nothing.
    """
    if affected_months:
        silver = spark.read.parquet(silver_path)
        fresh = zone_hourly_for_months(silver, staged_weather, sorted(affected_months), months)
        replace_partitions(fresh, store_path, "ts_month", sorted(affected_months))
    return read_zone_hourly_store(spark, store_path)


def read_zone_hourly_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(store_path).select(*marts.ZONE_HOURLY_COLUMNS)
