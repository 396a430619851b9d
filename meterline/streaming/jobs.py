"""Continuous cleaning and aggregation of arriving trip records.

Sources are folders that receive raw monthly trip files (the bronze month
folders). Cleaning is stateless per row, so ``streaming_clean_trips`` appends
to silver through the file sink, whose commit log gives exactly-once output
across restarts from the checkpoint.

The aggregates keep their state in the checkpoint and run without a
watermark, so a late record still updates its hour. Each micro-batch's
updated rows are appended to a change log tagged with the batch id; the
current table is the latest row per key. Replaying a batch after a failure
appends identical rows, so the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.config import DEFAULT_MONTHS
from meterline.operators import cleaning, marts


def trip_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Raw trip records arriving as Parquet files under ``source_dir`` (any sub-folders).

    A micro-batch takes files up to a size, or up to a number if one is given. Each batch has a fixed
    cost, so many small files should share one.
    """
    limit = (("maxBytesPerTrigger", max_bytes_per_trigger) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return (spark.readStream.schema(schema)
            .option(*limit)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def streaming_clean_trips(stream: DataFrame, silver_path: str, checkpoint: str,
                          months=DEFAULT_MONTHS, available_now: bool = True) -> StreamingQuery:
    """Appends cleaned rows to silver trips partitioned by pickup month."""
    clean = cleaning.silver_rows(stream, months)
    writer = (clean.writeStream.format("parquet").option("path", silver_path)
              .option("checkpointLocation", checkpoint).option("compression", "zstd")
              .partitionBy("pickup_month").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("append").option("compression", "zstd").parquet(path))
    return write


def _start_aggregate(agg: DataFrame, changelog: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(changelog))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_by_key(spark: SparkSession, changelog: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current table of a change log: for each key, the row of the latest batch."""
    log_df = spark.read.parquet(changelog)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("_batch"))
    return (log_df.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col("_v").getField(v).alias(v) for v in values]))


ZONE_HOURLY_STREAM_VALUES = ["trips", "passengers", "avg_fare", "avg_distance", "avg_total"]
HOURLY_DEMAND_STREAM_VALUES = ["trips", "passengers", "weather_category"]
OD_STREAM_VALUES = ["trips", "avg_distance", "avg_duration_min", "avg_total"]


def streaming_zone_hourly(stream: DataFrame, changelog: str, checkpoint: str, months=DEFAULT_MONTHS,
                          available_now: bool = True) -> StreamingQuery:
    """Per (zone, hour) counts and means, updated as records (late ones too) arrive."""
    staged = marts.stage_trips(cleaning.clean_trips(stream, months))
    # Cleaned measures are never NULL, so one count serves every mean and the state stays narrow.
    agg = (staged.groupBy(F.col("pu_location_id").alias("zone_id"), F.col("pickup_hour_ts").alias("ts_hour"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                F.sum("passenger_count").cast("bigint").alias("passengers"),
                F.sum("fare_amount").alias("_fare"),
                F.sum("trip_distance").alias("_distance"),
                F.sum("total_amount").alias("_total"))
           .select("zone_id", "ts_hour", "trips", "passengers",
                   (F.col("_fare") / F.col("trips")).alias("avg_fare"),
                   (F.col("_distance") / F.col("trips")).alias("avg_distance"),
                   (F.col("_total") / F.col("trips")).alias("avg_total")))
    return _start_aggregate(agg, changelog, checkpoint, available_now)


def streaming_hourly_demand(stream: DataFrame, staged_weather: DataFrame, changelog: str, checkpoint: str,
                            months=DEFAULT_MONTHS, available_now: bool = True) -> StreamingQuery:
    """Citywide trips per hour with the hour's weather category (a static, hour-keyed side)."""
    staged = marts.stage_trips(cleaning.clean_trips(stream, months))
    w = F.broadcast(staged_weather.select(F.col("weather_ts").alias("pickup_hour_ts"), "weather_category"))
    agg = (staged.join(w, "pickup_hour_ts", "left")
           .groupBy(F.col("pickup_hour_ts").alias("ts_hour"), "weather_category")
           .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                F.sum("passenger_count").cast("bigint").alias("passengers")))
    return _start_aggregate(agg, changelog, checkpoint, available_now)


def streaming_od_flows(stream: DataFrame, changelog: str, checkpoint: str, months=DEFAULT_MONTHS,
                       available_now: bool = True) -> StreamingQuery:
    """Per ordered zone pair: count and means, no minimum, updated as records arrive."""
    staged = marts.stage_trips(cleaning.clean_trips(stream, months))
    agg = (staged.groupBy(F.col("pu_location_id").alias("origin_zone_id"),
                          F.col("do_location_id").alias("destination_zone_id"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                F.sum("trip_distance").alias("_distance"),
                F.sum("trip_duration_min").alias("_duration"),
                F.sum("total_amount").alias("_total"))
           .select("origin_zone_id", "destination_zone_id", "trips",
                   (F.col("_distance") / F.col("trips")).alias("avg_distance"),
                   (F.col("_duration") / F.col("trips")).alias("avg_duration_min"),
                   (F.col("_total") / F.col("trips")).alias("avg_total")))
    return _start_aggregate(agg, changelog, checkpoint, available_now)
