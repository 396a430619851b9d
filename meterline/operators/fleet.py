"""How busy taxis are and which trips could share one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numeric import safe_ratio
from meterline.functions.timefuncs import hour_start


def taxis_in_use(trips: DataFrame) -> DataFrame:
    """Per wall-clock hour: the most trips under way at one moment, the first such moment, and occupied hours.

    A trip is under way from its pickup until just before its dropoff. Starts and ends are counted per
    moment before the running sum, so an hour's window holds its distinct moments, not its trips.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    one_hour = F.expr("INTERVAL 1 HOUR")
    touched = trips.select(pickup, dropoff, F.explode(F.sequence(
        hour_start(pickup), hour_start(dropoff - F.expr("INTERVAL 1 MICROSECOND")), one_hour)).alias("ts_hour"))
    begins, ends = F.greatest(pickup, "ts_hour"), F.least(dropoff, F.col("ts_hour") + one_hour)
    busy = F.timestamp_diff("MICROSECOND", begins, ends)
    moments = (touched.select("ts_hour", F.inline(F.array(
        F.struct(begins.alias("moment"), F.lit(1).alias("change"), busy.alias("busy")),
        F.struct(ends.alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("busy")))))
        .groupBy("ts_hour", "moment").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy")))
    under_way = F.sum("change").over(Window.partitionBy("ts_hour").orderBy("moment"))
    peak = F.min(F.struct((-F.col("taxis")).alias("less"), F.col("moment")))
    return (moments.withColumn("taxis", under_way).groupBy("ts_hour")
            .agg(peak.alias("peak"), (F.sum("busy") / F.lit(3_600_000_000.0)).alias("taxi_hours"))
            .select("ts_hour", (-F.col("peak.less")).alias("peak_taxis"), F.col("peak.moment").alias("peak_time"), "taxi_hours"))


def shared_rides(trips: DataFrame, max_minutes: float = 5.0, max_passengers: int = 2) -> DataFrame:
    """Per ordered pair of different zones: trips of small parties, and how many pairs of them could share a taxi.

    Two trips can share if their pickups are at most ``max_minutes`` apart; each shares with one other at most.
    Where every pickup follows the one before within that time, neighbours can be paired up, so a chain of n
    trips gives n / 2 pairs, rounded down, and no pairing gives more. Rows alike in every column count once.
    """
    small = trips.filter(F.col("passenger_count").between(1, max_passengers)
                         & (F.col("pu_location_id") != F.col("do_location_id"))).distinct()
    pair = ["origin_zone_id", "destination_zone_id"]
    moments = (small.groupBy(F.col("pu_location_id").alias(pair[0]), F.col("do_location_id").alias(pair[1]),
                             F.col("tpep_pickup_datetime").alias("pickup")).agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy(*pair).orderBy("pickup")
    gap = F.timestamp_diff("MICROSECOND", F.lag("pickup").over(order), F.col("pickup"))
    breaks = F.coalesce((gap > int(max_minutes * 60_000_000)).cast("int"), F.lit(0))
    chains = (moments.withColumn("breaks", breaks).withColumn("chain", F.sum("breaks").over(order))
              .groupBy(*pair, "chain").agg(F.sum("n").alias("n")))
    return (chains.groupBy(*pair).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("shared_pairs"))
            .withColumn("shared_share", safe_ratio(2 * F.col("shared_pairs"), F.col("trips"))))
