"""Demand reports over the hourly and zone-hour marts.

The inputs here are marts keyed by hour, zone-hour or day. Their sizes are
bounded by the span (hours, days) or the zone domain, not by the trip
count, so a window over a whole daily or hourly series is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import DEFAULT_MONTHS
from meterline.functions.categories import temperature_band, temperature_band_order
from meterline.functions.numeric import safe_ratio
from meterline.functions.timefuncs import hour_start, hours_in_span
from meterline.operators.sizing import bounded_broadcast
from meterline.sources.zones import zone_lookup

DAY_TYPES = ("all", "weekday", "weekend")

# Weekday labels Monday..Sunday with the Sunday-0 weekday number of each.
WEEKDAYS: tuple[tuple[str, int, int], ...] = (
    ("Mon", 1, 1), ("Tue", 2, 2), ("Wed", 3, 3), ("Thu", 4, 4),
    ("Fri", 5, 5), ("Sat", 6, 6), ("Sun", 7, 0),
)


def filter_day_type(demand: DataFrame, day_type: str = "all") -> DataFrame:
    """All hours, weekday hours only, or weekend hours only."""
    if day_type not in DAY_TYPES:
        raise ValueError(f"day_type must be one of {DAY_TYPES}, got {day_type!r}")
    if day_type == "weekday":
        return demand.filter(~F.col("is_weekend"))
    if day_type == "weekend":
        return demand.filter(F.col("is_weekend"))
    return demand


def headline_kpis(features: DataFrame, demand: DataFrame, segments: DataFrame | None) -> DataFrame:
    """Total trips, trip-weighted zone fare and distance, days covered, segment count.

    One-row results are combined through scalar subqueries rather than joins.
    """
    w = F.col("total_trips")
    days = demand.select(F.count_distinct(F.to_date("ts_hour")).cast("bigint")).scalar()
    n_segments = (segments.select(F.count(F.lit(1)).cast("bigint")).scalar()
                  if segments is not None else F.lit(0).cast("bigint"))
    return (features.agg(F.sum(w).cast("bigint").alias("total_trips"),
                         safe_ratio(F.sum(F.col("avg_fare") * w), F.sum(w)).alias("avg_fare"),
                         safe_ratio(F.sum(F.col("avg_distance") * w), F.sum(w)).alias("avg_distance"))
            .select("total_trips", "avg_fare", "avg_distance",
                    days.alias("days"), n_segments.alias("segments")))


def demand_by_hour(demand: DataFrame) -> DataFrame:
    """Mean citywide trips for each hour of the day (hours without trips are absent)."""
    return demand.groupBy("pickup_hour").agg(F.avg("trips").alias("avg_trips"))


def peak_hour(by_hour: DataFrame) -> DataFrame:
    """Hour with the largest mean (ties to the lowest hour) and the max/min ratio."""
    best = F.max_by(F.struct(F.col("pickup_hour"), F.col("avg_trips")),
                    F.struct(F.col("avg_trips"), -F.col("pickup_hour")))
    hi, lo = F.max("avg_trips"), F.min("avg_trips")
    return (by_hour.agg(best.alias("b"), hi.alias("hi"), lo.alias("lo"))
            .filter(F.col("b").isNotNull())
            .select(F.col("b.pickup_hour").alias("peak_hour"),
                    F.col("b.avg_trips").alias("peak_avg_trips"),
                    F.when(F.col("lo") == 0, F.lit(0.0))
                     .otherwise(F.col("hi") / F.col("lo")).alias("peak_to_low_ratio")))


def _without_gaps(series: DataFrame, time: str, step: str) -> DataFrame:
    """Add the missing times between the rows of ``series`` (one row per ``time``), with NULL in other columns.

    Each row brings the times up to its successor, so the series is read once. The window runs over
    hours or days, whose number the calendar bounds.
    """
    one = F.expr(f"INTERVAL 1 {step}")
    following = F.lead(time).over(Window.orderBy(time))
    last = F.coalesce(following - one, F.col(time)).cast(series.schema[time].dataType)
    filled = series.withColumn("_last", last).withColumn("_time", F.explode(F.sequence(F.col(time), F.col("_last"), one)))
    own = F.col("_time") == F.col(time)
    return filled.select(F.col("_time").alias(time), *[F.when(own, F.col(c)).alias(c) for c in series.columns if c != time])


def daily_demand(demand: DataFrame) -> DataFrame:
    """Trips per date from the first to the last demand date; empty dates are 0."""
    daily = demand.groupBy(F.to_date("ts_hour").alias("day")).agg(F.sum("trips").alias("trips"))
    return _without_gaps(daily, "day", "DAY").select("day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def daily_trend(daily: DataFrame, radius: int = 3) -> DataFrame:
    """Centred mean over ``2 * radius + 1`` days of a series without gaps, shrinking at both ends."""
    near = Window.orderBy("day").rowsBetween(-radius, radius)
    return daily.select("day", "trips", F.avg("trips").over(near).alias("trend"))


def weekly_rhythm(spark: SparkSession, demand: DataFrame) -> DataFrame:
    """Mean trips by weekday and hour: always seven rows Mon..Sun and 24 hour columns."""
    hours = list(range(24))
    cells = (demand.groupBy("pickup_dow").pivot("pickup_hour", hours)
             .agg(F.avg("trips")))
    spine = spark.createDataFrame(
        [(name, order, dow) for name, order, dow in WEEKDAYS],
        T.StructType([T.StructField("day_name", T.StringType(), False),
                      T.StructField("day_order", T.IntegerType(), False),
                      T.StructField("pickup_dow", T.LongType(), False)]))
    joined = spine.join(F.broadcast(cells), "pickup_dow", "left")
    return joined.select("day_name", "day_order",
                         *[F.col(str(h)).cast("double").alias(f"hour_{h}") for h in hours])


def demand_by_weather(demand: DataFrame, day_type: str = "all") -> DataFrame:
    """Mean hourly trips per weather category, ranked highest first; NULL category left out.

    The ranking window runs over at most the nine category names.
    """
    rows = (filter_day_type(demand, day_type)
            .filter(F.col("weather_category").isNotNull())
            .groupBy("weather_category")
            .agg(F.avg("trips").alias("avg_trips"), F.count(F.lit(1)).cast("bigint").alias("hours")))
    order = Window.orderBy(F.desc("avg_trips"), F.asc("weather_category"))
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def weather_uplift(demand: DataFrame, day_type: str = "all", baseline: str = "clear",
                   categories: tuple[str, ...] = ("rain", "snow")) -> DataFrame:
    """Percent change of mean hourly trips in each category against the baseline."""
    rows = filter_day_type(demand, day_type)
    cat, trips = F.col("weather_category"), F.col("trips")
    base = F.avg(F.when(cat == baseline, trips))
    means = rows.agg(base.alias("_base"),
                     *[F.avg(F.when(cat == c, trips)).alias(f"_m{i}") for i, c in enumerate(categories)])
    stacked = means.select(F.col("_base"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("weather_category"), F.col(f"_m{i}").alias("_mean"))
        for i, c in enumerate(categories)])))
    uplift = F.when(F.col("_base") != 0,
                    (F.col("_mean") / F.col("_base") - F.lit(1.0)) * F.lit(100.0))
    return stacked.select("weather_category", uplift.alias("uplift_pct"))


def demand_by_temperature(demand: DataFrame, day_type: str = "all") -> DataFrame:
    """Mean hourly trips per right-closed temperature band; hours without a band left out."""
    temp = F.col("temperature_c")
    return (filter_day_type(demand, day_type)
            .select(temperature_band(temp).alias("band"),
                    temperature_band_order(temp).cast("int").alias("band_order"), "trips")
            .filter(F.col("band").isNotNull())
            .groupBy("band", "band_order")
            .agg(F.avg("trips").alias("avg_trips"), F.count(F.lit(1)).cast("bigint").alias("hours")))


def busiest_temperature(by_band: DataFrame) -> DataFrame:
    """The band with the largest mean (ties to the lowest band order); no row if none."""
    best = F.max_by(F.struct("band", "avg_trips"),
                    F.struct(F.col("avg_trips"), -F.col("band_order")))
    return (by_band.agg(best.alias("b")).filter(F.col("b").isNotNull())
            .select("b.band", "b.avg_trips"))


def hourly_demand_filled(demand: DataFrame, staged_weather: DataFrame, months=DEFAULT_MONTHS) -> DataFrame:
    """Every wall-clock hour from the first to the last demand hour, 0 trips where none.

    Skipped clock-change hours are listed too. Weather comes from the staged table whatever
    the trips; it has at most one row per hour of ``months``.
    """
    w = bounded_broadcast(staged_weather.select(F.col("weather_ts").alias("ts_hour"),
                                                "weather_category", "temperature_c"), hours_in_span(months))
    return (_without_gaps(demand.select("ts_hour", "trips"), "ts_hour", "HOUR")
            .join(w, "ts_hour", "left")
            .select("ts_hour", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
                    "weather_category", "temperature_c"))


def zone_peak_hours(zone_hourly_df: DataFrame) -> DataFrame:
    """Per zone: the hour of day with most trips (ties to the lowest), its trips and share."""
    per_hour = zone_hourly_df.groupBy("zone_id", "pickup_hour").agg(F.sum("trips").alias("t"))
    best = F.max_by(F.struct("pickup_hour", "t"), F.struct(F.col("t"), -F.col("pickup_hour")))
    return (per_hour.groupBy("zone_id")
            .agg(best.alias("b"), F.sum("t").alias("total"))
            .select("zone_id", F.col("b.pickup_hour").cast("bigint").alias("peak_hour"),
                    F.col("b.t").cast("bigint").alias("peak_trips"),
                    F.col("total").cast("bigint").alias("total_trips"),
                    safe_ratio(F.col("b.t"), F.col("total")).alias("peak_share")))


def monthly_zone_trips(staged_trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and month, with the previous calendar month's trips and change."""
    monthly = (staged_trips
               .groupBy(F.col("pu_location_id").alias("zone_id"),
                        F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("pickup_month"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("trips")))
    month = F.to_date(F.concat(F.col("pickup_month"), F.lit("-01")))
    before = Window.partitionBy("zone_id").orderBy("pickup_month")
    follows = F.lag(month).over(before) == F.add_months(month, -1)
    prev = F.when(follows, F.lag("trips").over(before))
    return (monthly.withColumn("prev_trips", prev)
            .withColumn("change_pct", (F.col("trips") / F.col("prev_trips") - F.lit(1.0)) * F.lit(100.0)))


def borough_demand_by_hour(zone_hourly_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per borough and hour of day with each hour's share of the borough's trips."""
    per_zone_hour = zone_hourly_df.groupBy("zone_id", "pickup_hour").agg(F.sum("trips").alias("t"))
    lookup = F.broadcast(zone_lookup(zones, ("borough",)))  # at most 265 rows
    per_borough = (per_zone_hour.join(lookup, "zone_id", "left")
                   .groupBy(F.coalesce(F.col("borough"), F.lit("Unknown")).alias("borough"),
                            "pickup_hour")
                   .agg(F.sum("t").cast("bigint").alias("trips")))
    totals = per_borough.groupBy("borough").agg(F.sum("trips").alias("_all"))
    return (per_borough.join(totals, "borough")
            .select("borough", "pickup_hour", "trips", safe_ratio(F.col("trips"), F.col("_all"))
                    .alias("share")))


def metric_labels(kpis: DataFrame, uplift: DataFrame) -> DataFrame:
    """Formatted headline labels from the KPI row and the rain and snow uplift."""
    from meterline.functions.formatting import (
        dollars_label, integer_label, miles_label, millions_label, signed_percent_label,
    )
    rain = uplift.filter(F.col("weather_category") == "rain").select(F.max("uplift_pct")).scalar()
    snow = uplift.filter(F.col("weather_category") == "snow").select(F.max("uplift_pct")).scalar()
    return kpis.select(millions_label(F.col("total_trips")).alias("trips_label"),
                       dollars_label(F.col("avg_fare")).alias("fare_label"),
                       miles_label(F.col("avg_distance")).alias("distance_label"),
                       integer_label(F.col("days")).alias("days_label"),
                       signed_percent_label(rain).alias("rain_label"),
                       signed_percent_label(snow).alias("snow_label"))


def zone_weather_response(zone_hourly_df: DataFrame, baseline: str = "clear") -> DataFrame:
    """Per pickup zone and weather category: mean trips per zone-hour and its ratio to clear hours.

    Ranks how strongly each zone's demand reacts to each kind of weather;
    hours without weather are left out, and the ratio is NULL when the zone
    has no clear hours.
    """
    rows = (zone_hourly_df.filter(F.col("weather_category").isNotNull())
            .groupBy("zone_id", "weather_category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("zone_hours"), F.avg("trips").alias("avg_trips")))
    base = rows.filter(F.col("weather_category") == baseline).select(
        "zone_id", F.col("avg_trips").alias("_base"))
    return (rows.join(base, "zone_id", "left")
            .select("zone_id", "weather_category", "zone_hours", "avg_trips",
                    F.try_divide(F.col("avg_trips"), F.col("_base")).alias("ratio_to_clear")))


def corridor_hourly_profile(staged_trips: DataFrame, min_trips: int = 200) -> DataFrame:
    """Per busy ordered corridor (different zones, at least ``min_trips``): trips by hour of day.

    Pairs are counted once per hour of day and zone pair (a partial-then-final
    aggregation); the corridor total and threshold come from the same table.
    """
    per_hour = (staged_trips.filter(F.col("pu_location_id") != F.col("do_location_id"))
                .groupBy(F.col("pu_location_id").alias("origin_zone_id"),
                         F.col("do_location_id").alias("destination_zone_id"), "pickup_hour")
                .agg(F.count(F.lit(1)).cast("bigint").alias("trips")))
    totals = (per_hour.groupBy("origin_zone_id", "destination_zone_id")
              .agg(F.sum("trips").cast("bigint").alias("corridor_trips"))
              .filter(F.col("corridor_trips") >= min_trips))
    return (per_hour.join(totals, ["origin_zone_id", "destination_zone_id"])
            .select("origin_zone_id", "destination_zone_id", "pickup_hour", "trips", "corridor_trips",
                    safe_ratio(F.col("trips"), F.col("corridor_trips")).alias("share")))


def zone_fare_mix(trips: DataFrame) -> DataFrame:
    """Per pickup zone, payment type and rate code: trips and their share of the zone's trips.

    Separates zones of airport flat fares from cash-heavy ones. Missing codes form groups of their own.
    """
    mix = (trips.groupBy(F.col("pu_location_id").alias("zone_id"), "payment_type", "rate_code_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("trips")))
    among = lambda *keys: F.sum("trips").over(Window.partitionBy("zone_id", *keys))
    return mix.select("*", (F.col("trips") / among()).alias("share"),
                      (among("payment_type") / among()).alias("payment_share"),
                      (among("rate_code_id") / among()).alias("rate_code_share"))


# Parts of the day, each with its first hour.
DAY_PERIODS = (("late_night", 0), ("morning_rush", 6), ("midday", 10), ("evening_rush", 16), ("evening", 20))


def corridor_travel_times(staged_trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Typical (median) and slow-case (90th percentile) minutes of each busy zone pair by part of the day.

    A pair needs ``min_trips`` over the whole day. The exact quantiles come from counts per distinct
    duration, which are combined before the shuffle.
    """
    period = F.lit(DAY_PERIODS[0][0])
    for name, first in DAY_PERIODS[1:]:
        period = F.when(F.col("pickup_hour") >= first, F.lit(name)).otherwise(period)
    pair = [F.col("pu_location_id").alias("origin_zone_id"), F.col("do_location_id").alias("destination_zone_id")]
    times = (staged_trips.groupBy(*pair, period.alias("period"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                  F.percentile("trip_duration_min", F.array(F.lit(0.5), F.lit(0.9))).alias("_q")))
    of_pair = F.sum("trips").over(Window.partitionBy("origin_zone_id", "destination_zone_id"))
    return (times.withColumn("_all", of_pair).filter(F.col("_all") >= min_trips)
            .select("origin_zone_id", "destination_zone_id", "period", "trips",
                    F.col("_q")[0].alias("median_min"), F.col("_q")[1].alias("p90_min")))


def zone_vehicle_balance(trips: DataFrame) -> DataFrame:
    """Per zone and hour: taxis leaving and arriving with passengers, and the surplus since midnight.

    A trip counts as a pickup in the hour it starts and as a dropoff in the hour it ends.
    """
    stop = lambda zone, time, starts: F.struct(
        F.col(zone).alias("zone_id"), hour_start(F.col(time)).alias("ts_hour"),
        F.lit(starts).alias("starts"))
    hours = (trips.select(F.inline(F.array(stop("pu_location_id", "tpep_pickup_datetime", True),
                                           stop("do_location_id", "tpep_dropoff_datetime", False))))
             .groupBy("zone_id", "ts_hour")
             .agg(F.count_if("starts").cast("bigint").alias("pickups"),
                  F.count_if(~F.col("starts")).cast("bigint").alias("dropoffs"))
             .withColumn("balance", F.col("dropoffs") - F.col("pickups")))
    since_midnight = Window.partitionBy("zone_id", F.to_date("ts_hour")).orderBy("ts_hour")
    return hours.withColumn("day_balance", F.sum("balance").over(since_midnight))
