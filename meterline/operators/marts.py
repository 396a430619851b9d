"""Staging views, the trip-weather join and the four demand marts.

Plan shape: trips are scanned and cleaned in one narrow stage; the only
trip-sized shuffles are the partial-then-final aggregations of ``zone_hourly``,
``od_flows`` and ``dim_zone``, whose map-side combine collapses any hot zone
to one partial row per task and key. Weather is keyed by hour and bounded by
the hours of the month span, so it is broadcast behind that bound. Zone-hour
rows are joined to weather *after* aggregation: weather hours are unique, so
the result equals aggregating the trip-level join, at a fraction of the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.config import (
    DEFAULT_MONTHS, RAIN_THRESHOLD_MM, SILVER_TRIP_COLUMNS, SNOW_THRESHOLD_CM,
    TRIP_WEATHER_COLUMNS,
)
from meterline.functions.categories import weather_category
from meterline.functions.numeric import safe_ratio
from meterline.functions.timefuncs import day_of_week_sunday0, day_start, hour_start, hours_in_span
from meterline.operators.sizing import bounded_broadcast
from meterline.sources.weather import CLEAN_WEATHER_SQL

ZONE_HOURLY_COLUMNS: tuple[str, ...] = (
    "zone_id", "ts_hour", "pickup_hour", "pickup_dow", "is_weekend", "trips", "passengers",
    "avg_distance", "avg_duration_min", "avg_speed_mph", "avg_fare", "avg_tip", "avg_total",
    "avg_tip_ratio", "temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh",
    "weather_category",
)

HOURLY_DEMAND_COLUMNS: tuple[str, ...] = (
    "ts_hour", "trips", "passengers", "temperature_c", "precipitation_mm", "snowfall_cm",
    "wind_speed_kmh", "weather_category", "pickup_hour", "pickup_dow", "is_weekend",
)


def stage_trips(trips: DataFrame) -> DataFrame:
    """Silver trips plus the pickup truncated to its hour and to its day (wall clock)."""
    pu = F.col("tpep_pickup_datetime")
    return trips.select(*SILVER_TRIP_COLUMNS,
                        hour_start(pu).alias("pickup_hour_ts"),
                        day_start(pu).alias("pickup_date"))


def stage_weather(weather: DataFrame) -> DataFrame:
    """Silver weather keyed by ``weather_ts`` with a named category per WMO code."""
    return (weather.withColumnRenamed("timestamp", "weather_ts")
            .withColumn("weather_category", weather_category(F.col("weather_code"))))


def _weather_side(staged_weather: DataFrame, months) -> DataFrame:
    return bounded_broadcast(staged_weather, hours_in_span(months))


def trips_with_weather(staged_trips: DataFrame, staged_weather: DataFrame,
                       months=DEFAULT_MONTHS) -> DataFrame:
    """Each staged trip with the eleven weather values of its exact pickup hour (or NULLs)."""
    w = _weather_side(staged_weather.select("weather_ts", *TRIP_WEATHER_COLUMNS), months)
    joined = staged_trips.join(w, staged_trips["pickup_hour_ts"] == w["weather_ts"], "left")
    return joined.select(*staged_trips.columns,
                         "temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh",
                         "visibility_m", "weather_code", "cloud_cover_pct", "apparent_temp_c",
                         "rain_mm", "wind_gust_kmh", "weather_category")


def _calendar_of_hour(ts: str = "ts_hour") -> list:
    dow = day_of_week_sunday0(F.col(ts))
    return [F.hour(F.col(ts)).cast("bigint").alias("pickup_hour"),
            dow.alias("pickup_dow"),
            dow.isin(0, 6).alias("is_weekend")]


# Silver columns that cleaning guarantees non-NULL: their means are sums over the row count,
# which keeps one count per group instead of one per mean in the shuffled partial rows.
NON_NULL_MEASURES = ("trip_distance", "trip_duration_min", "avg_speed_mph", "fare_amount", "total_amount")

TRIP_SUM_KEYS = ("zone_id", "ts_hour", "destination_zone_id")
TRIP_SUMS = ("trips", "_sum_passengers", *(f"_sum_{c}" for c in NON_NULL_MEASURES),
             "_sum_tip", "_count_tip", "_sum_tip_ratio", "_count_tip_ratio")


def _mean_of_non_null(col: str, count: str = "trips"):
    return F.col(f"_sum_{col}") / F.col(count)


def _trip_aggregates() -> list:
    """Additive sums behind every trip measure, so that groups of trips can be merged later."""
    tip, fare = F.col("tip_amount"), F.col("fare_amount")
    tip_ratio = F.when((tip != 0) & (fare != 0), tip / fare)
    return [F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").alias("_sum_passengers"),
            *[F.sum(c).alias(f"_sum_{c}") for c in NON_NULL_MEASURES],
            F.sum(tip).alias("_sum_tip"), F.count(tip).alias("_count_tip"),
            F.sum(tip_ratio).alias("_sum_tip_ratio"), F.count(tip_ratio).alias("_count_tip_ratio")]


def trip_sums(staged_trips: DataFrame) -> DataFrame:
    """Sums per (pickup zone, hour) and per (pickup zone, dropoff zone), from one scan of the trips.

    The key that a row is not grouped by is NULL. All four marts follow from this table, and
    those of further trips can be added to it with ``add_trip_sums``.
    """
    keyed = (staged_trips.withColumnRenamed("pu_location_id", "zone_id").withColumnRenamed("pickup_hour_ts", "ts_hour")
             .withColumnRenamed("do_location_id", "destination_zone_id"))
    return (keyed.groupingSets([["zone_id", "ts_hour"], ["zone_id", "destination_zone_id"]], *TRIP_SUM_KEYS)
            .agg(*_trip_aggregates()).select(*TRIP_SUM_KEYS, *TRIP_SUMS))


def add_trip_sums(one: DataFrame, two: DataFrame) -> DataFrame:
    """The ``trip_sums`` of both inputs' trips together."""
    return (one.unionByName(two).groupBy(*TRIP_SUM_KEYS)
            .agg(*[F.sum(c).alias(c) for c in TRIP_SUMS]))


def zone_hours_from_sums(sums: DataFrame) -> DataFrame:
    """Trip measures per pickup zone and hour out of ``trip_sums``."""
    return _zone_hour_means(sums.filter(F.col("ts_hour").isNotNull()))


def pairs_from_sums(sums: DataFrame) -> DataFrame:
    """Count and means of every ordered zone pair out of ``trip_sums``."""
    return _pair_means(sums.filter(F.col("destination_zone_id").isNotNull())
                       .withColumnRenamed("zone_id", "origin_zone_id"))


def zone_hourly_trips(staged_trips: DataFrame) -> DataFrame:
    """Trip measures per (pickup zone, pickup hour), before weather is attached."""
    return _zone_hour_means(staged_trips
                            .groupBy(F.col("pu_location_id").alias("zone_id"), F.col("pickup_hour_ts").alias("ts_hour"))
                            .agg(*_trip_aggregates()))


def _zone_hour_means(sums: DataFrame) -> DataFrame:
    return sums.select("zone_id", "ts_hour", "trips", F.col("_sum_passengers").cast("bigint").alias("passengers"),
                       _mean_of_non_null("trip_distance").alias("avg_distance"),
                       _mean_of_non_null("trip_duration_min").alias("avg_duration_min"),
                       _mean_of_non_null("avg_speed_mph").alias("avg_speed_mph"),
                       _mean_of_non_null("fare_amount").alias("avg_fare"),
                       F.try_divide("_sum_tip", "_count_tip").alias("avg_tip"),
                       _mean_of_non_null("total_amount").alias("avg_total"),
                       F.try_divide("_sum_tip_ratio", "_count_tip_ratio").alias("avg_tip_ratio"))


def attach_hour_weather(zone_hours: DataFrame, staged_weather: DataFrame,
                        months=DEFAULT_MONTHS) -> DataFrame:
    """Adds calendar fields and the hour's weather to zone-hour rows."""
    w = _weather_side(staged_weather.select(
        "weather_ts", "temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh",
        "weather_category"), months)
    joined = zone_hours.join(w, zone_hours["ts_hour"] == w["weather_ts"], "left")
    return joined.select("zone_id", "ts_hour", *_calendar_of_hour("ts_hour"),
                         F.col("trips").cast("bigint").alias("trips"), "passengers",
                         "avg_distance", "avg_duration_min", "avg_speed_mph", "avg_fare", "avg_tip",
                         "avg_total", "avg_tip_ratio", "temperature_c", "precipitation_mm",
                         "snowfall_cm", "wind_speed_kmh", "weather_category")


def zone_hourly(staged_trips: DataFrame, staged_weather: DataFrame,
                months=DEFAULT_MONTHS) -> DataFrame:
    """Per pickup zone and hour: counts, means, tip ratio and the hour's weather."""
    return attach_hour_weather(zone_hourly_trips(staged_trips), staged_weather, months)


def hourly_demand(zone_hourly_df: DataFrame, sum_over_zones: bool = True) -> DataFrame:
    """Citywide demand per hour with trips.

    By default precipitation and snowfall are summed over the hour's zone rows
    (so they scale with the active zones; kept so the mart stays comparable
    over time); ``sum_over_zones=False`` gives the hour's plain reading.
    Temperature and wind are means of the (identical) zone values.
    """
    combine = F.sum if sum_over_zones else F.avg
    return (zone_hourly_df.groupBy("ts_hour")
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 F.sum("passengers").cast("bigint").alias("passengers"),
                 F.avg("temperature_c").alias("temperature_c"),
                 combine("precipitation_mm").alias("precipitation_mm"),
                 combine("snowfall_cm").alias("snowfall_cm"),
                 F.avg("wind_speed_kmh").alias("wind_speed_kmh"),
                 F.any_value("weather_category", True).alias("weather_category"))
            .select("ts_hour", "trips", "passengers", "temperature_c", "precipitation_mm",
                    "snowfall_cm", "wind_speed_kmh", "weather_category", *_calendar_of_hour("ts_hour")))


def od_flows(staged_trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Count and means per ordered (origin, destination) pair with at least ``min_trips``."""
    return (od_pairs(staged_trips)
            .filter(F.col("trips") >= min_trips))


def od_pairs(staged_trips: DataFrame) -> DataFrame:
    """Count and means for every ordered zone pair with a trip (no minimum)."""
    sums = (staged_trips
            .groupBy(F.col("pu_location_id").alias("origin_zone_id"),
                     F.col("do_location_id").alias("destination_zone_id"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                 *[F.sum(c).alias(f"_sum_{c}") for c in ("trip_distance", "trip_duration_min", "total_amount")]))
    return _pair_means(sums)


def _pair_means(sums: DataFrame) -> DataFrame:
    return sums.select("origin_zone_id", "destination_zone_id", "trips",
                       _mean_of_non_null("trip_distance").alias("avg_distance"),
                       _mean_of_non_null("trip_duration_min").alias("avg_duration_min"),
                       _mean_of_non_null("total_amount").alias("avg_total"))


def zone_features(zone_hourly_df: DataFrame) -> DataFrame:
    """One behaviour vector per pickup zone, in a single aggregation over zone-hours.

    Totals, unweighted means of the hourly means, trip shares by period and
    weekend, and the rain and snow demand ratios (NULL weather on neither side).
    """
    trips, hour = F.col("trips"), F.col("pickup_hour")
    total = F.sum(trips)

    def share(cond):
        return safe_ratio(F.sum(F.when(cond, trips).otherwise(F.lit(0))), total)

    def ratio(col: str, threshold: float):
        wet = F.avg(F.when(F.col(col) > threshold, trips))
        dry = F.avg(F.when(F.col(col) <= threshold, trips))
        return F.try_divide(wet, dry)

    return (zone_hourly_df.groupBy("zone_id")
            .agg(total.cast("bigint").alias("total_trips"),
                 F.sum("passengers").cast("bigint").alias("total_passengers"),
                 F.avg("avg_distance").alias("avg_distance"),
                 F.avg("avg_duration_min").alias("avg_duration_min"),
                 F.avg("avg_speed_mph").alias("avg_speed_mph"),
                 F.avg("avg_fare").alias("avg_fare"),
                 F.avg("avg_tip").alias("avg_tip"),
                 F.avg("avg_tip_ratio").alias("avg_tip_ratio"),
                 F.avg("avg_total").alias("avg_total"),
                 share(hour.between(0, 5)).alias("share_late_night"),
                 share(hour.between(6, 9)).alias("share_morning_rush"),
                 share(hour.between(10, 15)).alias("share_midday"),
                 share(hour.between(16, 19)).alias("share_evening_rush"),
                 share(hour.between(20, 23)).alias("share_evening"),
                 share(F.col("is_weekend")).alias("share_weekend"),
                 ratio("precipitation_mm", RAIN_THRESHOLD_MM).alias("rain_demand_ratio"),
                 ratio("snowfall_cm", SNOW_THRESHOLD_CM).alias("snow_demand_ratio")))


def dim_zone(staged_trips: DataFrame) -> DataFrame:
    """Distinct zone ids seen as pickup or dropoff, from one scan of the trips."""
    return (staged_trips
            .select(F.explode(F.array("pu_location_id", "do_location_id")).alias("zone_id"))
            .distinct())


def zones_of_pairs(pairs: DataFrame) -> DataFrame:
    """``dim_zone`` from the zone pairs with trips."""
    return pairs.select(F.explode(F.array("origin_zone_id", "destination_zone_id")).alias("zone_id")).distinct()


def weather_coverage(zone_hourly_df: DataFrame) -> DataFrame:
    """Per pickup month: trips and zone-hours, and how many of each had no weather hour.

    Computed from zone-hours alone: weather is per hour, so a zone-hour's trips
    all share its match or miss.
    """
    missing = F.col("weather_category").isNull()
    return (zone_hourly_df
            .groupBy(F.date_format("ts_hour", "yyyy-MM").alias("pickup_month"))
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 F.sum(F.when(missing, F.col("trips")).otherwise(0)).cast("bigint")
                  .alias("trips_without_weather"),
                 F.count(F.lit(1)).cast("bigint").alias("zone_hours"),
                 F.count_if(missing).cast("bigint").alias("zone_hours_without_weather")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default months, over the raw tables. Each statement
# is self-contained, built from the one before it.


STAGED_WEATHER_SQL = f"""
WITH clean_weather AS ({CLEAN_WEATHER_SQL})
SELECT "timestamp" AS weather_ts, temperature_c, precipitation_mm, snowfall_cm, wind_speed_kmh,
       visibility_m, weather_code, cloud_cover_pct, apparent_temp_c, rain_mm, wind_gust_kmh,
       CASE WHEN weather_code = 0 THEN 'clear'
            WHEN weather_code BETWEEN 1 AND 3 THEN 'cloudy'
            WHEN weather_code IN (45, 48) THEN 'fog'
            WHEN weather_code BETWEEN 51 AND 67 THEN 'rain'
            WHEN weather_code BETWEEN 71 AND 77 THEN 'snow'
            WHEN weather_code BETWEEN 80 AND 82 THEN 'rain_showers'
            WHEN weather_code IN (85, 86) THEN 'snow_showers'
            WHEN weather_code BETWEEN 95 AND 99 THEN 'thunderstorm'
            ELSE 'other' END AS weather_category
FROM clean_weather
"""
