"""Hourly demand forecasts per pickup zone.

A zone's weekly profile from a few months is noisy: most zones have few trips an hour. The forecast weighs
it against steadier predictors, built from the zone's level and the city's weekly profile.
The weights are those that would have predicted the last four weeks of the history best from
the weeks before.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.config import RAIN_THRESHOLD_MM
from meterline.functions.timefuncs import day_of_week_sunday0
from meterline.operators.sizing import bounded_broadcast

WEEKS_LEARNED = 4
PREDICTORS = ("own_profile", "level_profile", "recent_profile", "wet_profile")


def zone_hour_counts(staged_trips: DataFrame) -> DataFrame:
    """Pickups per zone and wall-clock hour with any."""
    return staged_trips.groupBy(F.col("pu_location_id").alias("zone_id"), F.col("pickup_hour_ts").alias("ts_hour")).agg(
        F.count(F.lit(1)).alias("trips"))


def _hours(first: dt.datetime, end: dt.datetime):
    """Array of the wall-clock hours from ``first`` until ``end``, skipped clock-change hours included."""
    last = end - dt.timedelta(hours=1)
    return F.sequence(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))


def _with_slot(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", day_of_week_sunday0(F.col("ts_hour")) * 24 + F.hour("ts_hour"))


def _between(counts: DataFrame, first: dt.datetime, end: dt.datetime) -> DataFrame:
    return counts.where((F.col("ts_hour") >= F.lit(first).cast("timestamp_ntz")) & (F.col("ts_hour") < F.lit(end).cast("timestamp_ntz")))


def predictors(counts: DataFrame, first: dt.datetime, end: dt.datetime, until: dt.datetime, staged_weather: DataFrame) -> DataFrame:
    """One row per zone with a pickup from ``first`` to ``end`` and hour from ``end`` to ``until``, from the trips before ``end``.

    ``own_profile`` is the zone's mean in hours of the same weekday and hour of day. ``level_profile`` and
    ``recent_profile`` are the city's profile at the zone's level, over all weeks and the last ones;
    ``wet_profile`` repeats the first of them in hours with rain.
    """
    hours = (end - first) // dt.timedelta(hours=1)
    recent_hours = min(hours, WEEKS_LEARNED * 168)
    known = _with_slot(_between(counts, first, end))
    # Each slot of the week comes up about once every 168 hours; ends of the span decide the rest.
    slots = (_with_slot(counts.sparkSession.range(1).select(F.explode(_hours(first, end)).alias("ts_hour")))
             .groupBy("slot").agg(F.count(F.lit(1)).alias("times")))
    own = known.groupBy("zone_id", "slot").agg(F.sum("trips").alias("slot_trips"))
    recent = F.col("ts_hour") >= F.lit(end - dt.timedelta(hours=recent_hours)).cast("timestamp_ntz")
    zones = known.groupBy("zone_id").agg((F.sum("trips") / hours).alias("level"),
                                         (F.sum(F.when(recent, F.col("trips")).otherwise(0)) / recent_hours).alias("recent"))
    city = own.groupBy("slot").agg(F.sum("slot_trips").alias("city_trips"))
    total = zones.agg(F.sum("level")).scalar()
    profile = slots.join(city, "slot", "left").select(
        "slot", "times", (F.coalesce("city_trips", F.lit(0)) / F.col("times") / total).alias("city"))
    wet = staged_weather.select(F.col("weather_ts").alias("ts_hour"), (F.col("precipitation_mm") > RAIN_THRESHOLD_MM).alias("wet"))
    rows = _with_slot(zones.withColumn("ts_hour", F.explode(_hours(end, until))))
    return (rows.join(bounded_broadcast(profile, 168), "slot").join(own, ["zone_id", "slot"], "left")
            .select("zone_id", "ts_hour", (F.coalesce("slot_trips", F.lit(0)) / F.col("times")).alias("own_profile"),
                    (F.col("level") * F.col("city")).alias("level_profile"), (F.col("recent") * F.col("city")).alias("recent_profile"))
            .join(wet, "ts_hour", "left")
            .withColumn("wet_profile", F.when(F.col("wet"), F.col("level_profile")).otherwise(F.lit(0.0))).drop("wet"))


def _with_trips(rows: DataFrame, counts: DataFrame) -> DataFrame:
    return rows.join(counts, ["zone_id", "ts_hour"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)).cast("bigint"))


def learn_weights(rows: DataFrame, caution: float = 100.0) -> np.ndarray:
    """Least-squares weights of the predictors for ``trips``, from one aggregation.

    ``caution`` hours' worth of belief in the own profile keeps the weights sound when there is little to learn from.
    """
    names = [*PREDICTORS, "trips"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.agg(*[F.coalesce(F.sum(F.col(names[i]) * F.col(names[j])), F.lit(0.0)).alias(f"s{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    n = len(PREDICTORS)
    belief = np.zeros(n)
    belief[0] = 1.0
    return np.linalg.solve(products[:n, :n] + caution * np.eye(n), products[:n, n] + caution * belief)


def forecast_zone_demand(counts: DataFrame, staged_weather: DataFrame, first: dt.datetime, start: dt.datetime,
                         end: dt.datetime) -> DataFrame:
    """Forecast trips of every zone and hour from ``start`` to ``end`` out of those from ``first`` to ``start``.

    ``counts`` (zone_id, ts_hour, trips) should be a stored table. Actual trips and the zone's mean in hours of the same
    weekday and hour of day (``baseline_trips``) stand beside ``forecast_trips``. No trip from ``start`` on is used.
    Weather is: of the forecast hours too. Without history there are no rows.
    """
    if start <= first:
        return counts.limit(0).select("zone_id", "ts_hour", "trips", F.lit(0.0).alias("baseline_trips"), F.lit(0.0).alias("forecast_trips"))
    learned_from = max(first + (start - first) / 2, start - dt.timedelta(weeks=WEEKS_LEARNED)).replace(minute=0, second=0)
    weights = learn_weights(_with_trips(predictors(counts, first, learned_from, start, staged_weather), counts))
    forecast = sum((F.col(name) * float(w) for name, w in zip(PREDICTORS, weights)), F.lit(0.0))
    return _with_trips(predictors(counts, first, start, end, staged_weather), counts).select(
        "zone_id", "ts_hour", "trips", F.col("own_profile").alias("baseline_trips"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_trips"))
