"""Hourly weather fetches: validation, flattening and de-duplication.

Each fetch row carries a struct of parallel arrays, one element per local
hour. A fetch is usable only when all eleven arrays have one length; the
usable ones are zipped into one row per hour. When several fetches cover the
same hour, the newest fetch wins (ties to the larger response id). The result
is keyed by hour, so it is small (bounded by the hours of the month span).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import DEFAULT_MONTHS, SILVER_WEATHER_COLUMNS, WEATHER_RENAMES
from meterline.functions.timefuncs import month_span

HOURLY_ARRAYS: tuple[str, ...] = ("time",) + tuple(src for src, _ in WEATHER_RENAMES)


def _lengths(hourly: Column) -> list[Column]:
    return [F.coalesce(F.size(hourly.getField(name)), F.lit(0)) for name in HOURLY_ARRAYS]


HOURLY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(src, T.ArrayType(T.IntegerType() if src == "weather_code" else T.DoubleType()))
       for src, _ in WEATHER_RENAMES])

FETCH_JSON_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("hourly", HOURLY_SCHEMA),
])


def scan_weather_json(spark: SparkSession, path: str) -> DataFrame:
    """Hourly-weather fetches saved as JSON documents, one document per file.

    Each file becomes one fetch row in the shape of ``weather_responses``: the
    id is a hash of the file path and the fetch time its modification time;
    the requested span is the first to the last hour's date.
    """
    docs = (spark.read.schema(FETCH_JSON_SCHEMA).option("multiLine", True).json(path)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_mtime", F.col("_metadata.file_modification_time")))
    times = F.col("hourly.time")
    return docs.select(
        F.xxhash64("_file").alias("response_id"),
        F.col("_mtime").cast("timestamp_ntz").alias("fetched_at"),
        "latitude", "longitude", "timezone", "utc_offset_seconds",
        F.to_date(F.element_at(times, 1)).alias("start_date"),
        F.to_date(F.element_at(times, -1)).alias("end_date"),
        "hourly")


def fetch_lengths(responses: DataFrame) -> DataFrame:
    """One row per fetch: id, fetch time, shortest and longest hourly array, usable flag."""
    hourly = F.col("hourly")
    lens = _lengths(hourly)
    return responses.select(
        "response_id", "fetched_at",
        F.least(*lens).cast("int").alias("min_length"),
        F.greatest(*lens).cast("int").alias("max_length"),
    ).withColumn("usable", F.col("min_length") == F.col("max_length"))


def usable_fetches(responses: DataFrame) -> DataFrame:
    lens = _lengths(F.col("hourly"))
    return responses.filter(F.least(*lens) == F.greatest(*lens))


def rejected_fetches(responses: DataFrame) -> DataFrame:
    """The fetches that are quarantined because their arrays differ in length."""
    lens = _lengths(F.col("hourly"))
    return responses.filter(F.least(*lens) != F.greatest(*lens))


def flatten_fetches(responses: DataFrame) -> DataFrame:
    """One row per array position of each usable fetch, renamed and typed.

    Adds ``response_id`` and ``fetched_at`` so the newest reading can be chosen.
    """
    h = F.col("hourly")
    zipped = F.arrays_zip(*[h.getField(name).alias(name) for name in HOURLY_ARRAYS])
    rows = (usable_fetches(responses)
            .select("response_id", "fetched_at", F.explode(zipped).alias("r")))
    values = [F.col("r").getField(src).cast("int" if dst == "weather_code" else "double").alias(dst)
              for src, dst in WEATHER_RENAMES]
    return rows.select(
        "response_id", "fetched_at",
        F.to_timestamp_ntz(F.col("r.time"), F.lit("yyyy-MM-dd'T'HH:mm"))
         .alias("timestamp"),
        *values,
    ).filter(F.col("timestamp").isNotNull())


def latest_per_hour(hours: DataFrame) -> DataFrame:
    """Keeps the reading of the newest fetch for each hour; ties go to the larger id.

    ``max_by`` over a (fetched_at, response_id) struct is a plain aggregate, so
    it combines map-side rather than sorting every reading in a window.
    """
    payload = F.struct(*[F.col(c) for c in SILVER_WEATHER_COLUMNS[1:]], F.col("response_id"))
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    best = hours.groupBy("timestamp").agg(F.max_by(payload, order).alias("w"))
    return best.select("timestamp", *[F.col("w").getField(c).alias(c)
                                      for c in list(SILVER_WEATHER_COLUMNS[1:]) + ["response_id"]])


def filter_month_span(weather: DataFrame, months=DEFAULT_MONTHS, ts: str = "timestamp") -> DataFrame:
    """Hours whose date lies from the first day of the earliest month to the last of the latest."""
    first, last = month_span(months)
    return weather.filter(F.to_date(F.col(ts)).between(F.lit(first).cast("date"),
                                                       F.lit(last).cast("date")))


def clean_weather_with_source(responses: DataFrame, months=DEFAULT_MONTHS) -> DataFrame:
    """Silver weather plus the ``response_id`` each hour was taken from."""
    hours = filter_month_span(flatten_fetches(responses), months)
    return latest_per_hour(hours)


def clean_weather(responses: DataFrame, months=DEFAULT_MONTHS) -> DataFrame:
    """Silver weather: one typed row per local hour present in some usable fetch."""
    return clean_weather_with_source(responses, months).select(*SILVER_WEATHER_COLUMNS)


def weather_fetch_report(responses: DataFrame, months=DEFAULT_MONTHS) -> DataFrame:
    """Per fetch: array lengths, whether usable, and how many silver hours it supplied."""
    used = (clean_weather_with_source(responses, months)
            .groupBy("response_id").agg(F.count(F.lit(1)).alias("hours_used")))
    return (fetch_lengths(responses)
            .join(used, "response_id", "left")
            .select("response_id", "fetched_at", "min_length", "max_length", "usable",
                    F.coalesce(F.col("hours_used"), F.lit(0)).cast("bigint").alias("hours_used")))


# Reference SQL (DuckDB) for silver weather with the default months, over ``weather_responses``.
CLEAN_WEATHER_SQL = """
WITH usable AS (
    SELECT response_id, fetched_at, hourly
    FROM weather_responses
    WHERE least(len(hourly.time), len(hourly.temperature_2m), len(hourly.apparent_temperature),
                len(hourly.precipitation), len(hourly.rain), len(hourly.snowfall),
                len(hourly.cloud_cover), len(hourly.wind_speed_10m), len(hourly.wind_gusts_10m),
                len(hourly.visibility), len(hourly.weather_code))
        = greatest(len(hourly.time), len(hourly.temperature_2m), len(hourly.apparent_temperature),
                len(hourly.precipitation), len(hourly.rain), len(hourly.snowfall),
                len(hourly.cloud_cover), len(hourly.wind_speed_10m), len(hourly.wind_gusts_10m),
                len(hourly.visibility), len(hourly.weather_code))
),
flat AS (
    SELECT response_id, fetched_at,
        strptime(hourly.time[i], '%Y-%m-%dT%H:%M')            AS "timestamp",
        CAST(hourly.temperature_2m[i] AS DOUBLE)              AS temperature_c,
        CAST(hourly.precipitation[i] AS DOUBLE)               AS precipitation_mm,
        CAST(hourly.snowfall[i] AS DOUBLE)                    AS snowfall_cm,
        CAST(hourly.wind_speed_10m[i] AS DOUBLE)              AS wind_speed_kmh,
        CAST(hourly.visibility[i] AS DOUBLE)                  AS visibility_m,
        CAST(hourly.weather_code[i] AS INTEGER)               AS weather_code,
        CAST(hourly.cloud_cover[i] AS DOUBLE)                 AS cloud_cover_pct,
        CAST(hourly.apparent_temperature[i] AS DOUBLE)        AS apparent_temp_c,
        CAST(hourly.rain[i] AS DOUBLE)                        AS rain_mm,
        CAST(hourly.wind_gusts_10m[i] AS DOUBLE)              AS wind_gust_kmh
    FROM usable, range(1, len(hourly.time) + 1) AS t(i)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "timestamp"
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM flat
    WHERE "timestamp" IS NOT NULL
      AND CAST("timestamp" AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
)
SELECT "timestamp", temperature_c, precipitation_mm, snowfall_cm, wind_speed_kmh, visibility_m,
       weather_code, cloud_cover_pct, apparent_temp_c, rain_mm, wind_gust_kmh
FROM ranked WHERE rn = 1
"""

WEATHER_FETCH_REPORT_SQL = """
WITH l AS (
    SELECT response_id, fetched_at, hourly,
        [len(hourly.time), len(hourly.temperature_2m), len(hourly.apparent_temperature),
         len(hourly.precipitation), len(hourly.rain), len(hourly.snowfall), len(hourly.cloud_cover),
         len(hourly.wind_speed_10m), len(hourly.wind_gusts_10m), len(hourly.visibility),
         len(hourly.weather_code)] AS lens
    FROM weather_responses
),
flat AS (
    SELECT response_id, fetched_at, strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS ts
    FROM l, range(1, len(hourly.time) + 1) AS t(i)
    WHERE list_min(lens) = list_max(lens)
),
best AS (
    SELECT response_id, row_number() OVER (PARTITION BY ts ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM flat WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
),
used AS (SELECT response_id, count(*) AS n FROM best WHERE rn = 1 GROUP BY 1)
SELECT l.response_id, l.fetched_at, CAST(list_min(lens) AS INTEGER) AS min_length,
       CAST(list_max(lens) AS INTEGER) AS max_length, list_min(lens) = list_max(lens) AS usable,
       CAST(coalesce(used.n, 0) AS BIGINT) AS hours_used
FROM l LEFT JOIN used USING (response_id)
"""
