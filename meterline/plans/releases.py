"""The four demand marts as lasting releases, built at once or month by month.

A release also holds the additive sums that its marts come from and the file months they cover. Adding a
month reads that month's trips only: their sums are merged with the stored ones, and the marts follow from the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import DEFAULT_MONTHS
from meterline.functions.timefuncs import months_until
from meterline.operators import cleaning, marts
from meterline.sources import weather as weather_src
from meterline.sources.releases import open_release, write_release

# The released marts, their keys and the column that counts trips.
MARTS: dict[str, tuple[tuple[str, ...], str | None]] = {
    "dim_zone": (("zone_id",), None),
    "fct_zone_features": (("zone_id",), "total_trips"),
    "fct_hourly_demand": (("ts_hour",), "trips"),
    "fct_flow_od": (("origin_zone_id", "destination_zone_id"), "trips"),
}
SUMS, COVERED = "int_trip_sums", "int_file_months"
RELEASE_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                               T.StructField("rows", T.LongType(), False),
                               T.StructField("trips", T.LongType())])
CHANGE_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                              *[T.StructField(c, T.LongType(), False) for c in ("rows_before", "rows_after", "rows_changed")]])


def marts_from_sums(sums: DataFrame, staged_weather: DataFrame, months=DEFAULT_MONTHS,
                    min_flow_trips: int = 50) -> dict[str, DataFrame]:
    """The four marts out of ``trip_sums``; no trip is read again."""
    zone_hours = marts.attach_hour_weather(marts.zone_hours_from_sums(sums), staged_weather, months)
    pairs = marts.pairs_from_sums(sums)
    return {"dim_zone": marts.zones_of_pairs(pairs),
            "fct_zone_features": marts.zone_features(zone_hours),
            "fct_hourly_demand": marts.hourly_demand(zone_hours),
            "fct_flow_od": pairs.filter(F.col("trips") >= min_flow_trips)}


def _sums_of(raw_trips: DataFrame, months) -> DataFrame:
    return marts.trip_sums(marts.stage_trips(cleaning.clean_trips(raw_trips, months)))


def _release(spark: SparkSession, root: str, sums: DataFrame, files: DataFrame, responses: DataFrame, months) -> None:
    # The sums are stored first: all marts read them, and none repeats the scan of the trips.
    stored = sums.checkpoint()
    weather = marts.stage_weather(weather_src.clean_weather(responses, months))
    write_release(spark, root, {**marts_from_sums(stored, weather, months), SUMS: stored, COVERED: files})


def release_marts(spark: SparkSession, raw_trips: DataFrame, responses: DataFrame, root: str, months=DEFAULT_MONTHS) -> None:
    """Build the marts over all of ``raw_trips`` and make them the newest release below ``root``."""
    _release(spark, root, _sums_of(raw_trips, months), raw_trips.select("file_month").distinct(), responses, months)


def released_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and trips of each mart, as a session that did not build them reads them by name."""
    reader = spark.newSession()
    open_release(reader, root)
    found = []
    for name, (_, count) in MARTS.items():
        trips = F.lit(None).cast("bigint") if count is None else F.coalesce(F.sum(count), F.lit(0))
        found.append((name, *reader.table(name).agg(F.count(F.lit(1)), F.max(trips) if count is None else trips).first()))
    return spark.createDataFrame(found, RELEASE_SCHEMA)


def add_month(spark: SparkSession, raw_trips: DataFrame, responses: DataFrame, root: str, month: str) -> DataFrame:
    """Add the rows of file ``month`` to the newest release below ``root`` and report each mart's changes.

    The marts then equal a full build over the files so far, with weather up to ``month``. A month that
    the release already covers changes nothing.
    """
    before = open_release(spark, root)
    if before[COVERED].filter(F.col("file_month") == month).isEmpty():
        months = months_until(month, DEFAULT_MONTHS[0])
        sums = marts.add_trip_sums(before[SUMS], _sums_of(raw_trips.filter(F.col("file_month") == month), months))
        files = before[COVERED].union(spark.createDataFrame([(month,)], "file_month string"))
        _release(spark, root, sums, files, responses, months)
    after = open_release(spark, root)
    changes = []
    for name, (keys, count) in MARTS.items():
        changed = 0
        if count:
            old = before[name].select(*keys, F.col(count).alias("_before"))
            changed = after[name].join(old, list(keys)).filter(F.col(count) != F.col("_before")).count()
        changes.append((name, before[name].count(), after[name].count(), changed))
    return spark.createDataFrame(changes, CHANGE_SCHEMA)
