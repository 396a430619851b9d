"""The chain of derived tables over one folder of raw inputs.

``TripTables`` names each intermediate once (silver trips, staged trips,
staged weather, zone-hours, marts), built lazily from the raw tables in a
folder. Report jobs take what they need from it, so one Spark plan covers a
report from the raw scan onwards and Catalyst prunes what the report does not
use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterline.config import DEFAULT_MONTHS
from meterline.operators import cleaning, marts
from meterline.session import apply_session_settings, table_path
from meterline.sources import weather as weather_src
from meterline.sources import zones as zone_src


class TripTables:
    """Lazily derived tables for the raw ``trip_records``, ``weather_responses`` and
    ``taxi_zones`` Parquet tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, months=DEFAULT_MONTHS):
        apply_session_settings(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.months = tuple(months)

    # -- raw inputs ---------------------------------------------------------
    @cached_property
    def raw_trips(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, "trip_records"))

    @cached_property
    def weather_responses(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, "weather_responses"))

    @cached_property
    def raw_zones(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, "taxi_zones"))

    # -- silver -------------------------------------------------------------
    @cached_property
    def silver_trips(self) -> DataFrame:
        return cleaning.clean_trips(self.raw_trips, self.months)

    @cached_property
    def silver_weather(self) -> DataFrame:
        return weather_src.clean_weather(self.weather_responses, self.months)

    @cached_property
    def zones(self) -> DataFrame:
        return zone_src.load_zones(self.raw_zones)

    # -- staging and marts --------------------------------------------------
    @cached_property
    def staged_trips(self) -> DataFrame:
        return marts.stage_trips(self.silver_trips)

    @cached_property
    def staged_weather(self) -> DataFrame:
        return marts.stage_weather(self.silver_weather)

    @cached_property
    def trips_with_weather(self) -> DataFrame:
        return marts.trips_with_weather(self.staged_trips, self.staged_weather, self.months)

    @cached_property
    def zone_hourly(self) -> DataFrame:
        return marts.zone_hourly(self.staged_trips, self.staged_weather, self.months)

    @cached_property
    def hourly_demand(self) -> DataFrame:
        return marts.hourly_demand(self.zone_hourly)

    def od_flows(self, min_trips: int = 50) -> DataFrame:
        return marts.od_flows(self.staged_trips, min_trips)

    @cached_property
    def zone_features(self) -> DataFrame:
        return marts.zone_features(self.zone_hourly)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return marts.dim_zone(self.staged_trips)
