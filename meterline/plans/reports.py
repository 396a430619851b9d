"""Report jobs: each takes a session and a folder of raw input tables.

A folder holds ``trip_records``, ``weather_responses`` and ``taxi_zones`` as
Parquet. Jobs that write (landing, silver, marts, segments, streams) write
below a fresh folder inside the shared checkpoint folder of the session.
Segment assignments are stored once per input folder and reused by the map
and headline reports, which read stored segments rather than refitting.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import DEFAULT_MONTHS
from meterline.functions.timefuncs import months_until
from meterline.operators import anomalies, approx, cleaning, demand, fleet, forecast, marts, quality, segments, sweeps, zonemap
from meterline.plans import incremental, pipeline, releases
from meterline.plans.tables import TripTables
from meterline.session import ensure_checkpoint_dir, new_work_dir
from meterline.sources import trips as trip_src
from meterline.sources import weather as weather_src
from meterline.sources import zones as zone_src
from meterline.sources.fs import is_committed
from meterline.sources.layers import write_layer
from meterline.streaming import jobs as streams

# Months re-landed by the incremental maintenance reports.
RELANDED_MONTHS = ("2025-03",)


def _tables(spark: SparkSession, data_dir: str) -> TripTables:
    return TripTables(spark, data_dir, DEFAULT_MONTHS)


# -- cleaning -----------------------------------------------------------------

def land_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    root = new_work_dir(spark, "landing")
    return trip_src.land_months(spark, t.raw_trips, f"{root}/bronze/trips", DEFAULT_MONTHS)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    lay = pipeline.Layout(new_work_dir(spark, "silver"))
    pipeline.write_silver_trips(spark, t.raw_trips, lay.silver_trips, DEFAULT_MONTHS)
    return pipeline.read_silver_trips(spark, lay.silver_trips)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_counts(_tables(spark, data_dir).raw_trips, DEFAULT_MONTHS)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    lay = pipeline.Layout(new_work_dir(spark, "weather"))
    pipeline.write_silver_weather(spark, t.weather_responses, lay.silver_weather,
                                  lay.quarantine_weather, DEFAULT_MONTHS)
    return spark.read.parquet(lay.silver_weather)


def weather_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_src.weather_fetch_report(_tables(spark, data_dir).weather_responses, DEFAULT_MONTHS)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed trips with the rules they break, kept in a folder of their own for review."""
    path = new_work_dir(spark, "rejected-trips")
    write_layer(cleaning.rejected_trips(_tables(spark, data_dir).raw_trips, DEFAULT_MONTHS), path)
    return spark.read.parquet(path)


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    path = new_work_dir(spark, "zones")
    zone_src.write_zones(t.zones, path)
    return spark.read.parquet(path)


def late_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_trip_counts(_tables(spark, data_dir).raw_trips, DEFAULT_MONTHS)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_trips(_tables(spark, data_dir).raw_trips)


def monthly_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.monthly_file_changes(_tables(spark, data_dir).raw_trips)


# -- staging and marts --------------------------------------------------------

def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).staged_trips


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).staged_weather


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).trips_with_weather


def zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).zone_hourly


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).hourly_demand


def od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).od_flows(50)


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).zone_features


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).dim_zone


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.weather_coverage(_tables(spark, data_dir).zone_hourly)


def build_demand_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    root = new_work_dir(spark, "marts")
    return pipeline.build_demand_marts(spark, t.silver_trips, t.silver_weather, root, DEFAULT_MONTHS)


def release_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four marts as one release, then count what another session reads by name."""
    t, root = _tables(spark, data_dir), new_work_dir(spark, "releases")
    releases.release_marts(spark, t.raw_trips, t.weather_responses, root)
    return releases.released_marts(spark, root)


def add_month_to_marts(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTHS[-1]) -> DataFrame:
    """Release the marts of all files before ``month``, then add that file; returns what changed in each mart."""
    t, root = _tables(spark, data_dir), new_work_dir(spark, "releases")
    earlier = months_until(month, DEFAULT_MONTHS[0])[:-1] or DEFAULT_MONTHS[:1]
    releases.release_marts(spark, t.raw_trips.filter(F.col("file_month") < month), t.weather_responses, root, earlier)
    return releases.add_month(spark, t.raw_trips, t.weather_responses, root, month)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    build_demand_marts(spark, data_dir)
    report = quality.quality_checks(pipeline.mart_tables(spark))
    return quality.assert_checks_pass(report)


# -- demand reports -----------------------------------------------------------

def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_by_hour(_tables(spark, data_dir).hourly_demand)


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.peak_hour(demand.demand_by_hour(_tables(spark, data_dir).hourly_demand))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_demand(_tables(spark, data_dir).hourly_demand)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_trend(demand.daily_demand(_tables(spark, data_dir).hourly_demand))


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekly_rhythm(spark, _tables(spark, data_dir).hourly_demand)


def demand_by_weather(spark: SparkSession, data_dir: str, day_type: str = "all") -> DataFrame:
    return demand.demand_by_weather(_tables(spark, data_dir).hourly_demand, day_type)


def weather_uplift(spark: SparkSession, data_dir: str, day_type: str = "all") -> DataFrame:
    return demand.weather_uplift(_tables(spark, data_dir).hourly_demand, day_type)


def demand_by_temperature(spark: SparkSession, data_dir: str, day_type: str = "all") -> DataFrame:
    return demand.demand_by_temperature(_tables(spark, data_dir).hourly_demand, day_type)


def busiest_temperature(spark: SparkSession, data_dir: str, day_type: str = "all") -> DataFrame:
    return demand.busiest_temperature(
        demand.demand_by_temperature(_tables(spark, data_dir).hourly_demand, day_type))


def hourly_demand_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return demand.hourly_demand_filled(t.hourly_demand, t.staged_weather)


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.zone_peak_hours(_tables(spark, data_dir).zone_hourly)


def monthly_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.monthly_zone_trips(_tables(spark, data_dir).staged_trips)


def borough_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return demand.borough_demand_by_hour(t.zone_hourly, t.zones)


def unusual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = forecast.zone_hour_counts(_tables(spark, data_dir).staged_trips).checkpoint()
    return anomalies.unusual_demand(counts, DEFAULT_MONTHS)


def taxis_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.taxis_in_use(_tables(spark, data_dir).silver_trips)


def shared_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.shared_rides(_tables(spark, data_dir).silver_trips)


def forecast_zone_demand(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTHS[-1]) -> DataFrame:
    """Forecast of each zone's hourly trips in ``month`` from all trips before it."""
    t = _tables(spark, data_dir)
    counts = forecast.zone_hour_counts(t.staged_trips).checkpoint()
    first, start = (dt.datetime.strptime(m, "%Y-%m") for m in (DEFAULT_MONTHS[0], month))
    end = (start + dt.timedelta(days=32)).replace(day=1)
    return forecast.forecast_zone_demand(counts, t.staged_weather.checkpoint(), first, start, end)


# -- segments -----------------------------------------------------------------

def segments_dir(spark: SparkSession, data_dir: str) -> str:
    """Where this input folder's segments are stored: keyed by the input files' identity."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(data_dir.encode())
    for name in ("trip_records", "weather_responses", "taxi_zones"):
        p = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            # One non-recursive listing: cheap on object stores, and any rewrite changes it.
            for st in sorted(fs.listStatus(p), key=lambda x: x.getPath().getName()):
                h.update(f"{name}:{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}".encode())
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/meterline/segments-{h.hexdigest()[:16]}"


def ensure_segments(spark: SparkSession, data_dir: str) -> str:
    """Folder of this input's segments for reports; nothing is stored there if no zone is complete."""
    out = segments_dir(spark, data_dir)
    if not is_committed(spark, f"{out}/zone_clusters"):
        with contextlib.suppress(pipeline.NoCompleteZones):
            segment_zones(spark, data_dir)
    return out


def segment_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the segments anew and store them for the reports."""
    out = segments_dir(spark, data_dir)
    pipeline.write_segments(pipeline.segment_zones(spark, _tables(spark, data_dir).zone_features), out)
    return spark.read.parquet(f"{out}/zone_clusters")


def segment_stability(spark: SparkSession, data_dir: str,
                      spans: tuple[str, ...] = ("2025-01..2025-03", "2025-04..2025-06")) -> DataFrame:
    """How far the segments of different spans of months agree; a span is named 'first..last'."""
    hours = _tables(spark, data_dir).zone_hourly.checkpoint()
    months = {span: months_until(last=span.split("..")[1], first=span.split("..")[0]) for span in spans}
    return pipeline.segment_stability(spark, hours, months)


def stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.stored_segments(spark, segments_dir(spark, data_dir))


def complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.complete_features(_tables(spark, data_dir).zone_features)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row per zone: stored once so the statistics subquery does not rescan the trips.
    complete = segments.complete_features(_tables(spark, data_dir).zone_features).checkpoint()
    return segments.standardize(complete).checkpoint()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweeps.kmeans_sweep(_points(spark, data_dir))


def gmm_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweeps.gmm_sweep(_points(spark, data_dir))


def _tables_with_hours(spark: SparkSession, data_dir: str) -> TripTables:
    """Tables whose zone-hours are stored once, for reports that read several marts."""
    t = _tables(spark, data_dir)
    t.zone_hourly = t.zone_hourly.checkpoint()
    return t


def _headline_kpis(spark: SparkSession, data_dir: str, t: TripTables) -> DataFrame:
    profiles = pipeline.stored_profiles(spark, ensure_segments(spark, data_dir))
    return demand.headline_kpis(t.zone_features, t.hourly_demand, profiles)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _headline_kpis(spark, data_dir, _tables_with_hours(spark, data_dir))


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables_with_hours(spark, data_dir)
    return demand.metric_labels(_headline_kpis(spark, data_dir, t), demand.weather_uplift(t.hourly_demand))


# -- map and corridors ----------------------------------------------------------

def _zone_map(spark: SparkSession, data_dir: str, with_segments: bool) -> DataFrame:
    t = _tables(spark, data_dir)
    clusters = (pipeline.stored_segments(spark, ensure_segments(spark, data_dir)) if with_segments
                else spark.createDataFrame([], pipeline.CLUSTER_SCHEMA))
    return zonemap.zone_map(t.zones, clusters, t.zone_features)


def zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zone_map(spark, data_dir, True)


def quantile_breaks(spark: SparkSession, data_dir: str, metric: str = "trips") -> DataFrame:
    return zonemap.quantile_breaks(_zone_map(spark, data_dir, False), metric)


def quantile_class(spark: SparkSession, data_dir: str, metric: str = "trips") -> DataFrame:
    return zonemap.quantile_class(_zone_map(spark, data_dir, False), metric)


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return zonemap.relative_volume(_zone_map(spark, data_dir, False))


def segment_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return zonemap.segment_order(zone_map(spark, data_dir))


def zones_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    features = zonemap.zones_geojson(zone_map(spark, data_dir))
    path = new_work_dir(spark, "geojson")
    zonemap.write_geojson_features(features, path)
    return features


def named_corridors(spark: SparkSession, data_dir: str, min_trips: int = 200) -> DataFrame:
    t = _tables(spark, data_dir)
    return zonemap.named_corridors(t.od_flows(50), t.zones, min_trips)


def top_corridors(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    return zonemap.top_corridors(named_corridors(spark, data_dir), n)


def corridor_reverse_flows(spark: SparkSession, data_dir: str, min_trips: int = 200) -> DataFrame:
    return zonemap.corridor_reverse_flows(marts.od_pairs(_tables(spark, data_dir).staged_trips), min_trips)


def approx_top_corridors(spark: SparkSession, data_dir: str, n: int = 12, eps: float = 1e-4) -> DataFrame:
    return approx.approx_top_corridors(_tables(spark, data_dir).staged_trips, n, eps)


def approx_quantile_breaks(spark: SparkSession, data_dir: str, metric: str = "trips") -> DataFrame:
    return approx.approx_quantile_breaks(_zone_map(spark, data_dir, False), metric)


# -- full refresh and incremental maintenance ------------------------------------

def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return pipeline.refresh_all(spark, t.raw_trips, t.weather_responses, t.raw_zones,
                                new_work_dir(spark, "refresh"), DEFAULT_MONTHS)


def _landed_and_cleaned(spark: SparkSession, data_dir: str) -> pipeline.Layout:
    t = _tables(spark, data_dir)
    lay = pipeline.Layout(new_work_dir(spark, "incremental"))
    trip_src.land_months(spark, t.raw_trips, lay.bronze_trips, DEFAULT_MONTHS)
    pipeline.write_silver_trips(spark, trip_src.scan_landed_trips(spark, lay.bronze_trips),
                                lay.silver_trips, DEFAULT_MONTHS)
    return lay


def replace_month_partition(spark: SparkSession, data_dir: str,
                            relanded: tuple[str, ...] = RELANDED_MONTHS) -> DataFrame:
    t = _tables(spark, data_dir)
    lay = _landed_and_cleaned(spark, data_dir)
    trip_src.land_months(spark, t.raw_trips, lay.bronze_trips, list(relanded), overwrite=True)
    return incremental.replace_month_partition(spark, lay.bronze_trips, lay.silver_trips,
                                               list(relanded), DEFAULT_MONTHS)


def upsert_zone_hourly(spark: SparkSession, data_dir: str,
                       relanded: tuple[str, ...] = RELANDED_MONTHS) -> DataFrame:
    t = _tables(spark, data_dir)
    lay = _landed_and_cleaned(spark, data_dir)
    weather = t.staged_weather
    incremental.store_zone_hourly(spark, lay.silver_trips, weather, lay.zone_hourly_store, DEFAULT_MONTHS)
    trip_src.land_months(spark, t.raw_trips, lay.bronze_trips, list(relanded), overwrite=True)
    parts = incremental.replace_month_partition(spark, lay.bronze_trips, lay.silver_trips,
                                                list(relanded), DEFAULT_MONTHS)
    affected = [r["pickup_month"] for r in parts.collect()]
    return incremental.upsert_zone_hourly(spark, lay.silver_trips, weather, lay.zone_hourly_store,
                                          affected, DEFAULT_MONTHS)


# -- streams ----------------------------------------------------------------------

def _stream_setup(spark: SparkSession, data_dir: str, label: str):
    """Lands the months in two waves and returns (layout, months of each wave)."""
    t = _tables(spark, data_dir)
    lay = pipeline.Layout(new_work_dir(spark, label))
    months = sorted(DEFAULT_MONTHS)
    return t, lay, months[: len(months) // 2], months[len(months) // 2:]


def _run_in_two_waves(spark, t, lay, first, second, start):
    """Runs a stream over the first months, stops, lands the rest, restarts from its checkpoint."""
    trip_src.land_months(spark, t.raw_trips, lay.bronze_trips, first)
    schema = spark.read.parquet(trip_src.month_folder(lay.bronze_trips, first[0])).schema
    streams.run_to_completion(start(streams.trip_stream(spark, lay.bronze_trips, schema)))
    trip_src.land_months(spark, t.raw_trips, lay.bronze_trips, second)
    streams.run_to_completion(start(streams.trip_stream(spark, lay.bronze_trips, schema)))


def streaming_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t, lay, first, second = _stream_setup(spark, data_dir, "stream-clean")
    ckpt = f"{lay.root}/checkpoints/clean"
    _run_in_two_waves(spark, t, lay, first, second,
                      lambda s: streams.streaming_clean_trips(s, lay.silver_trips, ckpt, DEFAULT_MONTHS))
    return pipeline.read_silver_trips(spark, lay.silver_trips)


def streaming_zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    t, lay, first, second = _stream_setup(spark, data_dir, "stream-zone-hourly")
    log, ckpt = f"{lay.root}/changes/zone_hourly", f"{lay.root}/checkpoints/zone_hourly"
    _run_in_two_waves(spark, t, lay, first, second,
                      lambda s: streams.streaming_zone_hourly(s, log, ckpt, DEFAULT_MONTHS))
    return streams.latest_by_key(spark, log, ["zone_id", "ts_hour"], streams.ZONE_HOURLY_STREAM_VALUES)


def streaming_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t, lay, first, second = _stream_setup(spark, data_dir, "stream-hourly")
    log, ckpt = f"{lay.root}/changes/hourly_demand", f"{lay.root}/checkpoints/hourly_demand"
    weather = t.staged_weather.checkpoint()
    _run_in_two_waves(spark, t, lay, first, second,
                      lambda s: streams.streaming_hourly_demand(s, weather, log, ckpt, DEFAULT_MONTHS))
    return streams.latest_by_key(spark, log, ["ts_hour"], streams.HOURLY_DEMAND_STREAM_VALUES)


def streaming_od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    t, lay, first, second = _stream_setup(spark, data_dir, "stream-od")
    log, ckpt = f"{lay.root}/changes/od_flows", f"{lay.root}/checkpoints/od_flows"
    _run_in_two_waves(spark, t, lay, first, second,
                      lambda s: streams.streaming_od_flows(s, log, ckpt, DEFAULT_MONTHS))
    return streams.latest_by_key(spark, log, ["origin_zone_id", "destination_zone_id"],
                                 streams.OD_STREAM_VALUES)


def zone_weather_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.zone_weather_response(_tables(spark, data_dir).zone_hourly)


def corridor_hourly_profile(spark: SparkSession, data_dir: str, min_trips: int = 200) -> DataFrame:
    return demand.corridor_hourly_profile(_tables(spark, data_dir).staged_trips, min_trips)


def zone_fare_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.zone_fare_mix(_tables(spark, data_dir).silver_trips)


def corridor_travel_times(spark: SparkSession, data_dir: str, min_trips: int = 50) -> DataFrame:
    return demand.corridor_travel_times(_tables(spark, data_dir).staged_trips, min_trips)


def zone_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.zone_vehicle_balance(_tables(spark, data_dir).silver_trips)
