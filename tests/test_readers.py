"""GeoJSON and JSON readers round-trip what the jobs write; ordered reads; plain weather readings."""

import json

from pyspark.sql import functions as F

from meterline.operators import marts, zonemap
from meterline.plans.tables import TripTables
from meterline.sources import layers, weather, zones
from tests.conftest import sf_dir

DATA = sf_dir("sf0.01")


def test_geojson_features_read_back_as_zone_records(spark, work_dir):
    t = TripTables(spark, DATA)
    empty = spark.createDataFrame([], "zone_id int, cluster int, cluster_name string")
    zm = zonemap.zone_map(t.zones, empty, t.zone_features)
    path = f"{work_dir}/features"
    zonemap.write_geojson_features(zonemap.zones_geojson(zm), path)
    # Exported features carry no record id, so records are compared as a multiset.
    def key(r):
        return (r["zone_id"], r["zone"], r["borough"], json.dumps(r["geometry"]))
    back = sorted(key(r) for r in zones.scan_zones_geojson(spark, path).collect())
    assert back == sorted(key(r) for r in zm.collect())


def test_feature_collection_with_polygons_is_wrapped(spark, work_dir):
    # A made-up two-zone collection, one Polygon and one MultiPolygon.
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"OBJECTID": 1, "LocationID": 7, "zone": "A", "borough": "B"},
         "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"OBJECTID": 2, "LocationID": 8, "zone": "C", "borough": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [square, square]}}]}
    with open(f"{work_dir}/zones.geojson", "w") as fh:
        json.dump(doc, fh)
    rows = {r["zone_id"]: r for r in zones.scan_zones_geojson(spark, f"{work_dir}/zones.geojson", collection=True).collect()}
    assert rows[7]["geometry"] == [square] and rows[8]["geometry"] == [square, square]
    assert rows[7]["object_id"] == 1 and rows[8]["zone"] == "C"


def test_weather_json_documents_flatten_like_stored_fetches(spark, work_dir):
    stored = spark.read.parquet(f"{DATA}/weather_responses.parquet")
    for i, r in enumerate(stored.select("latitude", "longitude", "timezone", "utc_offset_seconds",
                                        F.to_json("hourly").alias("h")).collect()):
        doc = {"latitude": r["latitude"], "longitude": r["longitude"], "timezone": r["timezone"],
               "utc_offset_seconds": r["utc_offset_seconds"], "hourly": json.loads(r["h"])}
        with open(f"{work_dir}/fetch{i}.json", "w") as fh:
            json.dump(doc, fh)
    fetched = weather.scan_weather_json(spark, work_dir)
    assert fetched.count() == stored.count()
    lengths = sorted((r["min_length"], r["max_length"]) for r in weather.fetch_lengths(fetched).collect())
    assert lengths == sorted((r["min_length"], r["max_length"]) for r in weather.fetch_lengths(stored).collect())
    hours = weather.flatten_fetches(fetched).select("timestamp").distinct().count()
    assert hours == weather.flatten_fetches(stored).select("timestamp").distinct().count()


def test_ordered_read_and_plain_weather_reading(spark, work_dir):
    t = TripTables(spark, DATA)
    layers.write_layer(t.hourly_demand, f"{work_dir}/hd")
    ts = [r["ts_hour"] for r in layers.read_ordered(spark, f"{work_dir}/hd", "ts_hour").collect()]
    assert ts == sorted(ts)
    plain = {r["ts_hour"]: r["precipitation_mm"] for r in marts.hourly_demand(t.zone_hourly, False).collect()}
    reading = {r["weather_ts"]: r["precipitation_mm"] for r in t.staged_weather.collect()}
    for hour, value in plain.items():
        if hour in reading and reading[hour] is not None:
            assert abs(value - reading[hour]) < 1e-9
