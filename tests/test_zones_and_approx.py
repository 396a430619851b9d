"""Projection round trips, map reports and the approximate operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.functions.projection import NEW_YORK_LONG_ISLAND_FTUS as LI
from meterline.operators import approx, marts, scores, zonemap
from meterline.plans import reports
from meterline.plans.tables import TripTables
from meterline.sources.zones import load_zones
from tests.conftest import sf_dir

DATA = sf_dir("sf0.01")


def test_inverse_projection_round_trips(spark):
    pts = [(-74.0, 40.7), (-73.78, 40.64), (-73.95, 40.80), (-74.2, 40.55), (-73.7, 40.9)]
    xy = [LI.forward(lon, lat) for lon, lat in pts]
    raw = spark.createDataFrame([(1, 1, "z", "b", [[[list(p) for p in xy]]])],
                                "OBJECTID bigint, LocationID int, zone string, borough string, "
                                "geometry array<array<array<array<double>>>>")
    got = load_zones(raw).first()["geometry"][0][0]
    for (lon, lat), (glon, glat) in zip(pts, got):
        assert glon == pytest.approx(lon, abs=1e-9) and glat == pytest.approx(lat, abs=1e-9)


def test_known_point_of_the_projection():
    # The projection origin maps to the false easting and zero northing.
    x, y = LI.forward(-74.0, 40.0 + 10 / 60)
    assert x == pytest.approx(300000 / 0.3048006096012192, abs=1e-6) and y == pytest.approx(0.0, abs=1e-6)


def test_zone_records_keep_shape_and_land_near_the_site(spark):
    zones = TripTables(spark, DATA).zones
    raw = spark.read.parquet(f"{DATA}/taxi_zones.parquet")
    assert zones.count() == raw.count()
    shapes = zones.select("object_id", F.size("geometry").alias("n"), F.col("geometry")[0][0][0].alias("p")).collect()
    raw_n = {r["OBJECTID"]: r["n"] for r in raw.select("OBJECTID", F.size("geometry").alias("n")).collect()}
    for r in shapes:
        assert r["n"] == raw_n[r["object_id"]]
        lon, lat = r["p"]
        assert -75.0 < lon < -73.0 and 40.0 < lat < 41.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geojson_round_trips_zone_map(spark, folder):
    import json
    t = TripTables(spark, sf_dir(folder))
    zm = zonemap.zone_map(t.zones, spark.createDataFrame([(1, 0, "A")], "zone_id int, cluster int, cluster_name string"),
                          t.zone_features)
    by_id = {r["object_id"]: r for r in zm.collect()}
    for r in zonemap.zones_geojson(zm).collect():
        f = json.loads(r["feature"])
        src = by_id[r["object_id"]]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon"
        assert f["geometry"]["coordinates"] == (None if src["geometry"] is None else
                                                [[[list(p) for p in ring] for ring in poly] for poly in src["geometry"]])
        for k in ("zone_id", "zone", "borough", "cluster_name", "total_trips", "avg_fare"):
            assert f["properties"][k] == src[k]


def test_approx_top_corridors_within_bounds(spark):
    staged = TripTables(spark, DATA).staged_trips
    pairs = marts.od_pairs(staged).filter("origin_zone_id != destination_zone_id")
    exact = {(r[0], r[1]): r[2] for r in pairs.select("origin_zone_id", "destination_zone_id", "trips").collect()}
    n_total = sum(exact.values())
    for n, eps in ((12, 1e-4), (6, 0.01), (10, 0.002)):
        got = approx.approx_top_corridors(staged, n, eps).orderBy("rank").collect()
        bound = eps * n_total
        for r in got:
            c = exact[(r["origin_zone_id"], r["destination_zone_id"])]
            assert c - bound <= r["est_trips"] <= c + bound
        ranked = sorted(exact.values(), reverse=True)
        nth = ranked[n - 1] if len(ranked) >= n else 0
        returned = {(r["origin_zone_id"], r["destination_zone_id"]) for r in got}
        for key, c in exact.items():
            if c > nth + 2 * bound:
                assert key in returned


def test_approx_breaks_close_to_exact(spark):
    zm = reports._zone_map(spark, DATA, False)
    for metric in ("trips", "fare"):
        vals = sorted(v for v in (r["v"] for r in zm.select(zonemap.metric_value(metric).alias("v")).collect()) if v and v > 0)
        got = [r["break_value"] for r in approx.approx_quantile_breaks(zm, metric).orderBy("break_index").collect()]
        n = len(vals)
        allowed = set()
        for p in zonemap.QUANTILE_PROBS:
            pos = p * (n - 1)
            lo, hi = max(0, math.floor(pos - 0.01 * n)), min(n - 1, math.ceil(pos + 0.01 * n))
            allowed |= {float(np.rint(v * 10) / 10) for v in vals[lo:hi + 1]}
        assert got == sorted(set(got)) and set(got) <= allowed


def test_sampled_silhouette_equals_exact_when_sample_covers_all(spark):
    pts = spark.createDataFrame([(i, [float(i % 7), float(i % 3)]) for i in range(1, 60)],
                                "zone_id int, features array<double>")
    lab = pts.select(F.lit("m").alias("model"), "zone_id", (F.col("zone_id") % 3).cast("int").alias("cluster"))
    exact = scores.silhouette(pts, lab).first()["silhouette"]
    got = approx.sampled_silhouette(pts, lab, 3, sample_size=1000, seed=7).first()
    assert got["sample_size"] == 59 and got["silhouette"] == pytest.approx(exact)
    part = approx.sampled_silhouette(pts, lab, 3, sample_size=30, seed=7).first()
    assert part["sample_size"] == 30
    again = approx.sampled_silhouette(pts.repartition(5), lab, 3, sample_size=30, seed=7).first()
    assert again["silhouette"] == pytest.approx(part["silhouette"])


def test_silhouette_does_not_depend_on_the_blocks(spark):
    pts = spark.range(200).select(F.col("id").cast("int").alias("zone_id"),
                                  F.array((F.col("id") % 7).cast("double"), (F.col("id") % 11).cast("double")).alias("features"))
    lab = pts.select(F.lit("m").alias("model"), "zone_id", (F.col("zone_id") % 3).cast("int").alias("cluster"))
    whole, parts = (scores.silhouette(pts, lab, block_points=n).first() for n in (1_000, 30))
    assert whole["n_zones"] == parts["n_zones"] == 200 and parts["silhouette"] == pytest.approx(whole["silhouette"])
