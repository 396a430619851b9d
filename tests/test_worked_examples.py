"""Hand-worked cases for the zone, demand and clustering operators (inputs made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators import demand, marts, scores, segments, zonemap


def test_standardize_example(spark):
    f = spark.createDataFrame([(1, 0.0), (2, 2.0), (3, 10.0), (4, 14.0)], "zone_id int, x double")
    got = [r["features"][0] for r in segments.standardize(f, ("x",), ()).orderBy("zone_id").collect()]
    assert got == pytest.approx([-1.135815, -0.786334, 0.611593, 1.310556], abs=1e-6)


def test_constant_feature_standardizes_to_zero(spark):
    f = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 2.0)], "zone_id int, x double, y double")
    got = segments.standardize(f, ("x", "y"), ()).orderBy("zone_id").collect()
    assert [r["features"][0] for r in got] == [0.0, 0.0]


@pytest.fixture
def four_points(spark):
    pts = spark.createDataFrame([(1, [0.0]), (2, [2.0]), (3, [10.0]), (4, [14.0])],
                                "zone_id int, features array<double>")
    lab = spark.createDataFrame([("m", 1, 0), ("m", 2, 0), ("m", 3, 1), ("m", 4, 1)],
                                "model string, zone_id int, cluster int")
    return pts, lab


def test_scores_example(four_points):
    pts, lab = four_points
    r = scores.score_models(pts, lab, 1).first()
    assert r["silhouette"] == pytest.approx(0.720299, abs=1e-6)
    assert r["davies_bouldin"] == pytest.approx(3 / 11)
    assert r["calinski_harabasz"] == pytest.approx(24.2)


def test_single_label_scores(spark, four_points):
    pts, _ = four_points
    lab = spark.createDataFrame([("m", i, 0) for i in range(1, 5)], "model string, zone_id int, cluster int")
    r = scores.score_models(pts, lab, 1).first()
    assert (r["silhouette"], r["davies_bouldin"], r["calinski_harabasz"]) == (-1.0, float("inf"), 0.0)


def test_singleton_cluster_has_zero_silhouette(spark, four_points):
    pts, _ = four_points
    lab = spark.createDataFrame([("m", 1, 0), ("m", 2, 1), ("m", 3, 1), ("m", 4, 1)],
                                "model string, zone_id int, cluster int")
    # Point 1 is alone: s = 0. Others by hand: a, b from the distances.
    d = {(i, j): abs(a - b) for i, a in zip(range(1, 5), [0, 2, 10, 14]) for j, b in zip(range(1, 5), [0, 2, 10, 14])}
    s = [0.0]
    for i in (2, 3, 4):
        a = sum(d[i, j] for j in (2, 3, 4) if j != i) / 2
        b = d[i, 1]
        s.append((b - a) / max(a, b))
    assert scores.silhouette(pts, lab).first()["silhouette"] == pytest.approx(sum(s) / 4)


def test_profiles_example(spark):
    f = spark.createDataFrame([(1, 0.0), (2, 2.0), (3, 10.0), (4, 14.0)], "zone_id int, x double")
    lab = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "zone_id int, cluster int")
    got = {r["cluster"]: r["z_x"] for r in segments.cluster_profiles(f, lab, ("x",)).collect()}
    assert got == {0: -0.832, 1: 0.832}


def test_names_threshold_and_ties(spark):
    rows = [(0, 0.2, 0.0, 0.0), (1, 0.5, 0.5, 0.0), (2, 0.1, 0.3, 0.9), (-1, 2.0, 0.0, 0.0)]
    p = spark.createDataFrame(rows, "cluster bigint, z_total_trips double, z_avg_fare double, z_avg_tip_ratio double")
    got = {r["cluster"]: r["cluster_name"] for r in segments.name_clusters(p).collect()}
    assert got == {0: "Low-Activity Residential", 1: "High-Volume Urban Core",
                   2: "Airport & Long-Haul Gateway", -1: "Noise / Outlier Zones"}


def test_quantile_breaks_example(spark):
    zm = spark.createDataFrame([(i, i, f) for i, f in enumerate([1.0, 2.0, 4.0, 10.0, 0.0])],
                               "object_id bigint, zone_id int, avg_fare double")
    got = [r["break_value"] for r in zonemap.quantile_breaks(zm, "fare").orderBy("break_index").collect()]
    assert got == [1.0, 1.6, 2.4, 3.6, 6.4, 10.0]
    cls = {r["object_id"]: r["map_class"] for r in zonemap.quantile_class(zm, "fare").collect()}
    assert cls == {0: 0, 1: 1, 2: 3, 3: 4, 4: None}


def test_daily_trend_example(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 6)]
    daily = spark.createDataFrame(list(zip(days, [10, 20, 0, 40, 50])), "day date, trips bigint")
    got = [r["trend"] for r in demand.daily_trend(daily).orderBy("day").collect()]
    assert got == pytest.approx([17.5, 24, 24, 24, 27.5])


def test_zone_features_worked_example(spark):
    # Two zones over three hours; zone 2's Monday 23:00 hour has no weather row.
    sat, mon, mon23 = dt.datetime(2025, 1, 4, 8), dt.datetime(2025, 1, 6, 18), dt.datetime(2025, 1, 6, 23)
    trips = [(1, sat, 10.0, 0.0), (1, sat, 10.0, 2.0), (1, sat, 10.0, 4.0), (2, sat, 50.0, 5.0),
             (1, mon, 30.0, 0.0), (2, mon23, 20.0, 0.0)]
    staged = spark.createDataFrame(
        [(z, t, t, 1, 2.0, f, tip, f + tip, 10.0, 12.0) for z, t, f, tip in trips],
        "pu_location_id int, pickup_hour_ts timestamp_ntz, tpep_pickup_datetime timestamp_ntz, "
        "passenger_count int, trip_distance double, fare_amount double, tip_amount double, "
        "total_amount double, trip_duration_min double, avg_speed_mph double")
    weather = spark.createDataFrame(
        [(sat, 1.0, 2.0, 0.0, 5.0, "rain"), (mon, 1.0, 0.0, 0.0, 5.0, "clear")],
        "weather_ts timestamp_ntz, temperature_c double, precipitation_mm double, snowfall_cm double, "
        "wind_speed_kmh double, weather_category string")
    zh = marts.zone_hourly(staged, weather)
    ratios = {(r["zone_id"], r["pickup_hour"]): r["avg_tip_ratio"] for r in zh.collect()}
    assert ratios == {(1, 8): pytest.approx(0.3), (2, 8): pytest.approx(0.1), (1, 18): None, (2, 23): None}
    hd = {r["ts_hour"]: r for r in marts.hourly_demand(zh).collect()}
    assert hd[sat]["trips"] == 4 and hd[sat]["precipitation_mm"] == 4.0
    assert hd[mon23]["weather_category"] is None
    zf = {r["zone_id"]: r for r in marts.zone_features(zh).collect()}
    z1, z2 = zf[1], zf[2]
    assert (z1["total_trips"], z1["avg_fare"]) == (4, 20.0)
    assert (z1["share_morning_rush"], z1["share_evening_rush"], z1["share_weekend"]) == (0.75, 0.25, 0.75)
    assert z1["rain_demand_ratio"] == 3.0 and z1["snow_demand_ratio"] is None
    assert (z2["total_trips"], z2["avg_fare"], z2["share_morning_rush"], z2["share_evening"]) == (2, 35.0, 0.5, 0.5)
    assert z2["rain_demand_ratio"] is None and z2["snow_demand_ratio"] is None
    kpi = demand.headline_kpis(marts.zone_features(zh), marts.hourly_demand(zh), None).first()
    assert (kpi["total_trips"], kpi["avg_fare"], kpi["days"], kpi["segments"]) == (6, 25.0, 2, 0)
    hd_df = marts.hourly_demand(zh)
    peak = demand.peak_hour(demand.demand_by_hour(hd_df)).first()
    assert (peak["peak_hour"], peak["peak_to_low_ratio"]) == (8, 4.0)
    daily = demand.daily_demand(hd_df)
    assert [r["trips"] for r in daily.orderBy("day").collect()] == [4, 0, 2]
    assert [r["trend"] for r in demand.daily_trend(daily).orderBy("day").collect()] == [2.0, 2.0, 2.0]
    bw = {r["weather_category"]: r["avg_trips"] for r in demand.demand_by_weather(hd_df).collect()}
    assert bw == {"rain": 4.0, "clear": 1.0}
    up = {r["weather_category"]: r["uplift_pct"] for r in demand.weather_uplift(hd_df).collect()}
    assert up == {"rain": 300.0, "snow": None}
    assert segments.complete_features(marts.zone_features(zh)).count() == 0


def test_temperature_bands_are_right_closed(spark):
    temps = [-100.0, -5.0, 0.0, 10.0, 30.0, 100.0, 101.0, None]
    d = spark.createDataFrame([(t, 1, False) for t in temps], "temperature_c double, trips bigint, is_weekend boolean")
    got = {r["band"]: r["hours"] for r in demand.demand_by_temperature(d).collect()}
    assert got == {"< 0°C": 2, "0–10°C": 1, "20–30°C": 1, "30°C +": 1}


def test_weekly_rhythm_always_seven_rows(spark):
    d = spark.createDataFrame([(1, 8, 5), (1, 8, 7), (0, 23, 2)], "pickup_dow bigint, pickup_hour bigint, trips bigint")
    rows = demand.weekly_rhythm(spark, d).orderBy("day_order").collect()
    assert [r["day_name"] for r in rows] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    assert rows[0]["hour_8"] == 6.0 and rows[6]["hour_23"] == 2.0 and rows[1]["hour_8"] is None
    assert len(rows[0]) == 26
