"""Demand, map and corridor reports on small tables worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators import demand, marts, zonemap


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def zone_hours(spark):
    """Zone, hour of day, trips and weather of one day; zone 3 is on no map."""
    rows = [(1, 8, 6, "clear"), (1, 9, 6, "rain"), (1, 9, 2, "clear"), (1, 20, 2, None), (2, 9, 4, "rain"), (3, 9, 1, "clear")]
    return spark.createDataFrame(rows, "zone_id int, pickup_hour bigint, trips bigint, weather_category string")


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, 1, "Pier", "North"), (2, 2, "Old Town", "South"), (5, 2, "Old Town 2", "South")]
    return spark.createDataFrame(rows, "object_id bigint, zone_id int, zone string, borough string")


@pytest.fixture(scope="module")
def trips(spark):
    """Pickup zone, dropoff zone, trips: one row for each trip."""
    counts = {(1, 2): 5, (2, 1): 3, (1, 1): 9, (2, 3): 4, (4, 1): 1}
    rows = [(o, d, 8 + i % 2, 2.0 + i, 10.0 * (i + 1), 5.0) for (o, d), n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "pu_location_id int, do_location_id int, pickup_hour bigint, trip_distance double, "
                                       "trip_duration_min double, total_amount double")


def test_day_types(spark):
    hours = spark.createDataFrame([(1, True), (2, False)], "n int, is_weekend boolean")
    assert [_rows(demand.filter_day_type(hours, day), "n") for day in ("all", "weekday", "weekend")] == [
        [(1, True), (2, False)], [(2, False)], [(1, True)]]
    with pytest.raises(ValueError, match="day_type"):
        demand.filter_day_type(hours, "sunday")


def test_busiest_temperature_takes_the_colder_of_equal_bands(spark):
    hours = spark.createDataFrame([(-3.0, 5), (12.0, 9), (25.0, 9), (25.5, 9), (None, 99)], "temperature_c double, trips bigint")
    bands = demand.demand_by_temperature(hours.withColumn("is_weekend", F.lit(False)))
    colder = bands.where("avg_trips = 9").orderBy("band_order").first()["band"]
    assert demand.busiest_temperature(bands).collect() == [(colder, 9.0)]
    assert demand.busiest_temperature(bands.limit(0)).count() == 0


def test_zone_and_borough_hours(zone_hours, zones):
    assert _rows(demand.zone_peak_hours(zone_hours), "zone_id") == [(1, 9, 8, 16, 0.5), (2, 9, 4, 4, 1.0), (3, 9, 1, 1, 1.0)]
    assert _rows(demand.borough_demand_by_hour(zone_hours, zones), "borough", "pickup_hour") == [
        ("North", 8, 6, 6 / 16), ("North", 9, 8, 0.5), ("North", 20, 2, 2 / 16), ("South", 9, 4, 1.0), ("Unknown", 9, 1, 1.0)]


def test_weather_response(zone_hours):
    assert _rows(demand.zone_weather_response(zone_hours), "zone_id", "weather_category") == [
        (1, "clear", 2, 4.0, 1.0), (1, "rain", 1, 6.0, 1.5), (2, "rain", 1, 4.0, None), (3, "clear", 1, 1.0, 1.0)]


def test_flows_and_zones_of_trips(trips):
    flows = marts.od_flows(trips, min_trips=4)
    assert _rows(flows, "origin_zone_id", "destination_zone_id") == [
        (1, 1, 9, 6.0, 50.0, 5.0), (1, 2, 5, 4.0, 30.0, 5.0), (2, 3, 4, 3.5, 25.0, 5.0)]
    assert _rows(marts.dim_zone(trips), "zone_id") == _rows(marts.zones_of_pairs(marts.od_pairs(trips)), "zone_id") == [
        (1,), (2,), (3,), (4,)]


def test_corridors(trips, zones):
    pairs = marts.od_pairs(trips)
    named = zonemap.named_corridors(pairs, zones, min_trips=3)
    arrow = zonemap.ROUTE_ARROW
    assert _rows(named.select("route", "trips"), F.desc("trips")) == [
        (f"Pier{arrow}Old Town", 5), (f"Old Town{arrow}Unknown", 4), (f"Old Town{arrow}Pier", 3)]
    tied = named.withColumn("trips", F.least("trips", F.lit(4)))
    assert [r[:3] for r in _rows(zonemap.top_corridors(tied, n=2), "rank")] == [(1, 1, 2), (2, 2, 3)]
    assert _rows(zonemap.corridor_reverse_flows(pairs, min_trips=4), "origin_zone_id") == [(1, 2, 5, 3, 0.6), (2, 3, 4, 0, 0.0)]
    assert _rows(demand.corridor_hourly_profile(trips, min_trips=5), "pickup_hour") == [(1, 2, 8, 3, 5, 0.6), (1, 2, 9, 2, 5, 0.4)]


def test_map_volumes_and_legend(spark):
    records = spark.createDataFrame([(1, 1, 40, "nightlife"), (2, 2, 10, "Core"), (3, 2, 10, "Core"), (4, 9, 0, "Insufficient data")],
                                    "object_id bigint, zone_id int, total_trips bigint, cluster_name string")
    assert [r[3] for r in _rows(zonemap.relative_volume(records), "object_id")] == [9000.0, 2250.0, 2250.0, 0.0]
    assert _rows(zonemap.segment_order(records), "position") == [(1, "Core"), (2, "nightlife"), (3, "Insufficient data")]


def test_forecast_ignores_later_trips_and_beats_the_baseline(spark):
    from meterline.operators import forecast
    first, start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 12), dt.datetime(2025, 2, 14)
    hours = [first + dt.timedelta(hours=h) for h in range((end - first) // dt.timedelta(hours=1))]
    # Both zones have the same daily rhythm; zone 2 is so quiet that its own profile is mostly chance.
    busy = [(1, ts, 20 + 10 * (ts.hour > 6)) for ts in hours]
    quiet = [(2, ts, 1) for i, ts in enumerate(hours) if (i * 7919) % 100 < 20 + 10 * (ts.hour > 6)]
    counts = spark.createDataFrame([*busy, *quiet, (3, hours[-1], 5)], "zone_id int, ts_hour timestamp_ntz, trips bigint")
    weather = spark.createDataFrame([(hours[0], 0.0)], "weather_ts timestamp_ntz, precipitation_mm double")
    found = forecast.forecast_zone_demand(counts, weather, first, start, end)
    rows = {(r["zone_id"], r["ts_hour"]): r for r in found.collect()}
    assert len(rows) == found.count() == 2 * 48
    assert rows[1, start]["baseline_trips"] == 20.0 and all(r["forecast_trips"] >= 0 for r in rows.values())
    error = lambda name: sum((r[name] - r["trips"]) ** 2 for r in rows.values())
    assert error("forecast_trips") < error("baseline_trips")
    changed = counts.withColumn("trips", F.when(F.col("ts_hour") >= F.lit(start), F.col("trips") * 50).otherwise(F.col("trips")))
    later = forecast.forecast_zone_demand(changed, weather, first, start, end).collect()
    assert {(r["zone_id"], r["ts_hour"]): r["forecast_trips"] for r in later} == pytest.approx(
        {k: r["forecast_trips"] for k, r in rows.items()})


def test_label_agreement(spark):
    from meterline.operators.segments import label_agreement
    table = lambda labels: spark.createDataFrame(list(enumerate(labels)), "zone_id int, cluster int")
    one = table([0, 0, 1, 1, 1, 2])
    renamed = label_agreement(one, table([5, 5, 3, 3, 3, 4, 9]))
    assert _rows(renamed, "cluster_a") == [(0, 5, 2, 1.0), (1, 3, 3, 1.0), (2, 4, 1, 1.0)]
    # Worked by hand: S = 2, A = 4, B = 3 + 3 = 6, E = 24 / 15.
    split = label_agreement(one, table([0, 0, 0, 1, 1, 1])).collect()
    assert {round(r["adjusted_rand"], 12) for r in split} == {round((2 - 1.6) / (5 - 1.6), 12)}
    assert {r["adjusted_rand"] for r in label_agreement(table([1]), table([2])).collect()} == {1.0}
