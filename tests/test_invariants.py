"""Invariants across the marts, and independence from input partitioning."""

import pytest
from pyspark.sql import functions as F

from meterline.operators import demand, marts
from meterline.plans.tables import TripTables
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_totals_agree_and_shares_sum_to_one(spark, folder):
    t = TripTables(spark, sf_dir(folder))
    silver = t.silver_trips.count()
    assert t.trips_with_weather.count() == t.staged_trips.count() == silver
    assert t.zone_hourly.agg(F.sum("trips")).first()[0] == silver
    assert t.hourly_demand.agg(F.sum("trips")).first()[0] == silver
    assert t.zone_features.agg(F.sum("total_trips")).first()[0] == silver
    assert demand.daily_demand(t.hourly_demand).agg(F.sum("trips")).first()[0] == silver
    shares = t.zone_features.select((F.col("share_late_night") + F.col("share_morning_rush") + F.col("share_midday")
                                     + F.col("share_evening_rush") + F.col("share_evening")).alias("s"))
    assert shares.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    cov = marts.weather_coverage(t.zone_hourly).agg(F.sum("trips"), F.sum("zone_hours")).first()
    assert (cov[0], cov[1]) == (silver, t.zone_hourly.count())


def test_results_do_not_depend_on_partitioning(spark):
    data = sf_dir("sf0.01")
    base = TripTables(spark, data)
    shuffled = TripTables(spark, data)
    shuffled.__dict__["raw_trips"] = base.raw_trips.repartition(7, "tpep_dropoff_datetime")

    def same(a, b, key):
        ra, rb = a.orderBy(*key).collect(), b.orderBy(*key).collect()
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert u == pytest.approx(v, rel=1e-9, abs=1e-12)
                else:
                    assert u == v

    same(base.zone_features, shuffled.zone_features, ["zone_id"])
    same(base.od_flows(), shuffled.od_flows(), ["origin_zone_id", "destination_zone_id"])
    same(base.hourly_demand, shuffled.hourly_demand, ["ts_hour"])
