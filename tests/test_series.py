"""Series without gaps, read once."""

import datetime as dt

from meterline.operators import demand
from meterline.plans import reports
from tests.conftest import sf_dir

DATA = sf_dir("sf0.001")


def test_gaps_are_filled(spark):
    hours = [(dt.datetime(2025, 3, 1, 5), 4), (dt.datetime(2025, 3, 1, 7), 1), (dt.datetime(2025, 3, 4, 0), 6)]
    table = spark.createDataFrame(hours, "ts_hour timestamp_ntz, trips bigint")
    days = demand.daily_demand(table)
    assert [tuple(r) for r in days.orderBy("day").collect()] == [
        (dt.date(2025, 3, 1), 5), (dt.date(2025, 3, 2), 0), (dt.date(2025, 3, 3), 0), (dt.date(2025, 3, 4), 6)]
    trend = [r["trend"] for r in demand.daily_trend(days, radius=1).orderBy("day").collect()]
    assert trend == [2.5, 5 / 3, 2.0, 3.0]
    weather = spark.createDataFrame([(dt.datetime(2025, 3, 1, 6), "rain", 3.5)],
                                    "weather_ts timestamp_ntz, weather_category string, temperature_c double")
    filled = demand.hourly_demand_filled(table, weather).orderBy("ts_hour").collect()
    assert len(filled) == 68 and sum(r["trips"] for r in filled) == 11
    assert tuple(filled[1]) == (dt.datetime(2025, 3, 1, 6), 0, "rain", 3.5)
    assert demand.daily_demand(table.limit(0)).count() == 0


def test_series_scan_the_trips_once(spark):
    for report in (reports.daily_demand, reports.daily_trend, reports.hourly_demand_filled):
        plan = report(spark, DATA)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("trip_records") == 1, report.__name__
