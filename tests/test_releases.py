"""Marts that outlive the session: whole releases, added months, catalog tables."""

import pytest
from pyspark.sql import functions as F

from meterline.functions.timefuncs import months_until
from meterline.operators import marts
from meterline.plans import releases
from meterline.plans.tables import TripTables
from meterline.sources.layers import publish_table
from meterline.sources.releases import current_release, open_release, write_release
from tests.conftest import sf_dir
from tests.helpers import assert_frames_match

DATA = sf_dir("sf0.001")


def _full_build(spark, last_file):
    t = TripTables(spark, DATA, months_until(last_file, "2025-01"))
    t.raw_trips = t.raw_trips.where(F.col("file_month") <= last_file)
    return {"dim_zone": t.dim_zone, "fct_zone_features": t.zone_features, "fct_hourly_demand": t.hourly_demand,
            "fct_flow_od": t.od_flows(50)}


def test_added_months_equal_a_full_build(spark, work_dir):
    t = TripTables(spark, DATA)
    releases.release_marts(spark, t.raw_trips.where("file_month < '2025-03'"), t.weather_responses, work_dir, ("2025-01", "2025-02"))
    for month in ("2025-03", "2025-04"):
        before = _full_build(spark, f"2025-{int(month[5:]) - 1:02d}")
        after = _full_build(spark, month)
        report = {r["table_name"]: r for r in releases.add_month(spark, t.raw_trips, t.weather_responses, work_dir, month).collect()}
        stored = open_release(spark, work_dir)
        for name, table in after.items():
            assert_frames_match(stored[name].toPandas(), table.toPandas())
            assert (report[name]["rows_before"], report[name]["rows_after"]) == (before[name].count(), table.count())
    hours = before["fct_hourly_demand"].select("ts_hour", F.col("trips").alias("old"))
    late = after["fct_hourly_demand"].join(hours, "ts_hour").where("trips != old").count()
    assert report["fct_hourly_demand"]["rows_changed"] == late > 0
    # The same month again leaves the release as it is.
    folder = current_release(spark, work_dir)
    again = releases.add_month(spark, t.raw_trips, t.weather_responses, work_dir, "2025-04").collect()
    assert current_release(spark, work_dir) == folder
    assert all(r["rows_changed"] == 0 and r["rows_before"] == r["rows_after"] for r in again)


def test_other_sessions_read_whole_releases(spark, work_dir):
    one, two = spark.range(3).toDF("n"), spark.range(5).toDF("n")
    with pytest.raises(FileNotFoundError):
        open_release(spark, work_dir)
    write_release(spark, work_dir, {"released_a": one, "released_b": one})
    reader = spark.newSession()
    open_release(reader, work_dir)
    # A run that stops between the tables leaves the release before; so does a reader's snapshot.
    broken = two.select(F.raise_error(F.lit("stopped")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        write_release(spark, work_dir, {"released_a": two, "released_b": broken})
    other = spark.newSession()
    open_release(other, work_dir)
    assert [other.table(n).count() for n in ("released_a", "released_b")] == [3, 3]
    write_release(spark, work_dir, {"released_a": two, "released_b": two})
    assert [reader.table(n).count() for n in ("released_a", "released_b")] == [3, 3]
    open_release(other, work_dir)
    assert [other.table(n).count() for n in ("released_a", "released_b")] == [5, 5]


def test_catalog_tables_are_replaced_as_a_whole(spark, work_dir):
    publish_table(spark, spark.range(3).toDF("n"), work_dir, "replaced_mart")
    assert spark.newSession().table("replaced_mart").count() == 3
    with pytest.raises(Exception, match="stopped"):
        publish_table(spark, spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("n")), work_dir, "replaced_mart")
    assert spark.table("replaced_mart").count() == 3
    publish_table(spark, spark.range(5).toDF("n"), work_dir, "replaced_mart")
    assert spark.table("replaced_mart").count() == spark.newSession().table("replaced_mart").count() == 5
    publish_table(spark, spark.range(2).selectExpr("id AS other", "'x' AS text"), work_dir, "replaced_mart")
    assert spark.table("replaced_mart").columns == ["other", "text"]


def test_all_marts_come_from_one_trip_scan(spark):
    t = TripTables(spark, DATA)
    plan = marts.trip_sums(t.staged_trips)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
