"""Physical plans: joins broadcast behind bounds, trips shuffle only after partial aggregation."""

from meterline.operators import marts, segments
from meterline.plans import reports
from meterline.plans.tables import TripTables
from tests.conftest import sf_dir

DATA = sf_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_weather_join_broadcasts_the_hour_keyed_side(spark):
    plan = _plan(TripTables(spark, DATA).trips_with_weather)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_zone_hours_aggregate_before_the_weather_join(spark):
    plan = _plan(TripTables(spark, DATA).zone_hourly)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_count" in plan and "partial_sum" in plan


def test_zone_features_is_one_aggregation_over_zone_hours(spark):
    plan = _plan(TripTables(spark, DATA).zone_features)
    assert plan.count("SortMergeJoin") == 0


def test_corridors_and_segments_broadcast_zone_sized_sides(spark):
    t = TripTables(spark, DATA)
    named = reports.named_corridors(spark, DATA, min_trips=1)
    assert "SortMergeJoin" not in _plan(named)
    clusters = spark.createDataFrame([(i, i % 3, "x") for i in range(1, 266)],
                                     "zone_id int, cluster int, cluster_name string")
    assert "SortMergeJoin" not in _plan(segments.segment_corridors(t.staged_trips, clusters))


def test_no_row_at_a_time_python_anywhere_in_the_marts(spark):
    t = TripTables(spark, DATA)
    for df in (t.silver_trips, t.staged_trips, t.zone_hourly, t.hourly_demand, t.zone_features,
               t.od_flows(), t.dim_zone, marts.weather_coverage(t.zone_hourly), t.zones):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    t = TripTables(spark, DATA)
    plan = t.dim_zone._jdf.queryExecution().executedPlan().toString()
    assert "fare_amount" in plan  # a cleaning rule reads it
    assert "store_and_fwd_flag" not in plan and "congestion_surcharge" not in plan
