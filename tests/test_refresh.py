"""A full refresh restarted after a stop ends with the same datasets and counts."""

import os

from meterline.config import DEFAULT_MONTHS
from meterline.plans import pipeline
from meterline.plans.tables import TripTables
from meterline.session import apply_session_settings
from meterline.sources import trips as trip_src
from tests.conftest import sf_dir

SMALL = sf_dir("sf0.001")


def _counts(df):
    return {r["dataset"]: r["rows"] for r in df.collect()}


def test_refresh_restarts_after_a_stop(spark, work_dir):
    t = TripTables(spark, SMALL)
    clean_run = _counts(pipeline.refresh_all(spark, t.raw_trips, t.weather_responses, t.raw_zones,
                                             f"{work_dir}/a"))
    assert clean_run["silver_trips"] == t.silver_trips.count()
    assert clean_run["fct_zone_features"] == t.zone_features.count()
    assert clean_run["bronze_trips"] == t.raw_trips.filter(t.raw_trips.file_month.isin(*DEFAULT_MONTHS)).count()
    # A stopped run: three months landed, one of them left without its commit marker.
    lay = pipeline.Layout(f"{work_dir}/b")
    trip_src.land_months(spark, t.raw_trips, lay.bronze_trips, list(DEFAULT_MONTHS)[:3])
    os.remove(f"{lay.bronze_trips}/month={DEFAULT_MONTHS[1]}/_SUCCESS")
    restarted = _counts(pipeline.refresh_all(spark, t.raw_trips, t.weather_responses, t.raw_zones, lay.root))
    assert restarted == clean_run
    again = _counts(pipeline.refresh_all(spark, t.raw_trips, t.weather_responses, t.raw_zones, lay.root))
    assert again == clean_run
    clusters = spark.read.parquet(f"{lay.segments}/zone_clusters")
    assert clusters.count() == clean_run["zone_clusters"]
    assert spark.read.parquet(f"{lay.segments}/model_scores").filter("selected").count() == 1


def test_months_are_written_without_sorting(spark):
    apply_session_settings(spark)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > len(DEFAULT_MONTHS)
