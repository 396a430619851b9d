"""Reports over a span without snow, where no zone has all clustering features."""

import pytest
from pyspark.sql import functions as F

from meterline.plans import pipeline, reports
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def june(spark, tmp_path_factory):
    source, folder = sf_dir("sf0.001"), str(tmp_path_factory.mktemp("june"))
    for name in ("trip_records", "weather_responses", "taxi_zones"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "trip_records":
            table = table.where(F.date_trunc("month", "tpep_pickup_datetime") == "2025-06-01")
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reports_without_segments(spark, june):
    with pytest.raises(pipeline.NoCompleteZones):
        reports.segment_zones(spark, june)
    assert reports.headline_kpis(spark, june).first()["segments"] == 0
    names = {r[0] for r in reports.zone_map(spark, june).select("cluster_name").distinct().collect()}
    assert names == {"Insufficient data"}
