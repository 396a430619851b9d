"""Landing, silver, incremental maintenance and restart behaviour, on the sf0.001 tables."""

import os

from pyspark.sql import functions as F

from meterline.config import DEFAULT_MONTHS
from meterline.operators import marts, quality
from meterline.plans import incremental, pipeline
from meterline.sources import trips as trip_src
from meterline.sources.layers import scan_optional
from meterline.sources.weather import clean_weather
from tests.conftest import sf_dir

SMALL = sf_dir("sf0.001")


def _raw(spark):
    return spark.read.parquet(f"{SMALL}/trip_records.parquet")


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            p = os.path.join(d, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def _multiset(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is None, "" if v is None else str(v)) for v in row))


def test_landing_is_idempotent_and_rewrites_half_written(spark, work_dir):
    raw = _raw(spark)
    dst = f"{work_dir}/bronze"
    first = {r["month"]: r for r in trip_src.land_months(spark, raw, dst, list(DEFAULT_MONTHS) + ["2025-01"]).collect()}
    assert len(first) == 6 and all(r["action"] == "landed" for r in first.values())
    expected = {r["file_month"]: r["count"] for r in raw.groupBy("file_month").count().collect()}
    assert {m: r["rows"] for m, r in first.items()} == expected
    before = _files(dst)
    second = {r["month"]: r for r in trip_src.land_months(spark, raw, dst, DEFAULT_MONTHS).collect()}
    assert all(r["action"] == "skipped" for r in second.values())
    assert {m: r["rows"] for m, r in second.items()} == expected
    assert _files(dst) == before
    # A stop before commit leaves no marker: that month is landed again.
    os.remove(f"{dst}/month=2025-02/_SUCCESS")
    third = {r["month"]: r["action"] for r in trip_src.land_months(spark, raw, dst, DEFAULT_MONTHS).collect()}
    assert third["2025-02"] == "landed" and third["2025-01"] == "skipped"
    empty = trip_src.land_months(spark, raw, dst, ["2030-01"]).first()
    assert (empty["rows"], empty["action"]) == (0, "landed")


def test_weather_follows_the_months_of_the_last_run(spark, work_dir):
    responses = spark.read.parquet(f"{SMALL}/weather_responses.parquet")
    for months in (DEFAULT_MONTHS, ["2025-01"]):
        rows = pipeline.write_silver_weather(spark, responses, f"{work_dir}/weather", f"{work_dir}/bad", months)
        assert rows == clean_weather(responses, months).count()


def test_stored_segments_empty_until_written(spark, work_dir):
    empty = pipeline.stored_segments(spark, f"{work_dir}/segments")
    assert empty.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in empty.schema.fields] == \
        [("zone_id", "int"), ("cluster", "int"), ("cluster_name", "string")]
    opt = scan_optional(spark, f"{work_dir}/none", pipeline.CLUSTER_SCHEMA)
    assert opt.count() == 0


def test_quality_checks_pass_and_fail_on_planted_faults(spark):
    from meterline.plans.tables import TripTables
    t = TripTables(spark, SMALL)
    tables = {"dim_zone": t.dim_zone, "fct_zone_features": t.zone_features,
              "fct_hourly_demand": t.hourly_demand, "fct_flow_od": t.od_flows(),
              "stg_weather_hourly": t.staged_weather}
    report = quality.quality_checks(tables)
    assert report.count() == 12 and report.filter(~F.col("passed")).count() == 0
    bad = dict(tables)
    bad["dim_zone"] = t.dim_zone.unionByName(t.dim_zone.limit(2)).unionByName(
        spark.createDataFrame([(None,)], "zone_id int"))
    bad["stg_weather_hourly"] = t.staged_weather.unionByName(t.staged_weather.limit(1))
    failed = {(r["table_name"], r["check_name"]): r["failures"]
              for r in quality.quality_checks(bad).filter(~F.col("passed")).collect()}
    assert failed == {("dim_zone", "not_null"): 1, ("dim_zone", "unique"): 2,
                      ("stg_weather_hourly", "unique"): 1}
    import pytest
    with pytest.raises(quality.QualityCheckError):
        quality.assert_checks_pass(quality.quality_checks(bad))
