"""Report label formatting and the stored-segment count of the headline figures (inputs made up for the test)."""

import numpy as np

from meterline.operators import demand
from meterline.plans import pipeline, reports
from tests.conftest import sf_dir


def test_metric_labels_round_half_even_and_sign(spark):
    kpis = spark.createDataFrame([(22010000, 17.985, 3.25, 181)],
                                 "total_trips bigint, avg_fare double, avg_distance double, days bigint")
    uplift = spark.createDataFrame([("rain", 22.4), ("snow", -3.2)], "weather_category string, uplift_pct double")
    r = demand.metric_labels(kpis, uplift).first()
    assert (r["trips_label"], r["distance_label"], r["days_label"]) == ("22.0M", "3.2 mi", "181")
    # 17.985 is stored just below the tie, so half-even rounding of the exact double gives 17.98.
    assert r["fare_label"] == "$%.2f" % (np.rint(17.985 * 100) / 100) == "$17.98"
    assert (r["rain_label"], r["snow_label"]) == ("+22%", "-3%")
    zero = spark.createDataFrame([("rain", -0.4), ("snow", None)], "weather_category string, uplift_pct double")
    r = demand.metric_labels(kpis, zero).first()
    assert (r["rain_label"], r["snow_label"]) == ("+0%", None)
    half = spark.createDataFrame([(2500000, 2.5, 0.25, 1)],
                                 "total_trips bigint, avg_fare double, avg_distance double, days bigint")
    r = demand.metric_labels(half, zero).first()
    assert (r["trips_label"], r["distance_label"], r["fare_label"]) == ("2.5M", "0.2 mi", "$2.50")


def test_headline_segments_count_stored_profiles(spark):
    data = sf_dir("sf0.001")
    out = reports.ensure_segments(spark, data)
    profiles = spark.read.parquet(f"{out}/zone_cluster_profiles")
    kpi = reports.headline_kpis(spark, data).first()
    assert kpi["segments"] == profiles.count() > 0
    stored = pipeline.stored_segments(spark, out)
    assert stored.count() == spark.read.parquet(f"{out}/zone_clusters").count()
    winner = spark.read.parquet(f"{out}/model_scores").filter("selected").first()
    assert winner["model"].split("_k")[0] in ("kmeans", "gmm") and profiles.count() <= winner["k"]
