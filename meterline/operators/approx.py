"""Bounded-memory approximations for very large inputs.

* ``approx_top_corridors``: Spark's mergeable frequent-items sketch, whose
  counts are off by at most ``3.5 / tracked`` of all rows.
* ``approx_quantile_breaks``: map breaks from ``percentile_approx``, a
  mergeable quantile summary with rank error ``1/accuracy``.
* ``sampled_silhouette``: the exact silhouette of a seeded uniform sample.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.scores import silhouette, sample_zones
from meterline.operators.zonemap import QUANTILE_PROBS, _rounded_breaks, explode_breaks, metric_value

# More than all ordered pairs of the 265 valid zones: with so many tracked, counts are exact.
ALL_PAIRS = 100_000


def approx_top_corridors(staged_trips: DataFrame, n: int = 12, eps: float = 1e-4) -> DataFrame:
    """Approximate ``n`` busiest ordered pairs between different zones.

    Each estimate is within ``eps * N`` of the true count (N = trips between
    different zones), so every pair whose true count beats the n-th largest by
    more than ``2 * eps * N`` is returned.
    """
    tracked = max(n, min(ALL_PAIRS, math.ceil(3.5 / eps)))
    pairs = (staged_trips.filter(F.col("pu_location_id") != F.col("do_location_id"))
             .select((F.col("pu_location_id") * 1000 + F.col("do_location_id")).alias("pair")))
    top = (pairs.agg(F.expr(f"approx_top_k(pair, {n}, {tracked})").alias("top"))
           .select(F.inline("top"))
           .select((F.col("item") / 1000).cast("int").alias("origin_zone_id"),
                   (F.col("item") % 1000).cast("int").alias("destination_zone_id"),
                   F.col("count").cast("bigint").alias("est_trips")))
    order = Window.orderBy(F.desc("est_trips"), "origin_zone_id", "destination_zone_id")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "*")


def approx_quantile_breaks(zone_map_df: DataFrame, metric: str = "trips",
                           accuracy: int = 10_000) -> DataFrame:
    """Quintile map breaks from approximate quantiles (rank error at most n / accuracy)."""
    v = metric_value(metric)
    positive = zone_map_df.select(v.alias("v")).filter(F.col("v") > 0)
    qs = F.percentile_approx(F.col("v"), F.array(*[F.lit(p) for p in QUANTILE_PROBS]), accuracy)
    breaks = positive.agg(F.when(F.count(F.lit(1)) > 0, _rounded_breaks(qs)).alias("breaks"))
    return explode_breaks(breaks)


def sampled_silhouette(points: DataFrame, labels: DataFrame, k: int,
                       sample_size: int = 10_000, seed: int = 42) -> DataFrame:
    """Silhouette of the labelling over a seeded uniform sample of the points; -1 without points."""
    sample = sample_zones(points, sample_size, seed)
    s = silhouette(sample, labels.select(F.lit("sample").alias("model"), "zone_id", "cluster"))
    return s.agg(F.lit(k).cast("int").alias("k"), F.coalesce(F.max("n_zones"), F.lit(0)).cast("bigint").alias("sample_size"),
                 F.coalesce(F.max("silhouette"), F.lit(-1.0)).alias("silhouette"))
