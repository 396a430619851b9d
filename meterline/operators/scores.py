"""Clustering quality scores over labelled feature vectors, grouped by model.

Inputs are ``points`` (zone_id, features array<double>) and ``labels``
(model, zone_id, cluster). Every score is computed for all models at once,
keyed by ``model``.

The exact silhouette needs every pairwise distance. Instead of emitting
pairs as rows, each cluster's points are gathered into blocks of bounded size;
every point meets every block of its model once and sums its distances to it
inside one row expression. Distances are plain Euclidean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.sizing import BROADCAST_BUDGET_BYTES


def _sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)


def _dist(a: Column, b: Column) -> Column:
    return F.sqrt(_sq_dist(a, b))


def labelled_points(points: DataFrame, labels: DataFrame) -> DataFrame:
    return labels.select("model", "zone_id", "cluster").join(points, "zone_id")


def _unrolled_dist(x: Column, y: Column, dim: int) -> Column:
    """Euclidean distance of two length-``dim`` arrays as plain arithmetic (no nested lambdas)."""
    terms = [(x[i] - y[i]) * (x[i] - y[i]) for i in range(dim)]
    return F.sqrt(sum(terms, F.lit(0.0)))


def _dim(points: DataFrame) -> int:
    row = points.select(F.max(F.size("features"))).first()
    return int(row[0] or 0)


def silhouette(points: DataFrame, labels: DataFrame, dim: int | None = None,
               block_points: int = 1_000) -> DataFrame:
    """Per model: n_zones and mean silhouette (-1 when fewer than 2 labels).

    Blocks hold about ``block_points`` points. They are broadcast while all of
    them fit the broadcast budget; beyond it, each is sent to one task.
    """
    dim = dim if dim is not None else _dim(points)
    pts = labelled_points(points, labels)
    per_model = pts.groupBy("model").count().agg(F.max("count"), F.sum("count")).first()
    largest, total = (int(n or 0) for n in per_model)
    blocks = max(1, -(-largest // block_points))
    others = (pts.groupBy("model", F.pmod(F.xxhash64("zone_id"), F.lit(blocks)).cast("int").alias("_block"),
                          F.col("cluster").alias("_other"))
              .agg(F.collect_list("features").alias("_points")))
    if total * (8 * dim + 32) <= BROADCAST_BUDGET_BYTES:
        others = F.broadcast(others)
    cores = pts.sparkSession.sparkContext.defaultParallelism
    distances = F.aggregate("_points", F.lit(0.0), lambda acc, p: acc + _unrolled_dist(F.col("features"), p, dim))
    per_cluster = (pts.repartition(max(1, cores), "model", "zone_id")
                   .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                   .join(others, ["model", "_block"])
                   .select("model", "zone_id", "cluster", "_other", distances.alias("_d"), F.size("_points").alias("_n"))
                   .groupBy("model", "zone_id", "cluster", "_other")
                   .agg(F.sum("_d").alias("_d"), F.sum("_n").alias("_n")))
    own = F.col("cluster") == F.col("_other")
    a, b = F.col("_a"), F.col("_b")
    scored = (per_cluster.groupBy("model", "zone_id", "cluster")
              .agg(F.max(F.when(own & (F.col("_n") > 1), F.col("_d") / (F.col("_n") - 1))).alias("_a"),
                   F.min(F.when(~own, F.col("_d") / F.col("_n"))).alias("_b"))
              .withColumn("_s", F.when(a.isNull() | (F.greatest(a, b) == 0), F.lit(0.0))
                          .otherwise((b - a) / F.greatest(a, b))))
    return (scored.groupBy("model")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_zones"),
                 F.when(F.count("_b") == 0, F.lit(-1.0)).otherwise(F.avg("_s")).alias("silhouette")))


def centroids(points: DataFrame, labels: DataFrame, dim: int) -> DataFrame:
    """Per (model, cluster): size and mean vector."""
    pts = labelled_points(points, labels)
    return pts.groupBy("model", "cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(dim)]).alias("centroid"))


def davies_bouldin(points: DataFrame, labels: DataFrame, dim: int) -> DataFrame:
    """Per model: mean over clusters of the worst (s_i + s_j) / d(c_i, c_j); +inf with < 2 labels."""
    pts = labelled_points(points, labels)
    cents = centroids(points, labels, dim)
    spread = (pts.join(F.broadcast(cents), ["model", "cluster"])
              .withColumn("_d", _dist(F.col("features"), F.col("centroid")))
              .groupBy("model", "cluster").agg(F.avg("_d").alias("s")))
    per_cluster = cents.join(spread, ["model", "cluster"])
    per_model = per_cluster.groupBy("model").agg(
        F.collect_list(F.struct("cluster", "centroid", "s")).alias("_all"))
    ratios = F.transform(
        F.filter("_all", lambda o: o["cluster"] != F.col("cluster")),
        lambda o: F.when(_dist(F.col("centroid"), o["centroid"]) == 0, F.lit(0.0))
        .otherwise((F.col("s") + o["s"]) / _dist(F.col("centroid"), o["centroid"])))
    r = (per_cluster.join(F.broadcast(per_model), "model")
         .withColumn("_r", F.array_max(ratios)))
    return (r.groupBy("model").agg(F.avg("_r").alias("_db"), F.count(F.lit(1)).alias("_m"))
            .select("model", F.when(F.col("_m") < 2, F.lit(float("inf")))
                    .otherwise(F.col("_db")).alias("davies_bouldin")))


def calinski_harabasz(points: DataFrame, labels: DataFrame, dim: int) -> DataFrame:
    """Per model: (B / (m - 1)) / (W / (n - m)); 1 when W = 0, 0 with < 2 labels."""
    pts = labelled_points(points, labels)
    cents = centroids(points, labels, dim)
    overall = pts.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(dim)]).alias("_c"))
    within = (pts.join(F.broadcast(cents), ["model", "cluster"])
              .withColumn("_w", _sq_dist(F.col("features"), F.col("centroid")))
              .groupBy("model").agg(F.sum("_w").alias("W")))
    between = (cents.join(F.broadcast(overall), "model")
               .withColumn("_b", F.col("size") * _sq_dist(F.col("centroid"), F.col("_c")))
               .groupBy("model").agg(F.sum("_b").alias("B"), F.count(F.lit(1)).alias("m"),
                                     F.first("n").alias("n")))
    j = between.join(within, "model")
    ch = F.when(F.col("m") < 2, F.lit(0.0)).when(F.col("W") == 0, F.lit(1.0)).otherwise(
        (F.col("B") / (F.col("m") - 1)) / (F.col("W") / (F.col("n") - F.col("m"))))
    return j.select("model", ch.alias("calinski_harabasz"))


def score_models(points: DataFrame, labels: DataFrame, dim: int) -> DataFrame:
    """Silhouette, Davies-Bouldin and Calinski-Harabasz for every model in ``labels``."""
    return (silhouette(points, labels, dim)
            .join(davies_bouldin(points, labels, dim), "model")
            .join(calinski_harabasz(points, labels, dim), "model"))


def sample_zones(points: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """A uniform sample without replacement of ``min(sample_size, n)`` points, fixed by ``seed``.

    Points are ranked by a seeded hash of their id, which does not depend on
    partitioning; the first ``sample_size`` are kept (the limit is the sample).
    """
    key = F.xxhash64(F.lit(seed), F.col("zone_id"))
    return points.orderBy(key, F.col("zone_id")).limit(sample_size)
