"""The zone map and corridor reports.

Zone records, features and segment labels are all keyed by zone id, so the
map joins are between tables bounded by the zone domain. Corridor inputs are
pair aggregates (at most 265 x 265 ordered pairs), never trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numeric import round_half_even, safe_ratio
from meterline.sources.zones import zone_lookup

INSUFFICIENT = "Insufficient data"
UNKNOWN_ZONE = "Unknown"
ROUTE_ARROW = "  →  "
QUANTILE_PROBS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
METRICS = ("trips", "fare")


def zone_map(zones: DataFrame, clusters: DataFrame, features: DataFrame) -> DataFrame:
    """Every zone record with its segment name, trip total and mean fare to the cent."""
    names = F.broadcast(clusters.select("zone_id", "cluster_name"))  # one row per zone id
    feats = F.broadcast(features.select("zone_id", "total_trips", "avg_fare"))  # one row per zone
    return (zones.join(names, "zone_id", "left").join(feats, "zone_id", "left")
            .select("object_id", "zone_id", "zone", "borough", "geometry",
                    F.coalesce(F.col("cluster_name"), F.lit(INSUFFICIENT)).alias("cluster_name"),
                    F.coalesce(F.col("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
                    F.coalesce(round_half_even(F.col("avg_fare"), 2), F.lit(0.0)).alias("avg_fare")))


def metric_value(metric: str = "trips"):
    """Map metric: thousands of trips to 1 place, or the (rounded) mean fare."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    if metric == "trips":
        return round_half_even(F.col("total_trips") / F.lit(1000.0), 1)
    return F.col("avg_fare").cast("double")


def _rounded_breaks(qs) -> F.Column:
    return F.array_sort(F.array_distinct(F.transform(qs, lambda q: round_half_even(q, 1))))


def quantile_break_array(zone_map_df: DataFrame, metric: str = "trips"):
    """One-row aggregate of the sorted, deduplicated, rounded quintile edges (exact)."""
    v = metric_value(metric)
    positive = zone_map_df.select(v.alias("v")).filter(F.col("v") > 0)
    return positive.agg(F.when(F.count(F.lit(1)) > 0, _rounded_breaks(
        F.percentile(F.col("v"), F.array(*[F.lit(p) for p in QUANTILE_PROBS])))).alias("breaks"))


def explode_breaks(breaks: DataFrame) -> DataFrame:
    return (breaks.filter(F.col("breaks").isNotNull())
            .select(F.posexplode("breaks").alias("break_index", "break_value"))
            .select(F.col("break_index").cast("int"), "break_value"))


def quantile_breaks(zone_map_df: DataFrame, metric: str = "trips") -> DataFrame:
    """Class breaks: interpolated quantiles 0, .2, .., 1 of the positive metric values."""
    return explode_breaks(quantile_break_array(zone_map_df, metric))


def quantile_class(zone_map_df: DataFrame, metric: str = "trips", breaks: DataFrame | None = None) -> DataFrame:
    """Each zone record's map class under the breaks; NULL for values <= 0 or < 2 breaks.

    Classes are left-closed, the last closed at both ends; values beyond the
    outer breaks take the nearest end class.
    """
    b = (breaks if breaks is not None else quantile_break_array(zone_map_df, metric)).select("breaks").scalar()
    v = metric_value(metric)
    m = F.size(b) - 1
    # At most len(QUANTILE_PROBS) breaks: count those <= value without a lambda.
    below = [F.when(F.get(b, i) <= F.col("metric_value"), F.lit(1)).otherwise(F.lit(0))
             for i in range(len(QUANTILE_PROBS))]
    idx = sum(below[1:], below[0]) - 1
    cls = F.when((F.col("metric_value") > 0) & b.isNotNull() & (m >= 1),
                 F.least(F.greatest(idx, F.lit(0)), m - 1))
    return (zone_map_df.select("object_id", "zone_id", v.alias("metric_value"))
            .withColumn("map_class", cls.cast("int")))


def relative_volume(zone_map_df: DataFrame, top: float = 9000.0) -> DataFrame:
    """Zone trips scaled so the busiest record reaches ``top``."""
    peak = zone_map_df.select(F.max("total_trips")).scalar()
    return zone_map_df.select(
        "object_id", "zone_id", "total_trips",
        (F.col("total_trips") * F.lit(float(top)) / F.greatest(F.coalesce(peak, F.lit(0)), F.lit(1)))
        .alias("relative_volume"))


def name_pairs(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds origin and destination names (smallest object id per zone; 'Unknown' if none)."""
    lookup = zone_lookup(zones, ("zone",))  # bounded: valid ids 1..265
    o = F.broadcast(lookup.select(F.col("zone_id").alias("origin_zone_id"), F.col("zone").alias("origin_name")))
    d = F.broadcast(lookup.select(F.col("zone_id").alias("destination_zone_id"),
                                  F.col("zone").alias("destination_name")))
    return (pairs.join(o, "origin_zone_id", "left").join(d, "destination_zone_id", "left")
            .withColumn("origin_name", F.coalesce("origin_name", F.lit(UNKNOWN_ZONE)))
            .withColumn("destination_name", F.coalesce("destination_name", F.lit(UNKNOWN_ZONE))))


def filter_corridors(flows: DataFrame, min_trips: int = 200) -> DataFrame:
    """Flows of at least ``min_trips`` between different zones."""
    return flows.filter((F.col("trips") >= min_trips)
                        & (F.col("origin_zone_id") != F.col("destination_zone_id")))


def named_corridors(flows: DataFrame, zones: DataFrame, min_trips: int = 200) -> DataFrame:
    """Busy flows between different zones with both names and a route label."""
    named = name_pairs(filter_corridors(flows, min_trips), zones)
    return named.select("origin_zone_id", "destination_zone_id", "origin_name", "destination_name",
                        F.concat("origin_name", F.lit(ROUTE_ARROW), "destination_name").alias("route"),
                        "trips", "avg_distance", "avg_duration_min", "avg_total")


def top_corridors(corridors: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` busiest corridors (ties by origin, then destination) with rank 1..n."""
    order = [F.desc("trips"), F.asc("origin_zone_id"), F.asc("destination_zone_id")]
    top = corridors.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "origin_zone_id", "destination_zone_id", "route", "trips"))


def corridor_reverse_flows(pairs: DataFrame, min_trips: int = 200) -> DataFrame:
    """For each busy ordered pair, the trips of the opposite direction (0 if none)."""
    p = pairs.filter(F.col("origin_zone_id") != F.col("destination_zone_id")).select(
        "origin_zone_id", "destination_zone_id", "trips")
    rev = p.select(F.col("destination_zone_id").alias("origin_zone_id"),
                   F.col("origin_zone_id").alias("destination_zone_id"),
                   F.col("trips").alias("reverse_trips"))
    return (p.filter(F.col("trips") >= min_trips)
            .join(rev, ["origin_zone_id", "destination_zone_id"], "left")
            .select("origin_zone_id", "destination_zone_id", "trips",
                    F.coalesce("reverse_trips", F.lit(0)).cast("bigint").alias("reverse_trips"),
                    safe_ratio(F.coalesce("reverse_trips", F.lit(0)), F.col("trips")).alias("reverse_share")))


def segment_order(zone_map_df: DataFrame) -> DataFrame:
    """Legend order of segment names: code-point order, 'Insufficient data' last.

    The ranking window runs over the distinct segment names only.
    """
    names = zone_map_df.select("cluster_name").distinct()
    w = Window.orderBy((F.col("cluster_name") == INSUFFICIENT).cast("int"),
                       F.col("cluster_name").cast("binary"))
    return names.select(F.row_number().over(w).cast("int").alias("position"), "cluster_name")


def zones_geojson(zone_map_df: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per zone record, with the map values as properties."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry"),
        F.struct("zone_id", "zone", "borough", "cluster_name", "total_trips", "avg_fare").alias("properties"))
    return zone_map_df.select("object_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_geojson_features(features: DataFrame, path: str) -> None:
    """Writes the feature texts, one per line, as text files."""
    features.select("feature").write.mode("overwrite").text(path)
