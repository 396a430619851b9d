"""Zone segmentation: feature vectors, model choice, profiles and names.

The feature table has one row per pickup zone, so it is bounded by the zone
domain (ids 1..265) whatever the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.config import CLUSTER_FEATURES, LOG_FEATURES

# Feature that names a cluster when it stands out most, and the name it gives.
FEATURE_ARCHETYPES: tuple[tuple[str, str], ...] = (
    ("total_trips", "High-Volume Urban Core"),
    ("avg_distance", "Airport & Long-Haul Gateway"),
    ("avg_fare", "Airport & Long-Haul Gateway"),
    ("share_morning_rush", "Commuter Corridor"),
    ("share_evening_rush", "Commuter Corridor"),
    ("share_late_night", "Nightlife & Weekend Hotspot"),
    ("share_weekend", "Nightlife & Weekend Hotspot"),
    ("share_midday", "Midday Business District"),
    ("rain_demand_ratio", "Weather-Sensitive Demand"),
    ("snow_demand_ratio", "Weather-Sensitive Demand"),
)
LOW_ACTIVITY = "Low-Activity Residential"
NOISE = "Noise / Outlier Zones"
NOISE_LABEL = -1
UNCLUSTERED = "Unclustered"
NAME_THRESHOLD = 0.2

# Trip periods for the segment summary, in tie-break order.
PERIODS: tuple[tuple[str, str], ...] = (
    ("share_morning_rush", "Morning rush"),
    ("share_midday", "Midday"),
    ("share_evening_rush", "Evening rush"),
    ("share_evening", "Evening"),
    ("share_late_night", "Late night"),
)

# Traits shown side by side in segment comparisons.
TRAITS: tuple[str, ...] = (
    "total_trips", "avg_fare", "avg_distance", "share_evening_rush", "share_late_night",
    "share_weekend", "rain_demand_ratio",
)

# A plain-language description and a fleet action per segment name (our wording).
SEGMENT_GUIDANCE: tuple[tuple[str, str, str], ...] = (
    ("High-Volume Urban Core",
     "Dense zones with the most pickups, short trips and steady demand through the day.",
     "Keep a large standing fleet here and shorten dispatch times at every hour."),
    ("Airport & Long-Haul Gateway",
     "Zones whose trips run long and cost the most, typically airports and outer terminals.",
     "Stage vehicles in holding lots and time arrivals to flight and rail schedules."),
    ("Commuter Corridor",
     "People travel to and from work here, so most pickups fall before nine and after four on working days.",
     "Shift capacity into the rush windows and reposition between the two peaks."),
    ("Nightlife & Weekend Hotspot",
     "Bars, venues and visitors bring most of the trips, after dark and on Saturdays and Sundays.",
     "Schedule night and weekend shifts here and plan pickups around venue closing times."),
    ("Midday Business District",
     "Zones with a strong daytime peak between the rush hours.",
     "Cover the late morning to mid afternoon with short-hop capacity."),
    ("Weather-Sensitive Demand",
     "People who otherwise walk or cycle take a taxi here once it is wet.",
     "Watch forecasts and move spare vehicles in before wet or snowy hours."),
    ("Low-Activity Residential",
     "Quiet zones without a distinctive time or weather pattern.",
     "Serve on demand from nearby busy zones rather than staging vehicles."),
    ("Noise / Outlier Zones",
     "Zones that fit no segment well.",
     "Review individually before planning any fleet change."),
)
DEFAULT_GUIDANCE = ("A segment without a recognised pattern.",
                    "Monitor demand and revisit once more data is available.")


# -- features ----------------------------------------------------------------

def complete_features(features: DataFrame, cols=CLUSTER_FEATURES) -> DataFrame:
    """Zones whose clustering features are all present (no NULL, no NaN)."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return features.filter(cond)


def standardize(features: DataFrame, cols=CLUSTER_FEATURES, log_cols=LOG_FEATURES) -> DataFrame:
    """(zone_id, features): log1p on ``log_cols``, then centred and scaled by population std.

    The means and deviations come from one aggregate used as a scalar
    subquery; a feature with zero deviation becomes 0.
    """
    xs = [F.log1p(F.col(c).cast("double")) if c in log_cols else F.col(c).cast("double") for c in cols]
    base = features.select("zone_id", *[x.alias(f"_x{i}") for i, x in enumerate(xs)])
    stats = base.agg(F.struct(
        *[F.avg(f"_x{i}").alias(f"m{i}") for i in range(len(cols))],
        *[F.stddev_pop(f"_x{i}").alias(f"s{i}") for i in range(len(cols))])).scalar()
    scaled = [F.when(stats[f"s{i}"] == 0, F.lit(0.0))
              .otherwise((F.col(f"_x{i}") - stats[f"m{i}"]) / stats[f"s{i}"]) for i in range(len(cols))]
    return base.select("zone_id", F.array(*scaled).alias("features"))


# -- model choice ------------------------------------------------------------

def select_model(scores: DataFrame) -> DataFrame:
    """Marks the winner: highest silhouette, ties to k-means, then the smaller k.

    ``scores`` has model, family, k and the three scores; the ranking runs over
    the candidate list (16 rows by default).
    """
    from pyspark.sql import Window
    fam_rank = F.when(F.col("family") == "kmeans", F.lit(0)).otherwise(F.lit(1))
    w = Window.orderBy(F.desc("silhouette"), fam_rank, F.asc("k"), F.asc("model"))
    return (scores.withColumn("_r", F.row_number().over(w))
            .withColumn("selected", F.col("_r") == 1).drop("_r"))


def label_agreement(one: DataFrame, two: DataFrame) -> DataFrame:
    """How two labellings (zone_id, cluster) of the zones in both go together.

    One row per pair of labels that occurs: ``cluster_a``, ``cluster_b``, ``zones`` and the adjusted Rand index
    of the whole comparison. The index is 1 for equal partitions, whatever their labels, and about 0 for unrelated ones.
    """
    both = (one.select("zone_id", F.col("cluster").cast("int").alias("cluster_a"))
            .join(two.select("zone_id", F.col("cluster").cast("int").alias("cluster_b")), "zone_id"))
    pairs = both.groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("zones"))

    def chosen_twos(*keys: str):
        """Pairs of zones that share their group, over the groups of ``keys``."""
        n = F.col("n").cast("double")
        return pairs.groupBy(*keys).agg(F.sum("zones").alias("n")).agg(F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0.0))).scalar()

    together, in_a, in_b, everywhere = (chosen_twos("cluster_a", "cluster_b"), chosen_twos("cluster_a"),
                                        chosen_twos("cluster_b"), chosen_twos())
    by_chance = F.try_divide(in_a * in_b, everywhere)
    index = F.try_divide(together - by_chance, (in_a + in_b) / 2 - by_chance)
    return pairs.withColumn("adjusted_rand", F.coalesce(index, F.lit(1.0)))


# -- profiles and names ------------------------------------------------------

def cluster_profiles(features: DataFrame, labels: DataFrame, cols=CLUSTER_FEATURES,
                     rounded: bool = True) -> DataFrame:
    """Per cluster: size, mean raw feature, and z of that mean against all labelled zones.

    z = (cluster mean - overall mean) / overall sample std, a std of 0 read as
    1; stored rounded half to even to 3 places unless ``rounded`` is False.
    """
    lab = features.join(labels.select("zone_id", "cluster"), "zone_id")
    stats = lab.agg(F.struct(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)])).scalar()
    per = lab.groupBy(F.col("cluster").cast("bigint").alias("cluster")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_zones"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in cols])
    zs = []
    for i, c in enumerate(cols):
        s = F.when(stats[f"s{i}"] == 0, F.lit(1.0)).otherwise(stats[f"s{i}"])
        z = (F.col(f"mean_{c}") - stats[f"m{i}"]) / s
        zs.append((F.rint(z * F.lit(1000.0)) / F.lit(1000.0) if rounded else z).alias(f"z_{c}"))
    return per.select("cluster", "n_zones", *[f"mean_{c}" for c in cols], *zs)


def name_clusters(profiles: DataFrame, cols=CLUSTER_FEATURES, threshold: float = NAME_THRESHOLD) -> DataFrame:
    """Names each cluster after its highest-z mapped feature with z > threshold.

    Uses unrounded z; ties go to the earlier feature; no such feature gives
    'Low-Activity Residential'; label -1 is 'Noise / Outlier Zones'. A row
    expression per cluster, no shuffle.
    """
    names = dict(FEATURE_ARCHETYPES)
    candidates = F.array(*[
        F.struct(F.col(f"z_{c}").alias("z"), F.lit(-i).alias("o"), F.lit(names[c]).alias("name"))
        for i, c in enumerate(cols) if c in names and f"z_{c}" in profiles.columns])
    above = F.filter(candidates, lambda x: x["z"] > threshold)
    best = F.array_max(above)["name"]
    name = (F.when(F.col("cluster") == NOISE_LABEL, F.lit(NOISE))
            .otherwise(F.coalesce(best, F.lit(LOW_ACTIVITY))))
    return profiles.select("cluster", name.alias("cluster_name"))


def zone_clusters(labels: DataFrame, names: DataFrame) -> DataFrame:
    """Each labelled zone with its cluster name ('Unclustered' if the cluster has none)."""
    return (labels.select("zone_id", F.col("cluster").cast("int").alias("cluster"))
            .join(F.broadcast(names.select(F.col("cluster").cast("int").alias("cluster"), "cluster_name")),
                  "cluster", "left")
            .select("zone_id", "cluster",
                    F.coalesce(F.col("cluster_name"), F.lit(UNCLUSTERED)).alias("cluster_name")))


def segment_guidance(named_profiles: DataFrame) -> DataFrame:
    """Adds a description and a fleet action to each named cluster."""
    desc = F.create_map(*[x for name, d, _ in SEGMENT_GUIDANCE for x in (F.lit(name), F.lit(d))])
    act = F.create_map(*[x for name, _, a in SEGMENT_GUIDANCE for x in (F.lit(name), F.lit(a))])
    return named_profiles.select(
        "cluster", "cluster_name",
        F.coalesce(desc[F.col("cluster_name")], F.lit(DEFAULT_GUIDANCE[0])).alias("description"),
        F.coalesce(act[F.col("cluster_name")], F.lit(DEFAULT_GUIDANCE[1])).alias("action"))


def segment_summary(profiles: DataFrame, names: DataFrame) -> DataFrame:
    """Per cluster: name, zones, typical fare and distance, and its largest-share period."""
    periods = F.array(*[F.struct(F.col(f"mean_{c}").alias("s"), F.lit(-i).alias("o"),
                                 F.lit(label).alias("label")) for i, (c, label) in enumerate(PERIODS)])
    return (profiles.join(names, "cluster")
            .select("cluster", "cluster_name", "n_zones",
                    F.col("mean_avg_fare").alias("typical_fare"),
                    F.col("mean_avg_distance").alias("typical_distance"),
                    F.array_max(F.filter(periods, lambda p: p["s"].isNotNull()))["label"]
                     .alias("busiest_period")))


def segment_traits(profiles: DataFrame, names: DataFrame, traits=TRAITS) -> DataFrame:
    """Long table (trait, cluster, cluster_name, z) of stored z values; absent or NULL gives 0."""
    cells = F.array(*[F.struct(F.lit(t).alias("trait"),
                               (F.col(f"z_{t}") if f"z_{t}" in profiles.columns else F.lit(None))
                               .cast("double").alias("z")) for t in traits])
    return (profiles.join(names, "cluster")
            .select("cluster", "cluster_name", F.inline(cells))
            .select("trait", "cluster", "cluster_name", F.coalesce("z", F.lit(0.0)).alias("z")))


def segment_weather_demand(zone_hourly_df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Mean trips per zone-hour for each segment and weather category."""
    c = F.broadcast(clusters.select("zone_id", "cluster", "cluster_name"))  # one row per zone
    return (zone_hourly_df.filter(F.col("weather_category").isNotNull())
            .join(c, "zone_id")
            .groupBy("cluster", "weather_category")
            .agg(F.any_value("cluster_name").alias("cluster_name"),
                 F.count(F.lit(1)).cast("bigint").alias("zone_hours"),
                 F.avg("trips").alias("avg_trips")))


def segment_corridors(staged_trips: DataFrame, clusters: DataFrame) -> DataFrame:
    """Trips and mean total between segments (origin cluster to destination cluster)."""
    c = clusters.select("zone_id", "cluster")
    o = F.broadcast(c.withColumnRenamed("zone_id", "pu_location_id")
                    .withColumnRenamed("cluster", "origin_cluster"))
    d = F.broadcast(c.withColumnRenamed("zone_id", "do_location_id")
                    .withColumnRenamed("cluster", "destination_cluster"))
    return (staged_trips.select("pu_location_id", "do_location_id", "total_amount")
            .join(o, "pu_location_id", "left").join(d, "do_location_id", "left")
            .groupBy("origin_cluster", "destination_cluster")
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.avg("total_amount").alias("avg_total")))
