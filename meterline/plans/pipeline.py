"""End-to-end jobs: landing, silver, marts, checks and segments.

Each stage reads what the previous one wrote, so a stopped run restarts by
running again: landing skips committed months, and every later stage
rebuilds its outputs fully (silver overwrite, mart overwrite), which makes a
rerun produce identical datasets.

Folder layout under ``root``::

    bronze/trips/month=YYYY-MM/   landed monthly copies
    silver/trips/pickup_month=.../ silver trips, partitioned by pickup month
    silver/weather/               silver weather
    quarantine/weather/           rejected fetches
    silver/zones/                 zone records in longitude/latitude
    marts/<table>/                intermediate and mart tables
    segments/{zone_clusters,zone_cluster_profiles,model_scores}/
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import CLUSTER_FEATURES, DEFAULT_MONTHS
from meterline.functions.timefuncs import month_label
from meterline.operators import cleaning, marts, quality, scores, segments, sweeps
from meterline.plans.releases import SUMS
from meterline.sources import trips as trip_src
from meterline.sources import weather as weather_src
from meterline.sources import zones as zone_src
from meterline.sources.fs import is_committed
from meterline.sources.layers import publish_table, publish_view, scan_optional, write_layer

log = logging.getLogger(__name__)

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                             T.StructField("rows", T.LongType(), False)])
CLUSTER_SCHEMA = T.StructType([T.StructField("zone_id", T.IntegerType()),
                               T.StructField("cluster", T.IntegerType()),
                               T.StructField("cluster_name", T.StringType())])


@dataclass(frozen=True)
class Layout:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_trips(self): return self._p("bronze", "trips")
    @property
    def silver_trips(self): return self._p("silver", "trips")
    @property
    def silver_weather(self): return self._p("silver", "weather")
    @property
    def quarantine_weather(self): return self._p("quarantine", "weather")
    @property
    def zones(self): return self._p("silver", "zones")
    @property
    def marts(self): return self._p("marts")
    @property
    def segments(self): return self._p("segments")
    @property
    def zone_hourly_store(self): return self._p("store", "zone_hourly")


# -- silver -------------------------------------------------------------------

class NoCompleteZones(ValueError):
    """Too few zones have all clustering features, as in a span without snow."""


def write_silver_trips(spark: SparkSession, raw: DataFrame, path: str,
                       months=DEFAULT_MONTHS) -> int:
    """Cleans ``raw`` and replaces silver trips (partitioned by pickup month).

    The surviving row count is recorded with ``observe`` during the write,
    so the data is scanned once.
    """
    from pyspark.sql import Observation
    obs = Observation("silver_trips")
    clean = cleaning.silver_rows(raw, months)
    observed = clean.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_layer(observed, path, partition_by=("pickup_month",))
    rows = int(obs.get["rows"])
    log.info("silver trips: %d rows", rows)
    return rows


def read_silver_trips(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*cleaning.SILVER_TRIP_COLUMNS)


def write_silver_weather(spark: SparkSession, responses: DataFrame, path: str, quarantine: str,
                         months=DEFAULT_MONTHS) -> int:
    """Quarantines unusable fetches and replaces silver weather; returns its rows."""
    write_layer(weather_src.rejected_fetches(responses), quarantine)
    write_layer(weather_src.clean_weather(responses, months), path)
    return spark.read.parquet(path).count()


# -- marts --------------------------------------------------------------------

MART_ORDER = ("stg_yellow_trips", "stg_weather_hourly", "int_trips_with_weather", "int_zone_hourly",
              "dim_zone", "fct_zone_features", "fct_hourly_demand", "fct_flow_od")


def build_demand_marts(spark: SparkSession, silver_trips: DataFrame, silver_weather: DataFrame,
                       mart_root: str, months=DEFAULT_MONTHS, min_flow_trips: int = 50) -> DataFrame:
    """Publishes staging views and rebuilds the intermediate and mart tables; returns row counts.

    The trips are read twice: for the table of single trips with weather, and for the sums that
    all other tables come from.
    """
    staged = publish_view(marts.stage_trips(silver_trips), "stg_yellow_trips")
    weather = publish_view(marts.stage_weather(silver_weather), "stg_weather_hourly")
    with_weather = publish_table(spark, marts.trips_with_weather(staged, weather, months), mart_root, "int_trips_with_weather")
    sums = publish_table(spark, marts.trip_sums(staged), mart_root, SUMS)
    zone_hours = publish_table(spark, marts.attach_hour_weather(marts.zone_hours_from_sums(sums), weather, months),
                               mart_root, "int_zone_hourly")
    pairs = marts.pairs_from_sums(sums)
    tables = {
        "stg_weather_hourly": weather, "int_trips_with_weather": with_weather, "int_zone_hourly": zone_hours,
        "dim_zone": publish_table(spark, marts.zones_of_pairs(pairs), mart_root, "dim_zone"),
        "fct_zone_features": publish_table(spark, marts.zone_features(zone_hours), mart_root, "fct_zone_features"),
        "fct_hourly_demand": publish_table(spark, marts.hourly_demand(zone_hours), mart_root, "fct_hourly_demand"),
        "fct_flow_od": publish_table(spark, pairs.filter(F.col("trips") >= min_flow_trips), mart_root, "fct_flow_od"),
    }
    rows = {name: int(table.count()) for name, table in tables.items()}
    rows["stg_yellow_trips"] = int(pairs.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0])
    return spark.createDataFrame([(name, rows[name]) for name in MART_ORDER], COUNT_SCHEMA)


def mart_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The published datasets, by name."""
    return {name: spark.table(name) for name in MART_ORDER}


def run_quality_gate(spark: SparkSession, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Runs the declared checks (unique weather hours included); raises if any fails."""
    report = quality.quality_checks(tables or mart_tables(spark))
    quality.assert_checks_pass(report)
    return report


# -- segments -----------------------------------------------------------------

@dataclass
class Segmentation:
    clusters: DataFrame
    profiles: DataFrame
    scores: DataFrame
    winner: str


def segment_zones(spark: SparkSession, features: DataFrame, cols=CLUSTER_FEATURES,
                  ks=range(3, 11), n_init: int = 10, seed: int = 42, gmm_n_init: int = 1) -> Segmentation:
    """Clusters complete zone vectors: 16 candidates, best silhouette, named profiles.

    Fails with a clear error when no zone has all features.
    """
    complete = segments.complete_features(features, cols).checkpoint()
    n = complete.count()
    if n == 0:
        raise NoCompleteZones("no zone has all clustering features; nothing to segment "
                         "(a span without snow hours leaves every snow ratio NULL)")
    points = segments.standardize(complete, cols).checkpoint()
    # The two families are independent: their fits overlap on the cluster.
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=2) as pool:
        km = pool.submit(sweeps.kmeans_sweep, points, ks, n_init, seed)
        gm = pool.submit(sweeps.gmm_sweep, points, ks, seed, gmm_n_init)
        kmeans, gmm = km.result(), gm.result()
    labels = kmeans.unionByName(gmm).checkpoint()
    if labels.isEmpty():
        raise NoCompleteZones(f"no candidate model: {n} complete zones is too few for k in {list(ks)}")
    fams = labels.select("model", "k").distinct().withColumn(
        "family", F.when(F.col("model").startswith("kmeans"), F.lit("kmeans")).otherwise(F.lit("gmm")))
    scored = segments.select_model(
        fams.join(scores.score_models(points, labels, len(cols)), "model")).checkpoint()
    winner = scored.filter("selected").select("model").first()["model"]
    win_labels = labels.filter(F.col("model") == winner).select("zone_id", "cluster")
    profiles_raw = segments.cluster_profiles(complete, win_labels, cols, rounded=False)
    names = segments.name_clusters(profiles_raw, cols)
    profiles = (segments.cluster_profiles(complete, win_labels, cols, rounded=True)
                .join(names, "cluster"))
    clusters = segments.zone_clusters(win_labels, names)
    return Segmentation(clusters=clusters, profiles=profiles, scores=scored, winner=winner)


def segment_stability(spark: SparkSession, zone_hourly: DataFrame, spans: dict[str, tuple[str, ...]]) -> DataFrame:
    """Segment the zones anew for each span of months and compare every two spans' labels.

    ``spans`` maps a name to its months. The snow ratio is left out, as a span without snow has none.
    Returns the label pairs and adjusted Rand index of ``segments.label_agreement`` with ``span_a`` and ``span_b``.
    """
    cols = tuple(c for c in CLUSTER_FEATURES if c != "snow_demand_ratio")
    labels = {}
    for name, months in spans.items():
        inside = zone_hourly.filter(month_label(F.col("ts_hour")).isin(*months))
        labels[name] = segment_zones(spark, marts.zone_features(inside), cols).clusters.checkpoint()
    pairs = [segments.label_agreement(labels[a], labels[b]).select(F.lit(a).alias("span_a"), F.lit(b).alias("span_b"), "*")
             for a, b in combinations(spans, 2)]
    return reduce(DataFrame.unionByName, pairs)


def write_segments(seg: Segmentation, out_dir: str) -> DataFrame:
    """Persists zone assignments, cluster profiles and the candidate scores; returns assignments."""
    spark = seg.clusters.sparkSession
    write_layer(seg.scores, f"{out_dir}/model_scores")
    write_layer(seg.profiles, f"{out_dir}/zone_cluster_profiles")
    write_layer(seg.clusters, f"{out_dir}/zone_clusters")
    return spark.read.parquet(f"{out_dir}/zone_clusters")


def stored_segments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored zone assignments, or an empty table of the same three columns."""
    return scan_optional(spark, f"{out_dir}/zone_clusters", CLUSTER_SCHEMA)


def stored_profiles(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = f"{out_dir}/zone_cluster_profiles"
    return spark.read.parquet(path) if is_committed(spark, path) else None


# -- full refresh -------------------------------------------------------------

def refresh_all(spark: SparkSession, raw_trips: DataFrame, responses: DataFrame, raw_zones: DataFrame,
                root: str, months=DEFAULT_MONTHS) -> DataFrame:
    """Land, clean, load zones, build marts, check, segment; one row per dataset written.

    Restartable: rerun after a stop and landed months are kept while the
    later stages rebuild, giving the same datasets and counts.
    """
    lay = Layout(root)
    landed = trip_src.land_months(spark, raw_trips, lay.bronze_trips, months)
    bronze_rows = landed.agg(F.sum("rows")).first()[0] or 0
    bronze = trip_src.scan_landed_trips(spark, lay.bronze_trips, list(months))
    silver_rows = write_silver_trips(spark, bronze, lay.silver_trips, months)
    weather_rows = write_silver_weather(spark, responses, lay.silver_weather, lay.quarantine_weather, months)
    zone_src.write_zones(zone_src.load_zones(raw_zones), lay.zones)
    zone_rows = spark.read.parquet(lay.zones).count()
    counts = build_demand_marts(spark, read_silver_trips(spark, lay.silver_trips),
                                spark.read.parquet(lay.silver_weather), lay.marts, months)
    run_quality_gate(spark)
    seg = segment_zones(spark, spark.table("fct_zone_features"))
    clusters = write_segments(seg, lay.segments)
    rows = [("bronze_trips", int(bronze_rows)), ("silver_trips", silver_rows),
            ("silver_weather", int(weather_rows)), ("zones", int(zone_rows))]
    rows += [(r["table_name"], int(r["rows"])) for r in counts.collect()]
    rows.append(("zone_clusters", int(clusters.count())))
    schema = T.StructType([T.StructField("dataset", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)
