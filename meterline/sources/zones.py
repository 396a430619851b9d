"""Zone polygon records: rename the keys and bring outlines to longitude/latitude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import MAX_ZONE_ID, MIN_ZONE_ID
from meterline.functions.projection import NEW_YORK_LONG_ISLAND_FTUS, LambertConic, reproject_multipolygon

ZONE_COLUMNS = ("object_id", "zone_id", "zone", "borough", "geometry")


def load_zones(raw: DataFrame, proj: LambertConic | None = NEW_YORK_LONG_ISLAND_FTUS) -> DataFrame:
    """One row per zone record (repeated ids kept) with geographic outlines.

    ``proj`` is the system the outlines are stored in; ``None`` means they are
    already longitude/latitude.
    """
    return raw.select(
        F.col("OBJECTID").cast("bigint").alias("object_id"),
        F.col("LocationID").cast("int").alias("zone_id"),
        F.col("zone"), F.col("borough"),
        reproject_multipolygon(F.col("geometry"), proj).alias("geometry"),
    )


def zone_lookup(zones: DataFrame, columns: tuple[str, ...] = ("zone", "borough")) -> DataFrame:
    """One record per valid zone id: the one with the smallest object id.

    Limited to trip-valid ids (1..265), so the lookup has a proven bound of
    265 rows and can be broadcast to trip-sized tables.
    """
    best = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("object_id"))
    return (zones.filter(F.col("zone_id").between(MIN_ZONE_ID, MAX_ZONE_ID))
            .groupBy("zone_id").agg(best.alias("_z"))
            .select("zone_id", *[F.col("_z").getField(c).alias(c) for c in columns]))


def write_zones(zones: DataFrame, path: str) -> None:
    zones.write.mode("overwrite").option("compression", "zstd").parquet(path)


GEOJSON_FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    # Kept as raw JSON text: Polygon and MultiPolygon nest their coordinates differently.
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])
_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def scan_zones_geojson(spark: SparkSession, path: str, collection: bool = False) -> DataFrame:
    """Zone records from GeoJSON: one Feature per line, or FeatureCollection files.

    Properties ``OBJECTID`` (or ``object_id``), ``LocationID`` (or ``zone_id``),
    ``zone`` and ``borough`` become the zone columns; Polygon outlines are wrapped
    as one-part MultiPolygons so every record has the same nesting.
    """
    if collection:
        fc = T.StructType([T.StructField("features", T.ArrayType(GEOJSON_FEATURE_SCHEMA))])
        feats = (spark.read.schema(fc).option("multiLine", True).json(path)
                 .select(F.explode("features").alias("f")).select("f.*"))
    else:
        feats = spark.read.schema(GEOJSON_FEATURE_SCHEMA).json(path)
    props, geom = F.col("properties"), F.col("geometry")
    coords = geom.getField("coordinates")
    multipolygon = (F.when(geom.getField("type") == "Polygon", F.array(F.from_json(coords, _POLYGON)))
                    .when(geom.getField("type") == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON)))
    return feats.select(
        F.coalesce(props["OBJECTID"], props["object_id"]).cast("bigint").alias("object_id"),
        F.coalesce(props["LocationID"], props["zone_id"]).cast("int").alias("zone_id"),
        props["zone"].alias("zone"), props["borough"].alias("borough"),
        multipolygon.alias("geometry"))
