"""Landing and scanning of raw monthly trip files.

Bronze keeps one folder per delivered month, ``<root>/month=YYYY-MM``. A month counts as landed only when its
``_SUCCESS`` marker exists, so a copy left half-written by a stopped run is
rewritten on the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import DEFAULT_MONTHS
from meterline.sources.fs import create_marker, is_committed, list_subdirs
from meterline.sources.layers import write_layer

LANDING_SCHEMA = T.StructType([
    T.StructField("month", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("action", T.StringType(), False),
])


def month_folder(root: str, month: str) -> str:
    return f"{root.rstrip('/')}/month={month}"


def land_months(spark: SparkSession, raw: DataFrame, dst: str,
                months: list[str] | tuple[str, ...] = DEFAULT_MONTHS,
                overwrite: bool = False) -> DataFrame:
    """Copy each requested file month of ``raw`` into its own bronze folder.

    A month whose committed copy exists is skipped unless ``overwrite``; all
    others are written in one pass over ``raw`` (an empty month gives an empty copy) and
    then committed one by one. Returns one row per distinct requested month: month, rows of its
    landed copy, and 'landed' or 'skipped'.
    """
    asked = sorted(set(months))
    pending = [m for m in asked if overwrite or not is_committed(spark, month_folder(dst, m))]
    rows: dict[str, int] = {}
    if pending:
        landed = Observation("landed months")
        counts = [F.count_if(F.col("month") == m).alias(m) for m in pending]
        write_layer(raw.filter(F.col("file_month").isin(pending)).withColumn("month", F.col("file_month")).observe(landed, *counts),
                    dst, partition_by=("month",), dynamic=True)
        rows = {m: int(landed.get[m]) for m in pending}
        for month, n in rows.items():
            if n:
                create_marker(spark, f"{month_folder(dst, month)}/_SUCCESS")
            else:
                write_layer(spark.createDataFrame([], raw.schema), month_folder(dst, month))
    report = [(m, rows[m], "landed") if m in rows else (m, spark.read.parquet(month_folder(dst, m)).count(), "skipped")
              for m in asked]
    return spark.createDataFrame(report, LANDING_SCHEMA)


def landed_months(spark: SparkSession, root: str) -> list[str]:
    """Months whose bronze copy is committed."""
    out = []
    for name in list_subdirs(spark, root):
        if name.startswith("month=") and is_committed(spark, f"{root.rstrip('/')}/{name}"):
            out.append(name.split("=", 1)[1])
    return out


def scan_trips(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read monthly trip files that may differ in schema, aligning columns by name.

    Each path is read on its own, so a month typed BIGINT and one typed DOUBLE
    do not clash; ``unionByName`` then widens types, matches names without
    regard to case and fills columns a month lacks with NULL.
    """
    if not paths:
        raise ValueError("no trip files to scan")
    frames = [spark.read.parquet(p) for p in paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_landed_trips(spark: SparkSession, root: str,
                      months: list[str] | None = None) -> DataFrame:
    """All committed bronze months (or the given ones) as one raw trip DataFrame."""
    chosen = sorted(set(months)) if months else landed_months(spark, root)
    return scan_trips(spark, [month_folder(root, m) for m in chosen])


# Reference SQL (DuckDB) of landing the default months into an empty destination.
LAND_TRIP_MONTHS_SQL = """
WITH m AS (SELECT * FROM (VALUES ('2025-01'), ('2025-02'), ('2025-03'), ('2025-04'), ('2025-05'),
                                 ('2025-06')) AS t(month))
SELECT m.month, CAST(count(r.file_month) AS BIGINT) AS rows, 'landed' AS action
FROM m LEFT JOIN trip_records r ON r.file_month = m.month
GROUP BY m.month
"""
