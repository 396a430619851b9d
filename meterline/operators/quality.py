"""Declared data-quality checks: not-null and uniqueness, as one report.

Not-null checks for a table run in one aggregation; a uniqueness check is a
partial-then-final count per value, so a hot value is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, column, check) in report order.
DECLARED_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("dim_zone", "zone_id", "not_null"),
    ("dim_zone", "zone_id", "unique"),
    ("fct_zone_features", "zone_id", "not_null"),
    ("fct_zone_features", "zone_id", "unique"),
    ("fct_zone_features", "total_trips", "not_null"),
    ("fct_zone_features", "avg_fare", "not_null"),
    ("fct_hourly_demand", "ts_hour", "not_null"),
    ("fct_hourly_demand", "ts_hour", "unique"),
    ("fct_hourly_demand", "trips", "not_null"),
    ("fct_flow_od", "origin_zone_id", "not_null"),
    ("fct_flow_od", "destination_zone_id", "not_null"),
    ("stg_weather_hourly", "weather_ts", "unique"),
)


class QualityCheckError(RuntimeError):
    """Raised when any declared check fails."""


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One row per column: the number of NULL rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit("not_null").alias("check_name"), F.col(c).cast("bigint").alias("failures"))
        for c in cols])))


def check_unique(df: DataFrame, table: str, col: str) -> DataFrame:
    """One row: the number of distinct non-NULL values occurring more than once."""
    dup = (df.filter(F.col(col).isNotNull()).groupBy(col).count()
           .agg(F.count_if(F.col("count") > 1).cast("bigint").alias("failures")))
    return dup.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                      F.lit("unique").alias("check_name"), "failures")


def quality_checks(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Runs the checks over named tables; one row per check with failures and passed."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, col, check in checks:
        if check == "not_null":
            by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        parts.append(check_not_null(tables[table], table, cols))
    for table, col, check in checks:
        if check == "unique":
            parts.append(check_unique(tables[table], table, col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def assert_checks_pass(report: DataFrame) -> DataFrame:
    """Raises ``QualityCheckError`` listing the failed checks; returns the collected report."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check_name']}({r['table_name']}.{r['column_name']})={r['failures']}"
                           for r in failed)
        raise QualityCheckError(f"quality checks failed: {detail}")
    return report
