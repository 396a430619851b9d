"""Broadcasting only behind a size bound.

A side is marked for broadcast only when the caller states a proven bound on
its rows (the hours of a month span, the valid zone ids, a sample size) and
that bound times an estimated row width fits the broadcast budget. Beyond the
budget nothing is hinted, and the planner falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table a bound-checked side may have to be broadcast (bytes).
BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024


def _width(dtype: T.DataType) -> int:
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 48
    if isinstance(dtype, T.ArrayType):
        return 16 * _width(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return sum(_width(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.MapType):
        return 16 * (_width(dtype.keyType) + _width(dtype.valueType))
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    return sum(_width(f.dataType) for f in df.schema.fields) + 16


def bounded_broadcast(df: DataFrame, max_rows: int,
                      budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """``broadcast(df)`` if ``max_rows`` rows fit the budget, else ``df`` unhinted."""
    if max_rows * estimated_row_bytes(df) <= budget_bytes:
        return F.broadcast(df)
    return df
