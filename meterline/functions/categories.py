"""Weather categories and temperature bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather code ranges (both ends included) and the category each maps to.
WEATHER_CODE_RANGES: tuple[tuple[int, int, str], ...] = (
    (0, 0, "clear"),
    (1, 3, "cloudy"),
    (45, 45, "fog"),
    (48, 48, "fog"),
    (51, 67, "rain"),
    (71, 77, "snow"),
    (80, 82, "rain_showers"),
    (85, 86, "snow_showers"),
    (95, 99, "thunderstorm"),
)
OTHER_CATEGORY = "other"

# Right-closed temperature bins (lower, upper] in degrees C, their labels and order.
TEMPERATURE_BANDS: tuple[tuple[float, float, str, int], ...] = (
    (-100.0, 0.0, "< 0°C", 1),
    (0.0, 10.0, "0–10°C", 2),
    (10.0, 20.0, "10–20°C", 3),
    (20.0, 30.0, "20–30°C", 4),
    (30.0, 100.0, "30°C +", 5),
)


def weather_category(code: Column) -> Column:
    """Category name of a WMO code; any other code, NULL included, is 'other'."""
    expr = None
    for lo, hi, name in WEATHER_CODE_RANGES:
        cond = code.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def temperature_band(temp: Column) -> Column:
    """Band label for a temperature, NULL outside (-100, 100] or for NULL."""
    expr = None
    for lo, hi, label, _ in TEMPERATURE_BANDS:
        cond = (temp > lo) & (temp <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def temperature_band_order(temp: Column) -> Column:
    """Ordinal 1..5 of the band of a temperature, NULL when it has no band."""
    expr = None
    for lo, hi, _, order in TEMPERATURE_BANDS:
        cond = (temp > lo) & (temp <= hi)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr
