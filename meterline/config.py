"""Constants shared by the jobs: default months, column lists and thresholds."""

from __future__ import annotations

# The study span: the six monthly trip files of January to June 2025.
DEFAULT_MONTHS: tuple[str, ...] = (
    "2025-01", "2025-02", "2025-03", "2025-04", "2025-05", "2025-06",
)

# Valid zone ids on trips; 264 and 265 mean "unknown" but are still valid codes.
MIN_ZONE_ID = 1
MAX_ZONE_ID = 265

# Silver trip columns, in order.
SILVER_TRIP_COLUMNS: tuple[str, ...] = (
    "vendor_id", "pu_location_id", "do_location_id", "rate_code_id", "payment_type",
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "fare_amount", "tip_amount", "total_amount",
    "trip_duration_min", "pickup_hour", "pickup_dow", "avg_speed_mph", "is_weekend",
)

# Silver weather columns, in order.
SILVER_WEATHER_COLUMNS: tuple[str, ...] = (
    "timestamp", "temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh",
    "visibility_m", "weather_code", "cloud_cover_pct", "apparent_temp_c", "rain_mm",
    "wind_gust_kmh",
)

# Raw hourly weather arrays and the silver names they become.
WEATHER_RENAMES: tuple[tuple[str, str], ...] = (
    ("temperature_2m", "temperature_c"),
    ("precipitation", "precipitation_mm"),
    ("snowfall", "snowfall_cm"),
    ("wind_speed_10m", "wind_speed_kmh"),
    ("visibility", "visibility_m"),
    ("weather_code", "weather_code"),
    ("cloud_cover", "cloud_cover_pct"),
    ("apparent_temperature", "apparent_temp_c"),
    ("rain", "rain_mm"),
    ("wind_gusts_10m", "wind_gust_kmh"),
)

# Weather columns attached to each trip, in output order.
TRIP_WEATHER_COLUMNS: tuple[str, ...] = (
    "temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh", "visibility_m",
    "weather_code", "cloud_cover_pct", "apparent_temp_c", "rain_mm", "wind_gust_kmh",
    "weather_category",
)

# The 14 clustering features, in the order used by vectors, profiles and tie-breaks.
CLUSTER_FEATURES: tuple[str, ...] = (
    "total_trips", "avg_distance", "avg_duration_min", "avg_speed_mph", "avg_fare",
    "avg_tip_ratio", "share_late_night", "share_morning_rush", "share_midday",
    "share_evening_rush", "share_evening", "share_weekend", "rain_demand_ratio",
    "snow_demand_ratio",
)

# Features that are log1p-transformed before standardisation.
LOG_FEATURES: tuple[str, ...] = ("total_trips",)

# Thresholds of the zone weather ratios: an hour is wet above 1 mm, snowy above 0.1 cm.
RAIN_THRESHOLD_MM = 1.0
SNOW_THRESHOLD_CM = 0.1
