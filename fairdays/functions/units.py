"""Unit conversions between the daily feed and the archive, and plausibility checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Daily rows report wind in m/s and rain over a three-day forecast; the archive uses km/h and one day.
KMH_PER_MS = 3.6
FORECAST_DAYS = 3

# Air temperatures outside this range, in °C, have never been measured on Earth.
COLDEST_POSSIBLE, HOTTEST_POSSIBLE = -90.0, 60.0


def is_daily() -> Column:
    """Return whether a row came from a daily run rather than the archive."""
    return col("run_date").isNotNull()


def convert_units(wind_factor: float, rain_hours: int) -> dict[str, Column]:
    """Return wind and precipitation in the target units, plus columns that record those units.

    Each row is converted from its own recorded units, so the conversion is idempotent.
    """
    source_wind_factor = coalesce(
        "wind_factor", when(is_daily(), 1.0).otherwise(KMH_PER_MS)
    )
    source_rain_hours = coalesce(
        "rain_hours", when(is_daily(), 24 * FORECAST_DAYS).otherwise(24)
    )
    return {
        "wind_speed": col("wind_speed") * (wind_factor / source_wind_factor),
        "precipitation": col("precipitation") / (source_rain_hours / rain_hours),
        "wind_factor": lit(float(wind_factor)),
        "rain_hours": lit(rain_hours),
    }


def wind_in_kmh() -> Column:
    """Return wind speed in km/h, regardless of the source feed."""
    return convert_units(KMH_PER_MS, 24)["wind_speed"]


def rain_per_day() -> Column:
    """Return precipitation per day, regardless of the source feed."""
    return convert_units(KMH_PER_MS, 24)["precipitation"]


def is_plausible_temp(temp: Column) -> Column:
    """Return whether a temperature is within the plausible range; null for null input."""
    return temp.between(COLDEST_POSSIBLE, HOTTEST_POSSIBLE)
