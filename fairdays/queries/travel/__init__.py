"""Queries that report the best time to visit each city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairdays.operators.scoring import build_history, filter_by_date_ranges
from fairdays.queries.inputs import load_daily_history, load_history, load_observations
from fairdays.reports import series, travel


def best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: the share of recommended days by city and month."""
    return travel.best_months(load_history(spark, data_dir))


def travel_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods of the year in which at least half of a city's days are recommended."""
    return travel.travel_seasons(load_history(spark, data_dir))


def recommended_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by their number of recommended days."""
    return travel.recommended_days(load_history(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities for each calendar month."""
    return travel.top_destinations(load_history(spark, data_dir))


def city_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per city."""
    return travel.city_overview(load_history(spark, data_dir))


def comfort_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's dry, calm and ideal-temperature days."""
    return travel.comfort_day_counts(load_history(spark, data_dir))


def monthly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's months by mean score."""
    return travel.monthly_score(load_history(spark, data_dir))


def compare_years(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = travel.COMPARED_YEARS
) -> DataFrame:
    """Compute the change in each city's comfort indicators between two years."""
    date_ranges = ((date(year, 1, 1), date(year, 12, 31)) for year in years)
    raw = filter_by_date_ranges(load_observations(spark, data_dir), *date_ranges)
    return travel.compare_years(build_history(raw), *years)


def indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comfort indicators with subtotals for every combination of city, year and season."""
    return travel.indicator_totals(load_history(spark, data_dir))


def limiting_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather factors that lower each city's score in each season."""
    return travel.limiting_factors(load_history(spark, data_dir))


def score_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how recommendations change with a lower temperature threshold and corrected units."""
    return travel.score_sensitivity(load_history(spark, data_dir))


def best_travel_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which a seven-day stay in each city has had the best weather."""
    return series.best_travel_week(load_daily_history(spark, data_dir))


def recommended_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak of at least three consecutive recommended days."""
    return series.recommended_streaks(load_daily_history(spark, data_dir))


def rolling_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's score, temperature and precipitation over a trailing 30-day window."""
    return series.rolling_comfort(load_daily_history(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each city's heat waves relative to its own climate baseline."""
    return series.heat_waves(load_daily_history(spark, data_dir))
