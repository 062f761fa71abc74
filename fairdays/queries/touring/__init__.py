"""Queries for travel between neighbouring cities."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fairdays.operators.geocodes import get_latest_locations
from fairdays.operators.scoring import build_daily_history, filter_by_date_ranges
from fairdays.queries.inputs import load_history, load_observations
from fairdays.reports import touring
from fairdays.sources.landing import Landing

TOUR_START = date(2025, 7, 12)
TOUR_DAYS = 7


def nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city and month, find a city within 50 km where good weather is more likely."""
    return touring.nearby_alternatives(
        load_history(spark, data_dir), _places(spark, data_dir)
    )


def touring_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities connected by hops of up to 30 km, with each area's share of recommended days."""
    return touring.touring_areas(
        load_history(spark, data_dir), _places(spark, data_dir)
    )


def touring_route(
    spark: SparkSession, data_dir: str, start_date: date = TOUR_START
) -> DataFrame:
    """Find the seven-day route with the best weather from each city, in hops of up to 50 km."""
    date_range = start_date, start_date + timedelta(days=TOUR_DAYS - 1)
    daily_history = build_daily_history(
        filter_by_date_ranges(load_observations(spark, data_dir), date_range)
    )
    return touring.touring_route(
        daily_history, _places(spark, data_dir), start_date, TOUR_DAYS
    )


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_locations(Landing(spark, data_dir).geocodes())
