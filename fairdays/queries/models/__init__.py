"""Queries that fit models for climate types, trends, outlooks and data corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairdays.models import (
    breaks,
    climate_types,
    conditions,
    feed_bias,
    outlook,
    temperature,
)
from fairdays.models.faulty_readings import score_readings
from fairdays.operators.scoring import build_daily_history
from fairdays.queries.inputs import load_daily_history, load_history, load_observations
from fairdays.runtime import stage
from fairdays.sources.landing import Landing

# Models are trained on rows before these dates; later rows are held out for evaluation.
HOLD_OUT_FROM = date(2025, 1, 1)
OVERLAP_HOLD_OUT_FROM = date(2025, 6, 15)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days more than three standard deviations from their city's monthly normal."""
    return temperature.temperature_anomalies(load_history(spark, data_dir))


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's seasonally adjusted temperature trend per decade."""
    return temperature.warming_trend(load_history(spark, data_dir))


def seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve per city, which gives the expected value for any date."""
    return temperature.seasonal_curve(load_history(spark, data_dir))


def similar_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, find the five cities with the most similar annual temperature profile."""
    profiles = climate_types.build_temperature_profiles(load_history(spark, data_dir))
    return climate_types.find_similar_climates(profiles)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into four climate types."""
    profiles = climate_types.build_temperature_profiles(load_history(spark, data_dir))
    return climate_types.cluster_climates(profiles)


def score_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a recommended day one to seven days ahead, by today's score."""
    return outlook.score_outlook(load_daily_history(spark, data_dir))


def next_day_model(
    spark: SparkSession, data_dir: str, train_before: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the probability that a day is recommended, from the weather up to the day before."""
    return outlook.predict_next_day_probabilities(
        load_daily_history(spark, data_dir), train_before
    )


def forecast_bias_model(
    spark: SparkSession, data_dir: str, train_before: date = OVERLAP_HOLD_OUT_FROM
) -> DataFrame:
    """Correct the daily feed's temperature bias relative to the archive."""
    return feed_bias.correct_temperature_bias(
        load_observations(spark, data_dir), train_before
    )


def impute_conditions(
    spark: SparkSession, data_dir: str, train_before: date = HOLD_OUT_FROM
) -> DataFrame:
    """Impute missing condition labels for archive days from their measures."""
    return conditions.impute_conditions(
        load_observations(spark, data_dir), train_before
    )


def faulty_readings_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations flagged for review because their measures are jointly implausible."""
    return (
        score_readings(load_observations(spark, data_dir))
        .filter("suspect")
        .drop("suspect")
    )


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each city's series, with the adjustments that correct them."""
    return breaks.detect_series_breaks(load_daily_history(spark, data_dir))


def comparable_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's yearly means, both as observed and adjusted for change points."""
    daily_history = stage(load_daily_history(spark, data_dir))
    return breaks.homogenise_yearly_means(
        daily_history, breaks.detect_series_breaks(daily_history)
    )


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in long-term station series, e.g. from a relocation or a new sensor."""
    return breaks.detect_series_breaks(
        build_daily_history(Landing(spark, data_dir).station_observations())
    )
