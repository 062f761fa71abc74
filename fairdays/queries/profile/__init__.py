"""Queries that profile the archive before processing and validate the history afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairdays.operators.scoring import clean_observations, build_history
from fairdays.plans import reporting
from fairdays.queries.inputs import load_history, load_observations
from fairdays.reports import archive, profile
from fairdays.runtime import staged
from fairdays.schemas import HISTORY_KEY, MEASURES, SCORED
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Warehouse


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's profiling reports, and return its size and date range."""
    archive_df = Landing(spark, data_dir).archive()
    return reporting.write_archive_reports(archive_df, Warehouse.scratch(spark))[
        "summary"
    ]


def archive_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the archive."""
    return archive.preview(Landing(spark, data_dir).archive())


def archive_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's rows and distinct days per city, ranked by row count."""
    return archive.city_counts(Landing(spark, data_dir).archive())


def archive_null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the missing values in each archive row."""
    return archive.null_mask(Landing(spark, data_dir).archive())


def city_temperature_series(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return the archive's temperature time series for one city or for all cities."""
    return archive.temperature_series(Landing(spark, data_dir).archive(), city)


def condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each full condition label in the archive."""
    return archive.condition_shares(Landing(spark, data_dir).archive())


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history's profile and travel reports, and return its size and ranges."""
    with staged(_load_published_history(spark, data_dir)) as history:
        return reporting.write_history_reports(history, Warehouse.scratch(spark))[
            "summary"
        ]


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest rows of the history."""
    preview_columns = [*HISTORY_KEY, *MEASURES.names, "conditions", "score"]
    candidates = profile.filter_earliest_timestamps(
        clean_observations(load_observations(spark, data_dir))
    )
    return profile.preview(build_history(candidates).selectExpr(*preview_columns))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each history column."""
    return profile.null_counts(_load_published_history(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for the history's numeric columns."""
    return profile.describe_numeric(_load_published_history(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of the history's string columns."""
    return profile.describe_categorical(_load_published_history(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the four scored measures per city."""
    return profile.approximate_quartiles(load_history(spark, data_dir))


def monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and precipitation per calendar month."""
    return profile.monthly_climate(load_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of temperature, precipitation, wind and score."""
    return profile.correlation_matrix(load_history(spark, data_dir))


def season_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature box plot statistics per season: quartiles, whiskers and outliers."""
    return profile.season_box_stats(load_history(spark, data_dir))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent conditions, with each one's share among those five."""
    return profile.top_conditions(load_history(spark, data_dir))


def wind_visibility_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points of wind against visibility by season."""
    return profile.wind_visibility_points(load_history(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 wind and visibility points per season."""
    return profile.scatter_sample(load_history(spark, data_dir))


def _load_published_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir, in_time_order=True).selectExpr(*SCORED.names)
