"""Data quality queries: rule violations, gaps, revisions, late rows and feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairdays.operators.geocodes import get_all_locations
from fairdays.operators.scoring import clean_observations
from fairdays.plans import runs
from fairdays.queries.inputs import load_daily_history, load_observations
from fairdays.reports import feeds, loads, series
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Warehouse


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with no date, no city or impossible values, and list the violated rules."""
    warehouse = Warehouse.scratch(spark)
    runs.quarantine_invalid_rows(load_observations(spark, data_dir), warehouse)
    quarantined = warehouse.quarantined_rows.read()
    return quarantined.selectExpr(
        "row_id", "explode(rules) AS rule", "run_date", "city"
    )


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped by cleaning per run, with precipitation statistics."""
    return loads.cleaning_log(load_observations(spark, data_dir))


def merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inserted and updated by each run's merge, with the resulting history size."""
    return loads.merge_log(load_observations(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily runs with no data for each city, and whether its feed has stopped."""
    return loads.missed_runs(load_observations(spark, data_dir))


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each city and timestamp whose values were revised."""
    return loads.revisions(load_observations(spark, data_dir))


def rows_behind_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rows behind the watermark, which an incremental star schema load skips."""
    return loads.rows_behind_mark(load_observations(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and city-days in the raw layer per month, per year and overall."""
    return loads.approximate_coverage(load_observations(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each city's history, as candidates for a backfill."""
    return series.coverage_gaps(clean_observations(load_observations(spark, data_dir)))


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a complete daily temperature series per city, with short gaps filled."""
    return series.fill_temperature_gaps(load_daily_history(spark, data_dir))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily feed with the archive per city and measure."""
    return feeds.feed_agreement(load_observations(spark, data_dir))


def verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the feeds agree on recommending a day, before and after unit conversion."""
    return feeds.verdict_agreement(load_observations(spark, data_dir))


def label_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each of the daily feed's condition labels to its corresponding archive label."""
    return feeds.label_crosswalk(load_observations(spark, data_dir))


def forecast_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest forecasts by calendar day, in the archive's units."""
    landing = Landing(spark, data_dir)
    return feeds.forecast_calendar_days(
        landing.forecasts(), get_all_locations(landing.geocodes())
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and observed temperatures by city and lead time in days."""
    landing = Landing(spark, data_dir)
    locations = get_all_locations(landing.geocodes())
    return feeds.forecast_error_by_lead(
        landing.forecasts(), locations, landing.archive()
    )
