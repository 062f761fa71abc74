"""Streaming jobs, each backfilled from the landing tables in several batches with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairdays.queries.inputs import load_observations
from fairdays.queries.star import FACT_VALUE_COLUMNS, NATURAL_KEYS
from fairdays.runtime import new_scratch_path
from fairdays.schemas import FACT_IDS, RAW, SCORED
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Warehouse
from fairdays.streaming import loaders, monitors
from fairdays.streaming.backfill import backfill
from fairdays.streaming.base import StreamJob


def stream_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw observations into the history as they arrive."""
    job = loaders.HistoryStream(Warehouse.scratch(spark))
    history = _run_backfill(job, load_observations(spark, data_dir))
    return history.selectExpr("row_id", *SCORED.names)


def stream_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily CSV files into the history as they arrive."""
    job = loaders.DailyFileStream(Warehouse.scratch(spark))
    history = _run_backfill(job, Landing(spark, data_dir).daily_files())
    return history.selectExpr("source AS path", *SCORED.names)


def stream_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up forecast responses into raw observations as they arrive."""
    landing = Landing(spark, data_dir)
    job = loaders.ForecastStream(Warehouse.scratch(spark), landing)
    raw = _run_backfill(job, landing.forecasts())
    return raw.selectExpr("row_id AS response_id", "run_date", *RAW.names)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected observations into the star schema as they arrive."""
    job = loaders.StarStream(Warehouse.scratch(spark))
    facts = _run_backfill(job, load_observations(spark, data_dir))
    return facts.selectExpr(*FACT_IDS.names, *NATURAL_KEYS, *FACT_VALUE_COLUMNS)


def stream_best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the share of recommended days per city and month."""
    job = monitors.BestMonthsStream(Warehouse.scratch(spark))
    return _run_backfill(job, load_observations(spark, data_dir))


def stream_city_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table with each city's latest weather and previous score."""
    job = monitors.CityStatusStream(Warehouse.scratch(spark))
    return _run_backfill(job, load_observations(spark, data_dir))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forecast feed's responses and failures per hour."""
    job = monitors.FetchHealthStream(Warehouse.scratch(spark))
    return _run_backfill(job, Landing(spark, data_dir).forecasts())


def _run_backfill(job: StreamJob, source_df: DataFrame) -> DataFrame:
    backfill(job, source_df, inbox=new_scratch_path(source_df.sparkSession, "inbox"))
    return job.result()
