"""Queries that ingest landed archives, files and responses as raw and scored observations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fairdays.operators import forecasts, geocodes
from fairdays.operators.archive import infer_column_types
from fairdays.plans import archive, runs
from fairdays.queries.inputs import AS_OF, load_observations
from fairdays.runtime import new_scratch_path
from fairdays.schemas import RAW, SCORED
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Warehouse


def consolidate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive downloads by column name into one CSV archive."""
    lines = Landing(spark, data_dir).archive_lines()
    return archive.consolidate_downloads(lines, new_scratch_path(spark, "archive"))


def shard_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive download's columns and inferred types, to detect schema drift."""
    return infer_column_types(Landing(spark, data_dir).archive_lines())


def conform_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Conform the archive to the daily feed's raw schema and write it."""
    warehouse = Warehouse.scratch(spark)
    archive.write_raw_archive(Landing(spark, data_dir).archive(), warehouse, as_of)
    return warehouse.raw_archive.read().selectExpr("row_id AS line_no", *RAW.names)


def init_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Convert, clean, score and write the archive."""
    warehouse = Warehouse.scratch(spark)
    archive.write_scored_archive(Landing(spark, data_dir).archive(), warehouse, as_of)
    return warehouse.scored_archive.read().selectExpr(
        "row_id AS line_no", *SCORED.names
    )


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest coordinates, with counts of failed lookups and location changes."""
    return geocodes.summarize_lookups(Landing(spark, data_dir).geocodes())


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the forecast responses into one row per three-hour interval."""
    responses = forecasts.parse_distinct_responses(Landing(spark, data_dir).forecasts())
    weather_columns = [
        "temp",
        "humidity",
        "wind_speed",
        "rain",
        "visibility",
        "description",
    ]
    return forecasts.explode_intervals(responses).select(
        "response_id",
        "position",
        "lat",
        "lon",
        "run_date",
        "forecast_at",
        *weather_columns,
    )


def forecast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine forecast responses that yield no observation, with the rejection reason."""
    landing = Landing(spark, data_dir)
    quarantine = Warehouse.scratch(spark).rejected_forecasts
    validated = forecasts.validate_and_roll_up(
        landing.forecasts(), geocodes.get_all_locations(landing.geocodes())
    )
    quarantine.overwrite(forecasts.get_rejected_responses(validated))
    return quarantine.read().select("response_id", "lat", "lon", "run_date", "reason")


def rollup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one raw observation per city and run, rolled up from its latest valid forecast."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    runs.extract_forecasts(landing.geocodes(), landing.forecasts(), warehouse)
    return warehouse.raw_runs.read().selectExpr("run_date", *RAW.names)


def score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score the raw observations, and write archive and daily rows to separate tables."""
    warehouse = Warehouse.scratch(spark)
    runs.score_observations(load_observations(spark, data_dir), warehouse)
    scored = warehouse.scored_archive.read().unionByName(warehouse.scored_runs.read())
    return scored.selectExpr("row_id", *SCORED.names)


def clean_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rows of all valid daily files, and write them by run."""
    warehouse = Warehouse.scratch(spark)
    runs.clean_daily_files(Landing(spark, data_dir).daily_files(), warehouse)
    return warehouse.scored_runs.read().selectExpr(
        "source AS path", "int(row_id) AS row_no", "run_date", *SCORED.names
    )
