"""Loaders for the derived tables that many queries use as input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fairdays.operators.scoring import build_daily_history, build_history
from fairdays.sources.landing import Landing

# Extraction timestamp assigned to archive rows, fixed so that query results are reproducible.
AS_OF = datetime(2025, 8, 1, 6)


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw observations, including duplicates and invalid rows."""
    return Landing(spark, data_dir).observations()


def load_history(
    spark: SparkSession, data_dir: str, in_time_order: bool = False
) -> DataFrame:
    """Load the latest observation for each city and timestamp, with its score."""
    return build_history(
        load_observations(spark, data_dir), in_time_order=in_time_order
    )


def load_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest observation for each non-null city and date, with its score."""
    return build_daily_history(load_observations(spark, data_dir))
