"""Queries that build, update and publish the history, including end-to-end daily runs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fairdays.operators.forecasts import FORECAST_SOURCE
from fairdays.operators.joins import null_safe_join
from fairdays.operators.scoring import build_history, with_period
from fairdays.options import DailyOptions
from fairdays.plans import archive, daily, reporting, runs, star
from fairdays.queries.inputs import AS_OF, load_history, load_observations
from fairdays.runtime import checkpoint, run_concurrently, new_scratch_path, stage
from fairdays.schemas import COMFORT, HISTORY_KEY, MEASURES, SCORED
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Warehouse

RUN_DATE = date(2025, 7, 19)

# Roll up exactly 24 hours, convert to the archive's units, and lower the maximum temperature.
RECALIBRATED_OPTIONS = DailyOptions().changed(
    max_intervals=8, wind_factor=3.6, warmest=28.0
)

_FACT_COLUMNS = [*HISTORY_KEY, "conditions", *MEASURES.names, *COMFORT.names]


def daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed forecast runs into the stored history in one batch after an outage."""
    landing = Landing(spark, data_dir)
    warehouse = _build_history_warehouse(landing)
    daily.catch_up(landing, warehouse)
    return warehouse.history.read().selectExpr(
        *SCORED.names, f"IF(source = '{FORECAST_SOURCE}', run_date, NULL) AS from_run"
    )


def backfill_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill a populated warehouse from an archive download and report the action per fact."""
    landing = Landing(spark, data_dir)
    warehouse = _build_star_warehouse(landing)
    archive_df = landing.archive()
    actions = archive.preview_backfill(archive_df, warehouse)
    archive.backfill(archive_df, warehouse, as_of)
    facts = warehouse.star().select(*_FACT_COLUMNS)
    return null_safe_join(facts, actions, HISTORY_KEY, "left").fillna(
        {"action": "kept"}
    )


def recalibrate_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    options: DailyOptions = RECALIBRATED_OPTIONS,
) -> DataFrame:
    """Rescore a warehouse with new units and thresholds, and return facts with their old scores."""
    landing = Landing(spark, data_dir)
    warehouse = _build_star_warehouse(landing)
    old_scores = stage(
        warehouse.history.read().selectExpr(*HISTORY_KEY, "score AS old_score")
    )
    daily.recalibrate(landing, Warehouse(spark, warehouse.root, options), run_date)

    source_expr = f"IF(source = '{FORECAST_SOURCE}', 'run', 'converted') AS source"
    daily_rows = warehouse.history.read().filter("run_date IS NOT NULL")
    facts = warehouse.star().select(*_FACT_COLUMNS)
    # Force a sort-merge join: both right-hand tables grow with the history, but compress so well
    # that Spark would broadcast them.
    for right_df in (daily_rows.selectExpr(*HISTORY_KEY, source_expr), old_scores):
        facts = null_safe_join(facts, right_df.hint("merge"), HISTORY_KEY, "left")
    return facts.fillna({"source": "archive"})


def dashboard_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the dashboard reports after a daily run, and join their key metrics by month."""
    landing = Landing(spark, data_dir)
    warehouse = _build_star_warehouse(landing)
    daily.run_daily(landing, warehouse, run_date)
    reports = reporting.refresh_dashboard(warehouse)

    overview = reports["city_overview"].selectExpr(
        "city", "days AS city_days", "last_observed", "mean_temp", "usual_condition"
    )
    counts = reports["comfort_day_counts"].select(
        "city", "calm_dry_days", "ideal_temp_days"
    )
    changes = reports["compare_years"].select(
        "city", "month", "ideal_rate_change", "calm_dry_rate_change", "score_change"
    )
    yearly = changes.filter("month = 0").selectExpr(
        "city", "score_change AS year_score_change"
    )
    return (
        reports["monthly_score"]
        .join(overview, "city")
        .join(counts, "city")
        .join(changes, ["city", "month"], "left")
        .join(yearly, "city", "left")
    )


def _write_history(raw: DataFrame, warehouse: Warehouse) -> None:
    warehouse.history.unshuffled().overwrite(
        with_period(build_history(raw, in_time_order=True))
    )


def _build_history_warehouse(landing: Landing) -> Warehouse:
    warehouse = Warehouse.scratch(landing.spark)
    _write_history(landing.observations(), warehouse)
    return warehouse


def _build_star_warehouse(landing: Landing) -> Warehouse:
    warehouse = _build_history_warehouse(landing)
    star.load_star(warehouse)
    return warehouse
