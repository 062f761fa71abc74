"""Scheduler entry points: daily run, catch-up, recalibration and full rebuild."""

from __future__ import annotations

import logging
from datetime import date, datetime
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fairdays.functions.units import convert_units, is_daily
from fairdays.operators.scoring import score
from fairdays.plans import archive, history, runs, star
from fairdays.plans.runs import RunReport
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Feed, Warehouse

log = logging.getLogger(__name__)


class Step(IntEnum):
    """The write steps after which a daily run can be stopped."""

    HISTORY = 1
    FACTS = 2
    MARK = 3


def run_daily(
    landing: Landing, warehouse: Warehouse, run_date: date, stop_after: Step = Step.MARK
) -> RunReport:
    """Load one run's landed forecasts into the history and the star schema.

    A run is idempotent and keeps no state outside the warehouse, so an interrupted run can simply
    be retried. If there is no valid response, the run fails, records the rejected responses and
    leaves all weather tables unchanged.
    """
    report = _merge_landed_runs(landing, warehouse, [run_date])
    if report.succeeded and stop_after >= Step.FACTS:
        watermark = star.load_star(warehouse, save_mark=stop_after >= Step.MARK).mark
        if watermark and run_date < watermark:
            log.warning(
                "The run of %s lies behind the mark %s; refresh its facts",
                run_date,
                watermark,
            )
    return report


def catch_up(landing: Landing, warehouse: Warehouse) -> RunReport:
    """Load all landed runs into the history in a single merge."""
    return _merge_landed_runs(landing, warehouse, None)


def recalibrate(landing: Landing, warehouse: Warehouse, run_date: date) -> RunReport:
    """Migrate a populated warehouse to the options it was opened with.

    Processes ``run_date`` with the new options, converts earlier daily rows to the new units, and
    rescores the history and facts. Archive measures and all ids are unchanged. Rows record their
    units, so a rerun never converts twice. The options become the default for later jobs.
    """
    rollup = warehouse.options.rollup
    rules = warehouse.options.rules

    def convert_and_rescore(df: DataFrame) -> DataFrame:
        converted_cols = {
            name: when(is_daily(), value).otherwise(col(name))
            for name, value in convert_units(
                rollup.wind_factor, rollup.rain_hours
            ).items()
        }
        return score(df.withColumns(converted_cols), rules)

    warehouse.save_options()
    report = _merge_landed_runs(landing, warehouse, [run_date])
    warehouse.history.recover()
    if warehouse.history.exists():
        warehouse.history.unshuffled().update(convert_and_rescore)
        summary = history.summarise(warehouse)
        star.reload_facts(warehouse, warehouse.history.partitions())
        star.check_fact_count(warehouse, summary.rows)
        if summary.last_observed:
            star.advance_watermark(warehouse, summary.last_observed.date())
    return report


def rebuild(
    landing: Landing,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    keep_forecasts: bool = False,
) -> RunReport:
    """Rebuild the history and the star schema from only the archive and the daily files.

    With ``keep_forecasts``, forecast runs are also rescored from their stored raw rows and
    included. Nothing is deleted until all sources have been read.
    """
    archive.write_scored_archive(landing.archive(), warehouse, as_of)
    report = runs.clean_daily_files(landing.daily_files(), warehouse)
    daily = warehouse.scored_runs.read(report.succeeded, [Feed.FILES])
    if keep_forecasts:
        runs.score_raw_runs(warehouse, warehouse.raw_runs.partitions())
        daily = daily.unionByName(warehouse.scored_runs.read(feeds=[Feed.FORECASTS]))

    star.truncate_star_schema(warehouse)
    summary = history.bootstrap(warehouse, daily)
    star.load_star(warehouse)
    star.check_fact_count(warehouse, summary.rows)
    return report


def _merge_landed_runs(
    landing: Landing, warehouse: Warehouse, run_dates: list[date] | None
) -> RunReport:
    responses = landing.forecasts(run_dates)
    report = runs.extract_forecasts(
        landing.geocodes(), responses, warehouse, run_dates or ()
    )
    if report.succeeded:
        runs.score_raw_runs(warehouse, report.succeeded)
        history.merge_runs(warehouse, report.succeeded, [Feed.FORECASTS])
    return report
