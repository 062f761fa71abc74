"""Jobs that write sets of reports to the warehouse's ``reports`` directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from fairdays import schemas
from fairdays.operators.star import CITY, DATE
from fairdays.reports import archive, profile, travel
from fairdays.runtime import run_concurrently
from fairdays.sources.warehouse import Warehouse

Report = Callable[[DataFrame], DataFrame]

ARCHIVE_REPORTS: Mapping[str, Report] = {
    "summary": archive.summary,
    "column_types": archive.column_types,
    "city_counts": archive.city_counts,
    "missing_values": archive.missing_values,
    "temperature_series": archive.temperature_series,
    "condition_shares": archive.condition_shares,
}
HISTORY_REPORTS: Mapping[str, Report] = {
    "summary": profile.summary,
    "null_counts": profile.null_counts,
    "describe_numeric": profile.describe_numeric,
    "describe_categorical": profile.describe_categorical,
    "season_box_stats": profile.season_box_stats,
    "correlation_matrix": profile.correlation_matrix,
    "monthly_climate": profile.monthly_climate,
    "top_conditions": profile.top_conditions,
    "recommended_days": travel.recommended_days,
    "best_months": travel.best_months,
}


def write_archive_reports(
    archive_df: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write the exploratory reports for the unprocessed archive, and return them by name."""
    return _write_reports(ARCHIVE_REPORTS, archive_df, warehouse, "archive")


def write_history_reports(
    history: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write the history's profile and travel reports, and return them by name.

    Each report runs its own column-pruned scan, so ``history`` should be a materialised table.
    """
    return _write_reports(
        HISTORY_REPORTS, history.select(*schemas.SCORED.names), warehouse, "history"
    )


def refresh_indicators(warehouse: Warehouse) -> DataFrame:
    """Recompute the monthly comfort indicators for the display pages from the star schema."""
    indicators = travel.monthly_indicators(warehouse.star(CITY, DATE))
    return warehouse.save_report("monthly_indicators", indicators)


def refresh_dashboard(
    warehouse: Warehouse, years: tuple[int, int] = travel.COMPARED_YEARS
) -> dict[str, DataFrame]:
    """Recompute the four dashboard reports from only the star schema, and return them by name."""
    reports = {
        "city_overview": travel.city_overview,
        "comfort_day_counts": travel.comfort_day_counts,
        "monthly_score": travel.monthly_score,
        # Filter on the partition column so that partitions for other years are pruned.
        "compare_years": lambda facts: travel.compare_years(
            facts.filter(year("period").isin(*years)), *years
        ),
    }
    return _write_reports(reports, warehouse.star(), warehouse, "dashboard")


def _write_reports(
    reports: Mapping[str, Report], df: DataFrame, warehouse: Warehouse, subdir: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return warehouse.save_report(f"{subdir}/{name}", reports[name](df))

    results = run_concurrently(
        warehouse.spark, *(partial(write_report, name) for name in reports)
    )
    return dict(zip(reports, results, strict=True))
