"""Test that task count scales with row count and that comparisons shuffle only keys."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from fairdays.operators import dedup, joins, scoring
from fairdays.plans import star
from fairdays.queries import catalog
from tests.builders import date_range, july, make_observation, scored, write_landing
from tests.comparison import get_physical_plan, collect_rows

DAYS = date_range(date(2025, 6, 26), 10)

# Range partition boundaries are sampled, so allow for uneven partition sizes.
ROWS_PER_RANGE = 10
MAX_ROWS_PER_TASK = 2 * ROWS_PER_RANGE


@pytest.fixture
def cities(spark):
    """Return more cities than the session has cores or shuffle partitions, including a null."""
    return [
        None,
        *(f"City {n}" for n in range(spark.sparkContext.defaultParallelism + 9)),
    ]


@pytest.fixture
def landed(tmp_path, cities):
    """Write landing tables with an observation scoring 100 for each city and date.

    A late-arriving correction lowers the temperature on the null city's first day.
    """
    keys = ((city, day) for city in cities for day in DAYS)
    rows = [make_observation(row_id, *key) for row_id, key in enumerate(keys)]
    rows.append(
        make_observation(len(rows), None, DAYS[0], avg_temp=0.0, run_date=july(15))
    )
    known_tables = ["known_cities", "known_dates", "known_conditions"]
    empty_tables = dict.fromkeys(
        ["geocode_responses", "forecast_responses", *known_tables], ()
    )
    return write_landing(tmp_path / "landed", observations=rows, **empty_tables)


@pytest.fixture
def fullest_tasks(monkeypatch):
    """Record the row count of the largest partition of each history DataFrame built."""
    max_partition_sizes = []
    original_last_scored = scoring._last_scored

    def record_max_partition_size(*args):
        history_df = original_last_scored(*args)
        counts_df = (
            history_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        max_partition_sizes.append(counts_df.agg(F.max("count")).first()[0])
        return history_df

    monkeypatch.setattr(dedup, "_ROWS_PER_RANGE", ROWS_PER_RANGE)
    monkeypatch.setattr(scoring, "_last_scored", record_max_partition_size)
    return max_partition_sizes


def test_join_reuses_repartition_shuffle(spread_spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 10)
    left_df, right_df = (
        joins.repartition_by_keys(spread_spark.range(n), ["id"], 95) for n in (95, 60)
    )
    joined_df = left_df.join(right_df, "id")
    assert re.findall(
        r"hashpartitioning\(id#\w+, (\d+)\)", get_physical_plan(joined_df)
    ) == ["10", "10"]
    assert joined_df.count() == 60


@pytest.mark.parametrize("query", ["fact_weather"])
def test_fact_and_history_writes_limit_task_size(
    spark, landed, cities, fullest_tasks, query
):
    score_counts_df = catalog()[query](spark, landed).groupBy("score").count()
    assert max(fullest_tasks) <= MAX_ROWS_PER_TASK
    assert dict(collect_rows(score_counts_df)) == {
        70: 1,
        100: len(cities) * len(DAYS) - 1,
    }


def test_history_report_limits_task_size(spark, landed, cities, fullest_tasks):
    summary = catalog()["history_report"](spark, landed).first()
    assert max(fullest_tasks) <= MAX_ROWS_PER_TASK
    assert (summary.row_count, summary.min_score) == (len(cities) * len(DAYS), 70)


def test_indicator_refresh_star_load_limits_task_size(
    spark, landed, cities, fullest_tasks
):
    monthly_df = catalog()["indicator_refresh"](spark, landed).select(
        "days", "mean_score"
    )
    assert max(fullest_tasks) <= MAX_ROWS_PER_TASK
    assert collect_rows(monthly_df) == [(5, 100.0)] * 2 * (len(cities) - 1)


def test_late_data_refresh_initial_load_limits_task_size(
    spark, landed, cities, fullest_tasks
):
    counts_df = (
        catalog()["late_data_refresh"](spark, landed)
        .groupBy("refreshed", "score")
        .count()
    )
    assert max(fullest_tasks) <= MAX_ROWS_PER_TASK
    rows_per_month = 5 * len(cities)
    assert sorted(collect_rows(counts_df)) == [
        (False, 100, rows_per_month),
        (True, 70, 1),
        (True, 100, rows_per_month - 1),
    ]


def test_load_into_empty_star_schema_limits_task_size(
    spark, landed, cities, fullest_tasks
):
    facts_df = catalog()["load_star"](spark, landed)
    assert max(fullest_tasks) <= MAX_ROWS_PER_TASK
    assert facts_df.count() == len(cities) * len(DAYS)
    assert collect_rows(facts_df.filter("score < 100").select("city", "date_id")) == [
        (None, 1)
    ]


def test_first_incremental_load_limits_task_size(spark, landed, cities, fullest_tasks):
    facts_df = catalog()["load_star_incremental"](spark, landed).select(
        "load_no", "score"
    )
    assert fullest_tasks[0] <= MAX_ROWS_PER_TASK
    assert collect_rows(facts_df) == [(1, 100)] * len(cities) * len(DAYS)
