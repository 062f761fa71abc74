"""Test physical plan properties that affect scalability."""

from __future__ import annotations

import re
from datetime import date

import pytest

from fairdays import Landing, Warehouse
from fairdays.operators import forecasts
from fairdays.operators.geocodes import get_all_locations
from fairdays.operators.joins import lookup
from fairdays.operators.scoring import clean_observations, score, with_period
from fairdays.plans.star import load_star
from fairdays.queries import catalog, profile, quality, touring, travel
from tests.builders import july, make_observation, scored
from tests.comparison import get_physical_plan


def test_scoring_avoids_shuffle_and_parses_timestamps_once(spark, sample_dir):
    plan = get_physical_plan(
        score(clean_observations(Landing(spark, sample_dir).observations()))
    )
    assert "Exchange" not in plan and plan.count("RLIKE(observed_at") == 1


def test_deduplicates_before_shuffle_and_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(travel.best_months(spark, sample_dir))
    assert "row_number(), 1, Partial" in plan
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    measures = {"avg_temp", "precipitation", "wind_speed", "visibility"}
    assert scanned_columns == {"row_id", "city", "observed_at", *measures}
    shuffled_columns = re.findall(
        r"(\w+)#", re.search(r"\) Exchange\nInput .*", plan)[0]
    )
    assert set(shuffled_columns) == {"row_id", "city", "observed_at", "_flags"}


def test_daily_run_pushes_down_run_date_and_parses_payloads_once(spark, sample_dir):
    landing = Landing(spark, sample_dir)
    validated_df = forecasts.validate_and_roll_up(
        landing.forecasts([july(19)]), get_all_locations(landing.geocodes())
    )
    plan = get_physical_plan(forecasts.get_rejected_responses(validated_df))
    assert "EqualTo(run_date,2025-07-19)" in plan and plan.count("from_json") == 1


def test_history_from_prunes_partitions_and_pushes_down_day_filter(spark, warehouse):
    days = [date(2024, 11, 30), date(2024, 12, 9), date(2024, 12, 10), date(2025, 1, 1)]
    rows = (make_observation(n, "Avel", day) for n, day in enumerate(days))
    warehouse.history.overwrite(with_period(scored(spark, *rows)))

    recent_df = warehouse.history_from(days[2])
    assert {row.row_id for row in recent_df.collect()} == {2, 3}
    assert len(
        recent_df.inputFiles()
    ) == 2 and "GreaterThanOrEqual(day,10)" in get_physical_plan(recent_df)


def test_reports_push_down_date_range_filters(spark, sample_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(travel.compare_years(session, sample_dir))
    assert "GreaterThanOrEqual(observed_at,2025-01-01)" in plan

    monkeypatch.setattr(
        "fairdays.reports.touring.touring_route", lambda days_df, *_: days_df
    )
    plan = get_physical_plan(touring.touring_route(session, sample_dir))
    assert "GreaterThanOrEqual(observed_at,2025-07-12)" in plan


def test_scatter_sample_applies_partial_limit_before_its_only_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(profile.scatter_sample(spark, sample_dir))
    assert "row_number(), 1000, Partial" in plan and plan.count(") Exchange") == 2


def test_lookup_is_broadcast_within_threshold_and_salted_otherwise(spark, spread_spark):
    broadcast_plan, salted_plan = (
        get_physical_plan(
            lookup(session.range(9), session.range(3), ["id"], spread_by=["id"])
        )
        for session in (spark, spread_spark)
    )
    assert "BroadcastHashJoin" in broadcast_plan and "_salt" not in broadcast_plan
    assert "Broadcast" not in salted_plan and "_salt" in salted_plan


def test_dimensions_are_broadcast_only_within_threshold(spark, spread_spark, warehouse):
    load_star(warehouse, scored(spark, make_observation(1, "Avel", july(1))))
    assert "SortMergeJoin" not in get_physical_plan(warehouse.star())
    assert "Broadcast" not in get_physical_plan(
        Warehouse(spread_spark, warehouse.root).star()
    )


@pytest.mark.parametrize(
    "area", [travel, profile, quality], ids=lambda module: module.__name__
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_dir, area):
    for name, query in catalog().items():
        if query.__module__ == area.__name__:
            plan = get_physical_plan(query(spark, awkward_dir))
            assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan), name
