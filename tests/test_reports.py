"""Test reports on hand-written rows with known expected results."""

from __future__ import annotations

from datetime import date

from fairdays import schemas
from fairdays.operators.scoring import build_daily_history
from fairdays.reports import archive, loads, profile, series, travel
from tests.builders import (
    NAN,
    make_archive_day,
    date_range,
    make_dataframe,
    july,
    make_observation,
    observations,
    scored,
)
from tests.comparison import assert_same_rows, collect_rows


def test_best_months_is_zero_without_recommended_days_and_null_without_rows(spark):
    june_row = make_observation(1, "Avel", date(2025, 6, 1), avg_temp=None)
    rows = [
        june_row,
        make_observation(2, "Avel", july(1)),
        make_observation(3, None, july(1)),
    ]
    matrix_df = travel.best_months(scored(spark, *rows))
    assert collect_rows(matrix_df.select("city", "m05", "m06", "m07")) == [
        ("Avel", None, 0.0, 1.0)
    ]


def test_season_can_cross_year_boundary_or_span_full_year(spark):
    recommended_weeks = {
        "Southern": {*range(1, 9), 20, *range(48, 54)},
        "January": {1, 2},
        "Tropical": set(range(1, 54)),
        "Polar": set(),
    }
    rows = [
        make_observation(
            0, city, day, avg_temp=25.0 if index // 7 + 1 in weeks else 5.0
        )
        for city, weeks in recommended_weeks.items()
        for index, day in enumerate(date_range(date(2024, 1, 1), 366))
    ]
    assert_same_rows(
        collect_rows(travel.travel_seasons(scored(spark, *rows))),
        [
            ("Southern", 48, 8, 13, 1.0),
            ("Southern", 20, 20, 1, 1.0),
            ("January", 1, 2, 2, 1.0),
            ("Tropical", 1, 52, 52, 1.0),
        ],
    )


def test_correlation_skips_incomplete_pairs_and_is_null_for_constant_column(spark):
    readings = [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (99.0, None)]
    rows = [
        make_observation(
            n, "Avel", july(n), avg_temp=temp, precipitation=rain, wind_speed=0.1
        )
        for n, (temp, rain) in enumerate(readings, start=1)
    ]
    correlation_df = profile.correlation_matrix(scored(spark, *rows)).filter(
        "variable = 'avg_temp'"
    )
    assert_same_rows(
        collect_rows(correlation_df.drop("score")), [("avg_temp", 1.0, 1.0, None)]
    )


def test_interpolates_gaps_of_up_to_three_days(spark):
    temps_by_day = {1: 10.0, 2: NAN, 5: 14.0, 10: 0.0}
    rows = [
        make_observation(day, "Avel", july(day), avg_temp=temp)
        for day, temp in temps_by_day.items()
    ]
    filled_df = series.fill_temperature_gaps(
        build_daily_history(observations(spark, rows))
    )
    temps = [row.avg_temp for row in filled_df.orderBy("observed_date").collect()]
    assert temps == [10.0, 11.0, 12.0, 13.0, 14.0, None, None, None, None, 0.0]


def test_version_can_span_multiple_slices(either_spark):
    temps = [1.0] * 150 + [2.0] + [1.0] * 49
    rows = [
        make_observation(n, None, july(1), avg_temp=temp)
        for n, temp in enumerate(temps)
    ]
    unrevised_rows = [make_observation(1000 + n, "Avel", july(1)) for n in range(100)]
    versions_df = loads.revisions(observations(either_spark, rows + unrevised_rows))
    actual = collect_rows(versions_df.select("version", "row_id", "replaced_by"))
    assert_same_rows(actual, [(1, 0, 150), (2, 150, 151), (3, 151, None)])


def test_temperature_series_filters_by_city_and_sorts_null_dates_last(spark):
    city_days = [
        ("Avel", None),
        ("Avel", july(2)),
        ("Brée", july(1)),
        ("Avel", july(1)),
    ]
    archive_df = make_dataframe(
        spark,
        schemas.ARCHIVE_DAYS,
        (make_archive_day(n, *city_day) for n, city_day in enumerate(city_days)),
    )
    positions_df = archive.temperature_series(archive_df, "Avel").select(
        "line_no", "position"
    )
    assert dict(collect_rows(positions_df)) == {3: 1, 1: 2, 0: 3}
