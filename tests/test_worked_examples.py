"""Test queries against hand-computed results on small inputs with ties, nulls and boundaries."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest

from fairdays import schemas
from fairdays.plans import reporting
from fairdays.queries import catalog
from tests.builders import (
    NAN,
    make_archive_day,
    date_range,
    make_forecast_entry,
    forecast,
    make_dataframe,
    make_geocode_response,
    july,
    noon,
    make_observation,
    write_landing,
)
from tests.comparison import assert_same_rows, collect_rows


def day(city, obs_date, **overrides):
    return make_observation(0, city, obs_date, **overrides)


# Avel scores 100 and 70 in July 2020, 50 in July 2025, and 80 in both May and June 2025.
DASHBOARD_ROWS = [
    day("Avel", date(2020, 7, 1), avg_temp=99.0),
    day("Avel", date(2020, 7, 1), avg_temp=30.0, conditions="b"),
    day("Avel", date(2020, 7, 2), avg_temp=NAN, conditions="a"),
    day(
        "Avel",
        july(1),
        avg_temp=20.0,
        precipitation=5.0,
        wind_speed=20.0,
        conditions=None,
    ),
    day("Avel", date(2025, 5, 1), visibility=5.0, humidity=None, conditions=None),
    day("Avel", date(2025, 6, 1), visibility=None, humidity=70, conditions=None),
    day(None, july(1)),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the landing tables, runs a query and collects its rows.

    Observations are assigned sequential row IDs in input order.
    """

    def run_query(query_name, rows=(), **tables):
        numbered_rows = [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
        landing_dir = write_landing(tmp_path, observations=numbered_rows, **tables)
        return collect_rows(catalog()[query_name](spark, landing_dir))

    return run_query


def test_city_overview(answer):
    period = noon(date(2020, 7, 1)), noon(july(1))
    expected = ("Avel", 5, *period, 25.0, 55.0, 1.0, 12.0, 8.75, 76.0, "a")
    assert answer("city_overview", DASHBOARD_ROWS) == [expected]


def test_comfort_day_counts(answer):
    assert answer("comfort_day_counts", DASHBOARD_ROWS) == [
        ("Avel", 5, 4, 4, 4, 4, 0.8, 0.8)
    ]


def test_monthly_score(answer):
    expected = [
        ("Avel", 5, 1, 80.0, 1),
        ("Avel", 6, 1, 80.0, 1),
        ("Avel", 7, 3, 220 / 3, 3),
    ]
    assert_same_rows(answer("monthly_score", DASHBOARD_ROWS), expected)


def test_compare_years(answer):
    expected = [
        ("Avel", 0, 2, 3, 1, 3, 2, 2, 85.0, 70.0, 0.5, -1 / 3, -15.0),
        ("Avel", 5, 0, 1, 0, 1, 0, 1, None, 80.0, None, None, None),
        ("Avel", 6, 0, 1, 0, 1, 0, 1, None, 80.0, None, None, None),
        ("Avel", 7, 2, 1, 1, 1, 2, 0, 85.0, 50.0, 0.5, -1.0, -35.0),
    ]
    assert_same_rows(answer("compare_years", DASHBOARD_ROWS), expected)


def test_monthly_climate(answer):
    rows = [
        *DASHBOARD_ROWS[1:4],
        DASHBOARD_ROWS[-1],
        day("Avel", date(2021, 8, 1), avg_temp=None),
    ]
    expected = [(7, "Juil", 4, 25.0, 1.25), (8, "Août", 1, None, 0.0)]
    assert_same_rows(answer("monthly_climate", rows), expected)


def test_season_box_stats(answer):
    temps = [-5.1, -5.0, 10.0, 11.0, 14.0, 17.0, 20.0, 36.0, 36.0, None]
    rows = [day("Avel", july(n), avg_temp=temp) for n, temp in enumerate(temps, 1)]
    rows += [
        day("Avel", date(2024, month, 1), avg_temp=float(month)) for month in (2, 12)
    ]
    expected = [
        ("Hiver", 1, 2, 4.5, 7.0, 9.5, 2.0, 12.0, 0),
        ("Été", 3, 9, 10.0, 14.0, 20.0, -5.0, 20.0, 3),
    ]
    assert_same_rows(answer("season_box_stats", rows), expected)


def test_top_conditions(answer):
    labels = [*"sssaaéSbZ", None, None, None, None]
    rows = [day("Avel", july(n), conditions=label) for n, label in enumerate(labels, 1)]
    tied_rows = [(label, rank, 1, 12.5) for rank, label in enumerate("SZb", 3)]
    expected = [("s", 1, 3, 37.5), ("a", 2, 2, 25.0), *tied_rows]
    assert_same_rows(answer("top_conditions", rows), expected)


def test_top_destinations(answer):
    rows = [day("Brief", obs_date) for obs_date in date_range(july(1), 19)]
    rows += [
        day(city, obs_date, avg_temp=0.0)
        for city in "ABCDEFGHIJ"
        for obs_date in date_range(july(1), 20)
    ]
    rows += [
        day("Windy", obs_date, wind_speed=30.0) for obs_date in date_range(july(1), 20)
    ]
    cold_city_rows = [
        (7, rank, city, 20, 0.0, 70.0) for rank, city in enumerate("ABCDEFGHI", 2)
    ]
    assert_same_rows(
        answer("top_destinations", rows),
        [(7, 1, "Windy", 20, 0.0, 80.0), *cold_city_rows],
    )


def test_heat_waves(answer):
    max_temps = [31.0, 33.0, 32.0, 30.0, 35.0, 35.0, None, 35.0, *[30.0] * 140]
    series = zip(date_range(july(1), len(max_temps)), max_temps, strict=True)
    rows = [day("Avel", obs_date, max_temp=max_temp) for obs_date, max_temp in series]
    assert answer("heat_waves", rows) == [("Avel", july(1), july(3), 3, 33.0, 30.0)]


def test_best_travel_week(answer):
    rows = [day("Tied", obs_date) for obs_date in date_range(date(2023, 12, 31), 8)]
    rows += [day("Twice", obs_date) for obs_date in date_range(date(2023, 7, 1), 7)]
    rows += [
        day("Twice", obs_date, avg_temp=0.0) for obs_date in date_range(july(1), 7)
    ]
    rows += [
        day("Gap", obs_date)
        for obs_date in date_range(july(1), 13)
        if obs_date != july(7)
    ]
    expected = [("Tied", 1, 1, 1, 100.0), ("Twice", 7, 1, 2, 85.0)]
    assert_same_rows(answer("best_travel_week", rows), expected)


DELIVERED_ROWS = [
    day("Avel", july(2)),
    day(None, july(5)),
    day("Avel", july(2), run_date=july(6)),
    day("Avel", july(1), run_date=july(6)),
    day("Avel", july(1), run_date=july(6)),
    day(None, july(5), run_date=july(6)),
    day("Avel", july(7), run_date=july(7)),
    day("Avel", july(8), run_date=july(8), observed_at="never"),
]


def test_merge_log(answer):
    expected = [
        (july(6), 4, 1, 2, 3, noon(july(1)), noon(july(5))),
        (july(7), 1, 1, 0, 4, noon(july(1)), noon(july(7))),
    ]
    assert_same_rows(answer("merge_log", DELIVERED_ROWS), expected)


def test_rows_behind_watermark(answer):
    expected = [
        (2, july(6), "Avel", noon(july(2)), july(5), 4, "correction"),
        (3, july(6), "Avel", noon(july(1)), july(5), 5, "new_day"),
        (4, july(6), "Avel", noon(july(1)), july(5), 5, "new_day"),
    ]
    assert_same_rows(answer("rows_behind_mark", DELIVERED_ROWS), expected)


def test_forecast_error_by_lead(answer):
    coordinates = (45.0, 3.0)
    midnight = datetime(2025, 7, 19, tzinfo=UTC).timestamp()
    warm_forecast, cool_forecast = (
        forecast(
            temp,
            coordinates,
            july(19),
            [make_forecast_entry(temp, dt=midnight + 10_800 * n) for n in range(23)],
        )
        for temp in (28, 24)
    )
    observed_temps = [(19, 0.0), (19, 25.0), (20, NAN), (21, 25.0)]
    actual = answer(
        "forecast_error_by_lead",
        geocode_responses=[
            make_geocode_response(1, "Avel", coordinates),
            make_geocode_response(2, "Avel", coordinates),
        ],
        forecast_responses=[warm_forecast, warm_forecast, cool_forecast],
        archive_days=[
            make_archive_day(n, "Avel", july(d), temp=t)
            for n, (d, t) in enumerate(observed_temps)
        ],
    )
    assert actual == [("Avel", 0, 2, 1.0, 2.0)]


def test_warming_trend(answer):
    temps = {
        (2021, 1): 0.0,
        (2022, 1): 0.73,
        (2021, 7): 20.0,
        (2022, 7): 20.73,
        (2023, 7): 99.0,
    }
    rows = [
        day("Avel", date(*year_month, 1), avg_temp=temp)
        for year_month, temp in temps.items()
    ]
    [(city, day_count, trend, rmse)] = answer(
        "warming_trend", [*rows, day("Once", july(1))]
    )
    assert (city, day_count) == ("Avel", 4) and (trend, rmse) == pytest.approx(
        (7.305, 0), abs=1e-6
    )


def test_seasonal_curve(answer):
    def make_seasonal_observation(city, month):
        obs_date = date(2023, month, 15)
        angle = 2 * math.pi * obs_date.timetuple().tm_yday / 365.25
        return day(
            city, obs_date, avg_temp=10 - 4 * math.cos(angle) + 3 * math.sin(angle)
        )

    rows = [make_seasonal_observation("Avel", month) for month in range(1, 13)]
    rows += [make_seasonal_observation("Short", month) for month in range(1, 12)]
    [(city, *fit_stats)] = answer("seasonal_curve", rows)
    assert city == "Avel" and fit_stats == pytest.approx(
        [12, 10, -4, 3, 5, 0], abs=1e-6
    )


def test_archive_report_writes_expected_tables(spark, warehouse):
    archive_rows = [
        make_archive_day(1, "Avel", july(2), temp=NAN),
        make_archive_day(2, "Avel", july(1), conditions="Rain, Fog"),
        make_archive_day(3, "Avel", july(1), temp=7.0),
        make_archive_day(4, None, july(1)),
    ]
    reporting.write_archive_reports(
        make_dataframe(spark, schemas.ARCHIVE_DAYS, archive_rows), warehouse
    )

    def read_report(name, *columns):
        report_df = spark.read.parquet(f"{warehouse.root}/reports/archive/{name}")
        return sorted(collect_rows(report_df.select(*columns or report_df.columns)))

    assert read_report("column_types", "column_name") == sorted(
        zip(schemas.ARCHIVE.names)
    )
    assert read_report("city_counts") == [("Avel", 3, 2, july(1), july(2), 1)]
    null_counts = read_report("missing_values", "column_name", "null_count")
    assert [row for row in null_counts if row[1]] == [("name", 1), ("temp", 1)]
    assert read_report("temperature_series", "position", "temp") == [
        (1, 25.0),
        (2, 7.0),
        (3, None),
    ]
    assert read_report("condition_shares", "conditions", "percent") == [
        ("Rain, Fog", 25),
        ("Sunny", 75),
    ]
