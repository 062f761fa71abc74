"""Tests for extracting raw observations from landed forecast responses."""

from __future__ import annotations

import json

import pytest

from fairdays import DailyOptions, schemas
from fairdays.operators.forecasts import RollupOptions
from fairdays.plans import runs
from fairdays.runtime import get_shared_dir
from tests.builders import (
    list_parquet_files,
    make_forecast_entry,
    forecast,
    make_dataframe,
    make_geocode_response,
    july,
    noon,
)
from tests.comparison import collect_rows

AVEL, BREE = (45.0, 3.0), (46.0, 4.0)


@pytest.fixture
def extract(spark, warehouse):
    geocode_responses = [
        make_geocode_response(1, "Avel", AVEL),
        make_geocode_response(2, "Brée", BREE),
    ]

    def run_extraction(*responses, options=RollupOptions(), **kwargs):
        warehouse.options = DailyOptions(options)
        return runs.extract_forecasts(
            make_dataframe(spark, schemas.GEOCODE_RESPONSES, geocode_responses),
            make_dataframe(spark, schemas.FORECAST_RESPONSES, responses),
            warehouse,
            **kwargs,
        )

    return run_extraction


def test_defaults_apply_before_averaging(extract, warehouse):
    first_entry = make_forecast_entry(20.0, 50, 2, rain={"3h": 1.5}, visibility=4000)
    extract(
        forecast(
            1,
            AVEL,
            july(19),
            [first_entry, make_forecast_entry(20.5, 51, 3, weather=[])],
        )
    )

    [row] = warehouse.raw_runs.read().collect()
    assert [row[name] for name in schemas.MEASURES.names] == [
        20.2,
        20.0,
        20.5,
        50,
        1.5,
        2.5,
        7.0,
    ]
    assert (row.observed_at, row.conditions, row.interval_count) == (
        noon(july(19)),
        "sunny",
        2,
    )


def test_rollup_options_limit_intervals_and_convert_wind_speed_to_kmh(
    extract, warehouse
):
    entries = [make_forecast_entry(speed=5, rain={"3h": 1})] * 24
    extract(forecast(1, AVEL, july(19), entries), options=RollupOptions(8, 3.6))
    row = warehouse.raw_runs.read().first()
    assert (row.interval_count, row.precipitation, row.wind_speed) == (8, 8.0, 18.0)


def test_rejected_responses_are_deduplicated_and_stored_with_payload(
    extract, warehouse
):
    # These payloads are corrupted on purpose.
    payloads = {
        "no_payload": None,
        "malformed": '{"list": [{"dt": 1',
        "no_intervals": '{"cod": 429}',
        "missing_measure": json.dumps(
            {"list": [make_forecast_entry(), make_forecast_entry(humidity="50")]}
        ),
        "missing_label": json.dumps({"list": [make_forecast_entry(weather=None)]}),
        "unknown_place": json.dumps({"list": [make_forecast_entry()]}),
    }
    unknown_location = (0.0, 0.0)
    responses = [
        forecast(n, unknown_location, july(19), payload)
        for n, payload in enumerate(payloads.values())
    ]
    report = extract(*responses, *responses)

    assert (report.succeeded, report.failed) == ([], [july(19)])
    rejected_rows = collect_rows(
        warehouse.rejected_forecasts.read().select("reason", "payload")
    )
    assert sorted(rejected_rows) == sorted(payloads.items())
    assert not warehouse.raw_runs.exists()


def test_rerun_upserts_by_city_and_run_date(extract, warehouse):
    requests = [(AVEL, july(18)), (AVEL, july(19)), (BREE, july(19))]
    extract(
        *(
            forecast(10 + n, *request, [make_forecast_entry(20)])
            for n, request in enumerate(requests)
        )
    )
    extract(
        forecast(1, AVEL, july(19), [make_forecast_entry(30)]),
        forecast(99, BREE, july(19), None),
    )

    assert sorted(
        collect_rows(warehouse.raw_runs.read().select("city", "run_date", "avg_temp"))
    ) == [
        ("Avel", july(18), 20.0),
        ("Avel", july(19), 30.0),
        ("Brée", july(19), 20.0),
    ]


def test_city_locations_load_incrementally_from_geocode_responses(spark, warehouse):
    def resolve_locations(*responses):
        responses_df = make_dataframe(spark, schemas.GEOCODE_RESPONSES, responses)
        return sorted(
            collect_rows(runs.resolve_city_locations(responses_df, warehouse))
        )

    original = make_geocode_response(2, "Avel", AVEL)
    relocated = make_geocode_response(3, "Avel", BREE)
    assert resolve_locations(make_geocode_response(1, "Avel", None)) == []
    assert resolve_locations(original) == [("Avel", *AVEL)]
    assert resolve_locations(relocated, make_geocode_response(4, "Avel", AVEL)) == [
        ("Avel", *AVEL),
        ("Avel", *BREE),
    ]
    files_before = list_parquet_files(warehouse.places.path)
    assert (
        len(resolve_locations(original, relocated)) == 2
        and list_parquet_files(warehouse.places.path) == files_before
    )
    files_before = list_parquet_files(warehouse.root)
    assert (
        len(resolve_locations(original, relocated)) == 2
        and list_parquet_files(warehouse.root) == files_before
    )


def test_extraction_cleans_up_staging_files(spark, extract):
    files_before = list_parquet_files(get_shared_dir(spark))
    extract(forecast(1, AVEL, july(19), [make_forecast_entry()]))
    assert list_parquet_files(get_shared_dir(spark)) == files_before
