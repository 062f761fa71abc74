"""End-to-end pipeline tests that invoke the CLI as a scheduler would."""

from __future__ import annotations

from datetime import date

import pytest

from fairdays import cli, schemas
from fairdays.plans import archive, daily, runs, star
from fairdays.streaming.monitors import CityStatusStream
from tests.builders import (
    DAILY_HEADER,
    make_archive_day,
    make_daily_file,
    make_daily_line,
    list_parquet_files,
    make_forecast_entry,
    forecast,
    make_dataframe,
    make_geocode_response,
    july,
    make_observation,
    scored,
    write_files,
    write_landing,
    write_parquet,
)
from tests.comparison import collect_rows

AVEL_COORDINATES = (45.0, 3.0)


@pytest.fixture
def landed(tmp_path):
    line = make_daily_line("Avel", july(2), temp=12.0)
    return write_landing(
        tmp_path / "landing",
        archive_days=[
            make_archive_day(1, "Avel", july(1)),
            make_archive_day(2, "Avel", july(2)),
        ],
        raw_files=[
            make_daily_file(july(2), "weather_Avel.csv", f"{DAILY_HEADER}\n{line}")
        ],
        observations=[make_observation(1, "Brée", july(1), run_date=july(3))],
        geocode_responses=[make_geocode_response(1, "Avel", AVEL_COORDINATES)],
        forecast_responses=[
            forecast(1, AVEL_COORDINATES, july(19), [make_forecast_entry(19)]),
            forecast(2, AVEL_COORDINATES, july(20), [make_forecast_entry(20)]),
            forecast(3, AVEL_COORDINATES, july(21), None),
        ],
    )


@pytest.fixture
def run(spark, warehouse):
    return lambda command: cli.main(
        [*command.split(), "--warehouse", warehouse.root], spark
    )


def get_fact_temperatures(warehouse):
    return sorted(collect_rows(warehouse.star().select("day", "avg_temp")))


def test_daily_run_can_restart_after_any_write(run, warehouse, landed):
    assert run(f"init-archive --input {landed}/archive_days.parquet") == 0
    daily_command = f"daily-run --data {landed} --run-date"

    assert run(f"{daily_command} 2025-07-19 --until history") == 0
    assert warehouse.history.read().count() == 3 and not warehouse.facts.exists()
    assert run(f"{daily_command} 2025-07-19 --until facts") == 0
    assert warehouse.facts.exists() and star.read_state(warehouse).mark is None
    assert run(f"{daily_command} 2025-07-19") == 0
    assert get_fact_temperatures(warehouse) == [(1, 25.0), (2, 25.0), (19, 19.0)]
    assert star.read_state(warehouse) == star.LoadState(1, july(19))


@pytest.mark.parametrize("run_date", ["2025-07-21", "2025-07-22"])
def test_run_without_valid_response_fails_and_writes_no_weather_data(
    run, warehouse, landed, run_date
):
    assert run(f"daily-run --data {landed} --run-date {run_date}") == 1
    auxiliary_tables = (
        warehouse.rejected_forecasts,
        warehouse.places,
        warehouse.lookups_read,
    )
    assert list_parquet_files(warehouse.root) == {
        f for table in auxiliary_tables for f in list_parquet_files(table.path)
    }


@pytest.mark.parametrize(
    "steps",
    [
        "score clean-files extract merge",
        "extract clean-files score merge",
        "clean-files score catch-up",
    ],
)
def test_feeds_with_same_run_date_do_not_overwrite_each_other(
    run, warehouse, tmp_path, steps
):
    day = july(18)
    lines = [
        DAILY_HEADER,
        make_daily_line("Avel", day, temp=1.0),
        make_daily_line("Zenn", day, temp=2.0),
    ]
    landing_dir = write_landing(
        tmp_path / "landing",
        raw_files=[make_daily_file(day, "weather_all.csv", "\n".join(lines))],
        observations=[
            make_observation(n, c, day, run_date=day)
            for n, c in enumerate(["Avel", "Brée"])
        ],
        geocode_responses=[
            make_geocode_response(1, "Avel", AVEL_COORDINATES),
            make_geocode_response(2, "Orme", AVEL_COORDINATES),
        ],
        forecast_responses=[
            forecast(1, AVEL_COORDINATES, day, [make_forecast_entry(3)])
        ],
    )
    for step in steps.split():
        assert run(step if step == "merge" else f"{step} --data {landing_dir}") == 0
    temp_by_city = dict(
        collect_rows(warehouse.history.read().select("city", "avg_temp"))
    )
    assert temp_by_city == {"Avel": 1.0, "Zenn": 2.0, "Orme": 3.0, "Brée": 25.0}


def test_out_of_order_geocode_response_is_processed(spark, warehouse):
    responses = [
        make_geocode_response(90_000, "Avel", AVEL_COORDINATES),
        make_geocode_response(7, "Brée", AVEL_COORDINATES),
    ]
    for count in (1, 2, 2):
        files_before = list_parquet_files(warehouse.root)
        responses_df = make_dataframe(
            spark, schemas.GEOCODE_RESPONSES, responses[:count]
        )
        assert runs.resolve_city_locations(responses_df, warehouse).count() == count
    assert list_parquet_files(warehouse.root) == files_before


def test_pipeline_steps_can_run_individually(run, warehouse, landed, tmp_path):
    for command in (
        f"extract --data {landed} --run-dates 2025-07-20",
        "merge",
        "load-star",
        f"clean-files --data {landed}",
        f"score --data {landed}",
        "merge --run-dates 2025-07-02 2025-07-03",
        "refresh-facts --run-dates 2025-07-02",
        f"export-star --output {tmp_path}/star --french",
        f"import-star --input {tmp_path}/star --french",
        "refresh-indicators",
        "refresh-dashboard --years 2024 2025",
        f"export-runs --output {tmp_path}/runs",
        f"merge-files --input {tmp_path}/runs",
        "check",
    ):
        assert run(command) == 0
    assert get_fact_temperatures(warehouse) == [(2, 12.0), (20, 20.0)]
    assert warehouse.history.read().count() == 3


def test_cli_saves_query_result(spark, landed, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "best_months", "--data", landed, "--save-to", output_path], spark
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(output_path).select("city", "m06", "m07")
    ) == [("Brée", None, 1.0)]


def test_archive_can_be_initialised_from_consolidated_downloads(
    spark, run, warehouse, tmp_path
):
    header = ",".join(schemas.REQUIRED_IN_ARCHIVE)
    contents = [
        f"{header}\nAvel,2025-07-01,30,20,{temp},50,0,10,10,Sunny" for temp in (21, 22)
    ]
    write_files(
        tmp_path, [{"path": f"in/{n}.csv", "content": contents[n]} for n in (0, 1)]
    )
    consolidate_command = (
        f"consolidate-archive --input {tmp_path}/in --output {tmp_path}/stacked"
    )

    assert cli.main(consolidate_command.split(), spark) == 0
    assert run(f"init-archive --input {tmp_path}/stacked --as-of 2025-08-01T06:00") == 0
    assert run("merge") == 0
    assert collect_rows(warehouse.history.read().select("city", "avg_temp")) == [
        ("Avel", 22.0)
    ]


def test_stream_resumes_from_checkpoint(spark, run, warehouse, tmp_path):
    for day in (1, 2):
        new_rows = [make_observation(day, "Avel", july(day))]
        write_parquet(
            tmp_path / "inbox" / f"{day}.parquet", schemas.OBSERVATIONS, new_rows
        )
        assert run(f"stream city_status --input {tmp_path}/inbox") == 0
    [row] = CityStatusStream(warehouse).result().collect()
    assert (row.observed_at.day, row.previous_at.day) == (2, 1)
