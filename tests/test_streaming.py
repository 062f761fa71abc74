"""Test that streaming results are unaffected by arrival order, duplicates and batch replays."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fairdays import Landing
from fairdays.queries.sql import load_equivalent_sql
from fairdays.sources.csv_files import watch_run_folders
from fairdays.streaming import loaders, monitors
from fairdays.streaming.backfill import split_by_run_date
from tests.awkward_landing import (
    edge_case_daily_files,
    awkward_forecasts,
    awkward_observations,
)
from tests.builders import date_range, july, table, write_files, write_parquet
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows

SQL = load_equivalent_sql()


def run_with_shuffle_and_crash(job, rows, input_dir):
    """Stream shuffled rows from three files, crash after applying the second batch, then restart."""
    Random(0).shuffle(rows)
    for part in range(3):
        write_parquet(
            input_dir / f"{part}.parquet", job.input_schema, rows[part::3] + rows[:2]
        )
    original_apply, batches = job.apply, []

    def apply_and_crash_once(batch_df):
        original_apply(batch_df)
        batches.append(batch_df)
        if len(batches) == 2:
            raise RuntimeError("power cut")

    job.apply = apply_and_crash_once
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.start(job.watch(str(input_dir), files_per_batch=1)).awaitTermination()
    job.start(job.watch(str(input_dir), files_per_batch=1)).awaitTermination()
    assert len(batches) == 4
    return job.result()


def assert_matches_sql(result_df, data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert_same_rows(
            collect_rows(result_df.select(*expected.columns)), expected.fetchall()
        )


@pytest.mark.parametrize(
    ("job", "rows", "query"),
    [
        (loaders.HistoryStream, awkward_observations, "stream_daily_upsert"),
        (monitors.BestMonthsStream, awkward_observations, "stream_best_months"),
        (monitors.CityStatusStream, awkward_observations, "stream_city_status"),
        (monitors.FetchHealthStream, awkward_forecasts, "stream_fetch_health"),
    ],
)
def test_stream_matches_batch_result(
    warehouse, awkward_dir, tmp_path, job, rows, query
):
    result_df = run_with_shuffle_and_crash(job(warehouse), rows(), tmp_path / "inbox")
    assert_matches_sql(result_df, awkward_dir, SQL[query])


def test_star_stream_assigns_one_surrogate_key_per_dimension_member(
    warehouse, awkward_dir, tmp_path
):
    facts_df = run_with_shuffle_and_crash(
        loaders.StarStream(warehouse), awkward_observations(), tmp_path / "inbox"
    )
    natural_key_sql = (
        f"SELECT * EXCLUDE (city_id, date_id, condition_id) FROM ({SQL['load_star']})"
    )
    assert_matches_sql(facts_df, awkward_dir, natural_key_sql)
    for dimension, members_df in warehouse.members().items():
        surrogate_keys, natural_keys = zip(
            *collect_rows(members_df.select(dimension.id, dimension.member)),
            strict=True,
        )
        assert sorted(surrogate_keys) == list(range(1, len(set(natural_keys)) + 1))


def test_forecast_stream_writes_each_rejected_response_once(
    spark, warehouse, awkward_dir, tmp_path
):
    job = loaders.ForecastStream(warehouse, Landing(spark, awkward_dir))
    raw_df = run_with_shuffle_and_crash(job, awkward_forecasts(), tmp_path / "inbox")
    assert_matches_sql(raw_df, awkward_dir, SQL["rollup_forecast"])
    assert_matches_sql(
        warehouse.rejected_forecasts.read(), awkward_dir, SQL["forecast_rejects"]
    )


def test_file_stream_ingests_new_files_from_run_directories(
    spark, warehouse, awkward_dir, tmp_path
):
    job = loaders.DailyFileStream(warehouse)
    files = edge_case_daily_files()
    for file_batch in (files[-1:], files[:-1]):
        write_files(tmp_path, file_batch)
        job.start(watch_run_folders(spark, str(tmp_path / "raw"))).awaitTermination()
    merged_df = job.result().withColumnRenamed("source", "path")
    assert_matches_sql(merged_df, awkward_dir, SQL["stream_raw_files"])


@pytest.mark.parametrize(("days", "parts"), [(0, 1), (1, 1), (2, 2), (10, 3)])
def test_backfill_batches_contain_each_row_exactly_once(spark, days, parts):
    run_dates = [(day,) for day in [None, *date_range(july(1), days)]]
    batches = split_by_run_date(table(spark, "run_date date", run_dates), 3)
    assert len(batches) == parts
    assert_same_rows(
        [row for batch_df in batches for row in collect_rows(batch_df)], run_dates
    )
