"""Test observation cleaning and scoring, including the archive scoring pipeline."""

from __future__ import annotations

from datetime import datetime

import pytest

from fairdays import ComfortRules, Landing, schemas
from fairdays.operators.scoring import clean_observations, score
from fairdays.plans import archive, runs
from fairdays.sources.landing import read_archive
from tests.builders import (
    NAN,
    make_archive_day,
    list_parquet_files,
    make_dataframe,
    july,
    noon,
    make_observation,
    observations,
    scored,
)


@pytest.mark.parametrize(
    ("temp", "rain", "wind", "visibility", "points"),
    [
        (20.0, 4.9, 19.9, 5.1, 100),
        (30.0, 0.0, 0.0, 10.0, 100),
        (19.9, 0.0, 0.0, 10.0, 70),
        (30.1, 0.0, 0.0, 10.0, 70),
        (25.0, 5.0, 0.0, 10.0, 70),
        (25.0, 0.0, 20.0, 10.0, 80),
        (25.0, 0.0, 0.0, 5.0, 80),
        (25.0, 0.0, 0.0, NAN, 80),
        (None, None, None, None, 0),
    ],
)
def test_score_at_threshold_boundaries(spark, temp, rain, wind, visibility, points):
    measures = {"avg_temp": temp, "precipitation": rain, "wind_speed": wind}
    row = scored(
        spark, make_observation(1, "Avel", july(1), visibility=visibility, **measures)
    ).first()
    assert (row.score, row.recommended) == (points, points == 100)


def test_thresholds_and_points_are_configurable(spark):
    cleaned_df = clean_observations(
        observations(spark, [make_observation(1, "Avel", july(1))])
    )
    row = score(cleaned_df, ComfortRules(warmest=24.0, wind_points=5)).first()
    assert (row.ideal_temp, row.score, row.recommended) == (False, 55, False)


def test_missing_column_raises_if_required_and_is_null_if_optional(spark, tmp_path):
    raw_df = observations(spark, [make_observation(1, "Avel", july(1))])
    assert (
        score(clean_observations(raw_df.drop("visibility", "extracted_at")))
        .first()
        .score
        == 80
    )

    raw_df.drop("wind_speed").write.parquet(str(tmp_path / "observations.parquet"))
    with pytest.raises(schemas.MissingColumnsError, match="wind_speed"):
        Landing(spark, str(tmp_path)).observations()
    with pytest.raises(schemas.MissingColumnsError, match="wind_speed"):
        clean_observations(raw_df.drop("wind_speed"))


def test_rescoring_overwrites_only_run_dates_in_batch(spark, warehouse):
    initial_rows = [
        make_observation(n, "Avel", july(n), run_date=july(n)) for n in (1, 2, 3)
    ]
    archive_row = make_observation(9, "Old", july(1))
    runs.score_observations(
        observations(spark, [*initial_rows, archive_row]), warehouse
    )
    rerun_rows = [
        make_observation(20, "Brée", july(2), run_date=july(2)),
        make_observation(30, "Avel", july(3), run_date=july(3), observed_at="soon"),
    ]
    runs.score_observations(observations(spark, rerun_rows), warehouse)

    assert {row.row_id for row in warehouse.scored_runs.read().collect()} == {1, 20}
    assert [row.row_id for row in warehouse.scored_archive.read().collect()] == [9]


def test_write_scored_archive_overwrites_existing_rows(spark, warehouse):
    as_of = datetime(2025, 8, 1, 6, 0, 0, 999)
    for city in ("Avel", "Brée"):
        archive_rows = [
            make_archive_day(1, city, july(1), conditions="Rain, Grey"),
            make_archive_day(2, city, None),
        ]
        archive.write_scored_archive(
            make_dataframe(spark, schemas.ARCHIVE_DAYS, archive_rows), warehouse, as_of
        )

    [row] = warehouse.scored_archive.read().collect()
    assert (row.city, row.conditions, row.observed_at) == (
        "Brée",
        "Rain",
        noon(july(1)),
    )
    assert row.extracted_at == datetime(2025, 8, 1, 6)


@pytest.mark.parametrize("form", ["parquet", "csv"])
def test_archive_with_missing_column_raises_before_writing(
    spark, warehouse, tmp_path, form
):
    path = str(tmp_path / f"archive.{form}")
    archive_df = make_dataframe(
        spark, schemas.ARCHIVE_DAYS, [make_archive_day(1, "Avel", july(1))]
    )
    archive_df.drop("windspeed").write.save(path, form, header=True)
    with pytest.raises(schemas.MissingColumnsError, match="windspeed"):
        archive.write_scored_archive(read_archive(spark, path), warehouse)
    assert not list_parquet_files(warehouse.root)


def test_quarantined_rows_preserve_raw_values(spark, warehouse):
    invalid_row = make_observation(2, "", july(1), observed_at="soon", humidity=101)
    raw_df = observations(spark, [make_observation(1, "Avel", july(1)), invalid_row])
    runs.quarantine_invalid_rows(raw_df, warehouse)
    [row] = warehouse.quarantined_rows.read().collect()
    failed_rules = ["bad_time", "no_city", "humidity_range"]
    assert row.asDict() == {**invalid_row, "run_date": None, "rules": failed_rules}
