"""Tests for reading CSV directories and for warehouse CSV import and export."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from fairdays import schemas
from fairdays.plans import archive, runs, star
from fairdays.sources import csv_files
from fairdays.sources.landing import read_archive
from tests.builders import (
    DAILY_HEADER,
    make_daily_file,
    make_daily_line,
    make_dataframe,
    july,
    observations,
    scored,
    write_files,
)
from tests.comparison import collect_rows


def read_lines(directory: Path) -> list[str]:
    return [
        line
        for path in sorted(directory.glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def test_preserves_header_and_line_numbers_across_input_splits(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "name,n\n" + "".join(f"x,{n}\n\n" for n in range(1, 3001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    lines = csv_files.read_lines(session, str(tmp_path)).filter("row_no > 0").collect()
    assert sorted((line.row_no, line.header, line.line) for line in lines) == [
        (n, ["name", "n"], f"x,{n}") for n in range(1, 3001)
    ]


def test_consolidated_archive_preserves_download_order(spread_spark, tmp_path):
    downloads = [
        {
            "path": f"downloads/{n:02d}.csv",
            "content": f"temp,name\n{2 * n},a\n{2 * n + 1},b\n",
        }
        for n in range(12)
    ]
    write_files(tmp_path, downloads)
    archive_path = str(tmp_path / "stacked")
    archive.consolidate_downloads(
        csv_files.read_lines(spread_spark, str(tmp_path / "downloads")), archive_path
    )

    archive_df = read_archive(spread_spark, archive_path).select("line_no", "temp")
    assert sorted(collect_rows(archive_df)) == [(n + 1, float(n)) for n in range(24)]


def test_cleaning_reports_skipped_files_and_failed_runs(spark, warehouse):
    def clean_files(*files):
        return runs.clean_daily_files(
            make_dataframe(spark, schemas.RAW_FILES, files), warehouse, [july(3)]
        )

    def make_valid_file(day, city):
        content = f"{DAILY_HEADER}\n{make_daily_line(city, july(day))}"
        return make_daily_file(july(day), "weather_a.csv", content)

    report = clean_files(
        make_valid_file(1, "Avel"),
        make_valid_file(3, "Avel"),
        make_daily_file(july(2), "weather_a.csv", "ville"),
    )
    assert report == runs.RunReport([july(1), july(3)], [july(2)], set_aside=1)
    assert [row.status for row in warehouse.skipped_files.read().collect()] == [
        "missing_columns"
    ]

    assert clean_files(
        make_valid_file(1, "Brée"), make_valid_file(2, "Brée")
    ).failed == [july(3)]
    stored_rows = collect_rows(warehouse.scored_runs.read().select("run_date", "city"))
    assert sorted(stored_rows) == [
        (july(1), "Brée"),
        (july(2), "Brée"),
        (july(3), "Avel"),
    ]
    assert warehouse.skipped_files.read().isEmpty()
