"""Tests for the history table and star schema across multiple loads."""

from __future__ import annotations

from datetime import date

import pytest

from fairdays.operators.star import CITY, CONDITIONS
from fairdays.plans import reporting, star
from fairdays.schemas import MissingColumnsError
from tests.builders import list_parquet_files, make_observation, scored, table
from tests.comparison import collect_rows

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def test_dimension_preserves_surrogate_keys_and_skips_write_without_new_members(
    spark, warehouse
):
    seed_df = table(spark, "city_id bigint, city_name string", [(5, "B")])
    star.seed_dimension(warehouse, CITY, seed_df)
    cities_df = table(spark, "city string", [("C",), ("A",), ("B",), (None,), ("A",)])
    star.extend_dimension(warehouse, CITY, cities_df)
    files_before = list_parquet_files(warehouse.root)
    star.extend_dimension(warehouse, CITY, cities_df)

    assert list_parquet_files(warehouse.root) == files_before
    assert dict(collect_rows(warehouse.dimensions[CITY].read())) == {
        5: "B",
        6: None,
        7: "A",
        8: "C",
    }
    with pytest.raises(star.InconsistentStarError):
        star.seed_dimension(warehouse, CITY, seed_df)


def test_checks_detect_orphaned_foreign_keys_and_missing_facts(spark, warehouse):
    star.load_star(warehouse, scored(spark, make_observation(1, "Avel", MAY)))
    star.check_referential_integrity(warehouse)
    with pytest.raises(star.InconsistentStarError, match="1 facts for 2"):
        star.check_fact_count(warehouse, 2)
    warehouse.dimensions[CONDITIONS].discard()
    with pytest.raises(star.InconsistentStarError, match="condition_id"):
        star.check_referential_integrity(warehouse)


def test_reports_are_overwritten_and_handle_empty_history(spark, warehouse):
    reporting.write_history_reports(
        scored(spark, make_observation(1, "Avel", MAY)), warehouse
    )
    reports = reporting.write_history_reports(warehouse.history.read(), warehouse)

    assert reports["summary"].first().row_count == 0
    assert reports["best_months"].isEmpty()
    assert {tuple(row[1:]) for row in reports["correlation_matrix"].collect()} == {
        (None,) * 4
    }
    assert [row.value_count for row in reports["describe_numeric"].collect()] == [
        0
    ] * 11
    assert [
        row.distinct_count for row in reports["describe_categorical"].collect()
    ] == [0] * 3
