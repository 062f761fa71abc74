"""Test that jobs avoid redundant reads and writes. All cities and readings are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from fairdays import Warehouse, filesystem, schemas
from fairdays.operators.scoring import with_period
from fairdays.plans import archive, star
from fairdays.sources.tables import DatePartitionedTable, Table, IncompleteWriteError
from tests.builders import (
    make_archive_day,
    list_parquet_files,
    make_dataframe,
    make_observation,
    scored,
    table,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

APRIL, MAY, JUNE = MONTHS = [date(2025, month, 1) for month in (4, 5, 6)]
ROWS = [make_observation(n, ["Avel", None][n % 2], MONTHS[n // 2]) for n in range(6)]
VERSIONS = [("a", 1, APRIL), ("a", 1, APRIL), (None, None, MAY), ("", 3, JUNE)]
NEXT_VERSIONS = [("a", 2, APRIL), ("a", 2, APRIL), (None, None, MAY), ("", 4, JUNE)]


def make_populated_warehouse(spark, root_dir):
    warehouse = Warehouse(spark, str(root_dir))
    warehouse.history.overwrite(with_period(scored(spark, *ROWS)))
    star.load_star(warehouse)
    return warehouse


def next_version(rows):
    return rows.withColumn("version", col("version") + 1)


@pytest.fixture
def large(spread_spark, tmp_path):
    """Return a partitioned table that contains ``VERSIONS`` and is treated as large."""
    df = table(spread_spark, "name string, version int, day date", VERSIONS)
    partitioned_table = DatePartitionedTable(
        spread_spark, str(tmp_path / "large"), df.schema, "day"
    )
    partitioned_table.overwrite(df)
    return partitioned_table.unshuffled()


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the physical plan of every DataFrame that is collected."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect

    def spy_collect(rows):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return original_collect(rows)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    return plans


def test_reload_plans_write_with_single_scan_and_no_join(spark, tmp_path, collected):
    warehouse = make_populated_warehouse(spark, tmp_path)
    collected.clear()
    star.reload_facts(warehouse, MONTHS)
    [plan] = collected
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<>" in plan
    assert warehouse.star().filter("load_no IS NULL").count() == len(ROWS)


@pytest.mark.parametrize("months", [[], [APRIL], [MAY], MONTHS])
def test_reload_clears_months_without_history_rows(either_spark, tmp_path, months):
    warehouse = make_populated_warehouse(either_spark, tmp_path)
    may_june_df = with_period(scored(either_spark, *ROWS[2:]))
    warehouse.history.overwrite(may_june_df)
    warehouse.history.replace_partitions(may_june_df.limit(0), [MAY])

    star.reload_facts(warehouse, months)
    remaining_months = [
        month for month in MONTHS if month == JUNE or month not in months
    ]
    assert sorted(row.period for row in warehouse.star().collect()) == sorted(
        remaining_months * 2
    )


def test_backfill_reconciles_only_months_it_does_not_reload(
    spark, tmp_path, monkeypatch
):
    warehouse = make_populated_warehouse(spark, tmp_path)
    original_uneven_months = star.uneven_months
    mismatched_months = []
    warehouse.history.append(
        with_period(scored(spark, make_observation(6, "Late", APRIL)))
    )
    untouched_files = list_parquet_files(f"{warehouse.facts.path}/period={MAY}")
    archive_rows = [
        make_archive_day(1, None, JUNE, temp=1.0),
        *[make_archive_day(2, None, JUNE, temp=None, conditions=None)] * 2,
        make_archive_day(3, "", JUNE, temp=3.0),
        make_archive_day(4, "Undated", None),
    ]

    def spy_uneven_months(*args, **kwargs):
        mismatched_months.extend(original_uneven_months(*args, **kwargs))
        return set(mismatched_months)

    monkeypatch.setattr(star, "uneven_months", spy_uneven_months)
    assert (
        archive.backfill(
            make_dataframe(spark, schemas.ARCHIVE_DAYS, archive_rows), warehouse
        ).rows
        == 8
    )
    assert mismatched_months == [APRIL] and untouched_files < list_parquet_files(
        warehouse.facts.path
    )
    assert_same_rows(
        collect_rows(
            warehouse.star()
            .filter("month = 6")
            .select("city", "avg_temp", "conditions")
        ),
        [("Avel", 25.0, "Sunny"), (None, None, None), ("", 3.0, "Sunny")],
    )


def test_update_writes_only_latest_partition_twice(large, tmp_path, monkeypatch):
    original_publish = Table._publish
    original_by_partition = DatePartitionedTable._by_partition
    published_rows = []
    plans = []

    def spy_publish(self, rows, mode):
        published_rows.extend(collect_rows(rows))
        original_publish(self, rows, mode)

    def spy_by_partition(self, rows):
        plans.append(get_physical_plan(rows))
        return original_by_partition(self, rows)

    monkeypatch.setattr(Table, "_publish", spy_publish)
    monkeypatch.setattr(DatePartitionedTable, "_by_partition", spy_by_partition)
    large.update(next_version)
    assert published_rows == NEXT_VERSIONS[-1:]
    assert "PartitionFilters" in plans[0] and not any(
        ") Exchange" in plan for plan in plans
    )
    assert_same_rows(collect_rows(large.read()), NEXT_VERSIONS)
    assert list_parquet_files(large.path) == list_parquet_files(str(tmp_path))


@pytest.mark.parametrize("days", [[], [APRIL], [JUNE]])
def test_update_drops_empty_partitions(large, days):
    large.update(lambda rows: rows.filter(col("day").isin(days)))
    assert large.partitions() == days
    assert_same_rows(
        collect_rows(large.read()), [row for row in VERSIONS if row[2] in days]
    )


def test_update_preserves_existing_rows_on_task_failure(large):
    failing_expr = when(col("day") == MAY, raise_error("lost")).otherwise(0)
    with pytest.raises(Exception, match="lost"):
        large.update(lambda rows: rows.withColumn("version", failing_expr))
    assert_same_rows(collect_rows(large.read()), VERSIONS)


@pytest.mark.parametrize(
    ("owner", "name"), [(Table, "_publish"), (filesystem, "move_files")]
)
def test_recover_completes_interrupted_update(large, monkeypatch, owner, name):
    original_step = getattr(owner, name)
    original_move_files = filesystem.move_files

    def crash_after_step(*args):
        original_step(*args)
        raise KeyboardInterrupt

    def move_with_hdfs_semantics(spark, source_dir, target_dir):
        assert Path(target_dir).is_dir()
        original_move_files(spark, source_dir, target_dir)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, name, crash_after_step)
        large.update(next_version)
    with pytest.raises(IncompleteWriteError):
        large.read()

    monkeypatch.setattr(filesystem, "move_files", move_with_hdfs_semantics)
    large.recover()
    assert_same_rows(collect_rows(large.read()), NEXT_VERSIONS)
