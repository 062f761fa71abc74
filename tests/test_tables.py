"""Test table writes, failure recovery and shared directory configuration."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from fairdays import filesystem
from fairdays.runtime import new_scratch_path, get_shared_dir
from fairdays.schemas import DATE, INT, STRING, layout
from fairdays.sources.tables import DatePartitionedTable, Table, IncompleteWriteError
from tests.builders import list_parquet_files, july, table
from tests.comparison import get_physical_plan, collect_rows

SCHEMA = layout(name=STRING, version=INT, day=DATE)
EXISTING_ROWS = [("a", 2, july(1)), ("b", 2, july(1)), ("c", 2, july(2))]


def rows(spark, *values):
    return table(spark, "name string, version int, day date", values)


@pytest.fixture
def dated(spark, tmp_path):
    partitioned_table = DatePartitionedTable(
        spark, str(tmp_path / "dated"), SCHEMA, "day"
    )
    partitioned_table.overwrite(rows(spark, *EXISTING_ROWS))
    return partitioned_table


def test_missing_or_discarded_table_reads_as_empty(spark, tmp_path):
    target_table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert target_table.read().isEmpty() and target_table.read().schema == SCHEMA
    target_table.append(rows(spark, *EXISTING_ROWS))
    target_table.discard()
    assert not target_table.exists() and target_table.read().isEmpty()
    target_table.append(rows(spark, EXISTING_ROWS[0]))
    assert collect_rows(target_table.read()) == [EXISTING_ROWS[0]]


@pytest.mark.parametrize(("batch_wins", "version"), [(True, 1), (False, 2)])
def test_upsert_rewrites_only_affected_partitions(
    spark, dated, tmp_path, batch_wins, version
):
    untouched_files = list_parquet_files(f"{dated.path}/day={july(2)}")
    batch_df = rows(spark, ("a", 1, july(1)), ("d", 1, july(3)))

    assert dated.upsert(batch_df, ["name"], ["version"], batch_wins) == [
        july(1),
        july(3),
    ]
    expected = [("a", version, july(1)), *EXISTING_ROWS[1:], ("d", 1, july(3))]
    assert sorted(collect_rows(dated.read())) == expected
    assert (
        untouched_files
        <= list_parquet_files(dated.path)
        == list_parquet_files(str(tmp_path))
    )


def test_write_preserves_existing_rows_on_task_failure(spark, dated):
    failing_df = dated.read().withColumn("version", raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        dated.upsert(failing_df, ["name"], ["version"])
    with pytest.raises(Exception, match="lost"):
        dated.overwrite(failing_df)
    assert sorted(collect_rows(dated.read())) == EXISTING_ROWS


def test_next_write_completes_upsert_interrupted_during_publish(
    spark, dated, monkeypatch
):
    def crash_after_delete(self, *_):
        shutil.rmtree(Path(self.path) / f"day={july(1)}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_publish", crash_after_delete)
        dated.upsert(rows(spark, ("a", 3, july(1))), ["name"], ["version"])
    with pytest.raises(IncompleteWriteError):
        dated.read()

    dated.upsert(rows(spark, ("c", 3, july(2))), ["name"], ["version"])
    assert sorted(collect_rows(dated.read())) == [
        ("a", 3, july(1)),
        EXISTING_ROWS[1],
        ("c", 3, july(2)),
    ]


def test_recover_completes_upsert_interrupted_during_file_move(
    spark, dated, monkeypatch
):
    original_move_files = filesystem.move_files

    def crash_after_move(*args):
        original_move_files(*args)
        raise KeyboardInterrupt

    new_rows = [("d", 1, july(1)), ("e", 1, july(2))]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "move_files", crash_after_move)
        dated.upsert(rows(spark, *new_rows), ["name"], ["version"])
    dated.recover()
    assert sorted(collect_rows(dated.read())) == EXISTING_ROWS + new_rows


def test_existing_rows_are_shuffled_only_when_batch_is_too_large_to_broadcast(
    spread_spark, dated
):
    keys_df = rows(dated.spark, EXISTING_ROWS[0]).select("name")
    for split_df in dated.divide(dated.read(), keys_df, size=100):
        assert "BroadcastHashJoin" in get_physical_plan(
            split_df
        ) and ") Exchange" not in get_physical_plan(split_df)

    no_broadcast_table = DatePartitionedTable(spread_spark, dated.path, SCHEMA, "day")
    keys_df = rows(spread_spark, EXISTING_ROWS[0]).select("name")
    assert not any(
        "Broadcast" in get_physical_plan(split_df)
        for split_df in no_broadcast_table.divide(
            no_broadcast_table.read(), keys_df, 100
        )
    )


def test_upsert_writes_unchanged_rows_once(spark, dated, monkeypatch):
    original_publish = Table._publish
    published_rows = []

    def spy_publish(self, staged_df, mode):
        published_rows.extend(collect_rows(staged_df))
        original_publish(self, staged_df, mode)

    monkeypatch.setattr(Table, "_publish", spy_publish)
    dated.upsert(rows(spark, ("a", 3, july(1))), ["name"], ["version"])
    assert published_rows == [("a", 3, july(1))] and dated.read().count() == len(
        EXISTING_ROWS
    )


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
