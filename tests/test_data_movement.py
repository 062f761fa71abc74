"""Tests for shuffle counts and partition sizing in the warehouse jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date
from threading import Lock

import pytest

from fairdays import Warehouse, schemas
from fairdays.models.breaks import homogenise_yearly_means
from fairdays.operators import dedup
from fairdays.operators.scoring import with_period
from fairdays.plans import star
from fairdays.queries import catalog
from fairdays.sources.tables import DatePartitionedTable
from fairdays.streaming.loaders import HistoryStream
from tests.builders import (
    list_parquet_files,
    make_observation,
    scored,
    table,
    write_landing,
    write_parquet,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

DAYS = [date(2025, month, day) for month in (4, 5, 6) for day in (1, 2)]
ROWS = [make_observation(n, ["Avel", None][n % 2], DAYS[n // 2]) for n in range(12)]


@pytest.fixture
def landed(tmp_path):
    """Create a landing directory with ``ROWS`` and no geocode or forecast responses."""
    responses = {"geocode_responses": [], "forecast_responses": []}
    return write_landing(tmp_path / "landed", observations=ROWS, **responses)


@pytest.fixture
def bulky_dir(tmp_path):
    """Create a landing directory with 12 observation files, each of which Spark counts as 4 MB."""
    landing_dir = tmp_path / "bulky"
    for n, row in enumerate(ROWS):
        write_parquet(
            landing_dir / f"observations.parquet/{n}.parquet",
            schemas.OBSERVATIONS,
            [row],
        )
    empty_tables = ["raw_files", "known_cities", "known_dates", "known_conditions"]
    return write_landing(landing_dir, **dict.fromkeys(empty_tables, ()))


@pytest.fixture
def busy_spark(spark):
    """Create a session that fully packs scan partitions, as when files outnumber cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle count of each write to a date-partitioned table, keyed by table name."""
    counts = defaultdict(list)
    lock = Lock()
    original_by_partition = DatePartitionedTable._by_partition

    def record_shuffles(self, df):
        with lock:
            counts[self.path.rpartition("/")[2]].append(
                get_physical_plan(df).count(") Exchange")
            )
        return original_by_partition(self, df)

    monkeypatch.setattr(DatePartitionedTable, "_by_partition", record_shuffles)
    return counts


@pytest.mark.parametrize(
    "last_of", [dedup.keep_last_in_order, dedup.keep_last_of_repeats]
)
def test_dedup_keeps_last_row_for_skewed_null_and_unique_keys(either_spark, last_of):
    keys = (
        [(1, "a")] * 200 + [(None, None), (2, None)] * 2 + [(n, "b") for n in range(40)]
    )
    rows = [(*key, n) for n, key in enumerate(keys)]
    df = table(either_spark, "day int, city string, n int", rows)
    deduplicated_df = last_of(df, ["day", "city"], ["n"])
    assert_same_rows(
        collect_rows(deduplicated_df), {row[:2]: row for row in rows}.values()
    )


def test_range_partitions_scale_with_row_count_and_stay_sorted(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_ROWS_PER_RANGE", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    df = spark.range(10 * num_partitions).selectExpr("-id AS day")
    deduplicated_df = dedup.keep_last_in_order(df, ["day"], ["day"])
    assert (
        deduplicated_df.rdd.getNumPartitions() == num_partitions
        and deduplicated_df.collect() == sorted(df.collect())
    )


def test_writes_one_file_per_month_from_hash_partitioned_input(spark, warehouse):
    df = with_period(scored(spark, *ROWS)).repartition(6, "row_id")
    warehouse.history.fitted_to(df).overwrite(df)
    assert len(list_parquet_files(warehouse.history.path)) == 3


@pytest.mark.parametrize(("batch_wins", "winner"), [(True, -1), (False, 0)])
def test_large_upsert_writes_merged_rows_without_extra_shuffle(
    spread_spark, tmp_path, shuffles, batch_wins, winner
):
    history = Warehouse(spread_spark, str(tmp_path)).history
    history.overwrite(with_period(scored(spread_spark, *ROWS)))
    shuffles.clear()

    batch_df = scored(
        spread_spark,
        make_observation(-1, "Avel", DAYS[0]),
        make_observation(20, "Brio", DAYS[2]),
    )
    history.upsert(with_period(batch_df), schemas.HISTORY_KEY, ["row_id"], batch_wins)
    assert set(shuffles["history"]) == {0}
    assert sorted(row.row_id for row in history.read().collect()) == [
        winner,
        *range(1, 12),
        20,
    ]


def test_facts_reload_from_stored_history_without_shuffle(spark, warehouse, shuffles):
    warehouse.history.overwrite(with_period(scored(spark, *ROWS)))
    star.reload_facts(warehouse, warehouse.history.partitions())
    assert shuffles["fact_weather"] == [0] and warehouse.star().count() == len(ROWS)


def test_recalibration_rewrites_history_and_facts_without_shuffle(
    spark, landed, shuffles
):
    facts_df = catalog()["recalibrate_warehouse"](spark, landed)
    assert shuffles["history"] == [1, 0] and shuffles["fact_weather"] == [0, 0]
    assert collect_rows(facts_df.select("source", "old_score")) == [
        ("archive", 100)
    ] * len(ROWS)


def test_large_micro_batch_is_split_into_multiple_partitions(
    busy_spark, bulky_dir, monkeypatch
):
    job = HistoryStream(Warehouse.scratch(busy_spark))
    partition_counts = []
    monkeypatch.setattr(
        job,
        "apply",
        lambda batch_df: partition_counts.append(batch_df.rdd.getNumPartitions()),
    )
    job.start(job.watch(f"{bulky_dir}/observations.parquet")).awaitTermination()
    assert partition_counts == [3]


def test_breaks_are_joined_before_measures_are_unpivoted(spread_spark):
    daily_df = scored(spread_spark, *ROWS).selectExpr(
        "*", "date(observed_at) AS observed_date"
    )
    breaks_df = table(
        spread_spark,
        "city string, measure string, break_date date, valid_until date, kind string, "
        "adjustment double",
        [
            ("Avel", "avg_temp", DAYS[1], DAYS[2], "offset", -3.0),
            ("Avel", "avg_temp", DAYS[5], None, "offset", -6.0),
            ("Avel", "wind_speed", DAYS[3], None, "factor", 2.0),
        ],
    )
    yearly_df = homogenise_yearly_means(daily_df, breaks_df)
    assert not re.search(r"\) Exchange\nInput .*\bvalue#", get_physical_plan(yearly_df))
    assert yearly_df.count() == 14
    assert sorted(collect_rows(yearly_df.filter("adjusted_days > 0"))) == [
        ("Avel", 2025, "avg_temp", 6, 3, 25.0, 23.0),
        ("Avel", 2025, "wind_speed", 6, 3, 10.0, 15.0),
    ]


def test_fact_refresh_deduplicates_only_once(spark, warehouse, shuffles):
    star.refresh_facts(warehouse, scored(spark, *ROWS, *ROWS), changes_win=False)
    assert shuffles["fact_weather"] == [1] and warehouse.star().count() == len(ROWS)


@pytest.mark.parametrize(
    "query",
    [
        "daily_catch_up",
        "fact_weather",
        "history_report",
        "indicator_refresh",
        "late_data_refresh",
        "load_star",
        "load_star_incremental",
    ],
)
def test_large_observation_scan_is_split_into_multiple_tasks(
    busy_spark, bulky_dir, monkeypatch, query
):
    def raise_with_partition_count(cleaned_df, *_):
        raise InterruptedError(f"{cleaned_df.rdd.getNumPartitions()} tasks")

    monkeypatch.setattr(
        "fairdays.operators.scoring._last_scored", raise_with_partition_count
    )
    with pytest.raises(InterruptedError, match="^3 tasks"):
        catalog()[query](busy_spark, bulky_dir)
