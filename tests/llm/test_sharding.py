"""Tests for weighted rendezvous sharding: distribution, rebalancing and slot assignment."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from fairdays.llm.sharding import assign_shards, moves, shard_for_key, write_shards
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

NUM_KEYS = 40_000


def test_shard_sizes_follow_weights_without_python_udfs(spark):
    weights = {3: 1, 7: 2, 11: 5}
    sizes_df = spark.range(NUM_KEYS).groupBy(shard_for_key(col("id"), weights)).count()
    assert dict(sizes_df.collect()) == pytest.approx(
        {3: 5000, 7: 10_000, 11: 25_000}, rel=0.04
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sizes_df))


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "to_shard", 2, 1 / 4),
    ],
)
def test_changing_one_shard_moves_only_its_share_of_keys(
    spark, after, side, shard, share
):
    move_counts = dict(
        moves(spark.range(NUM_KEYS), "id", 4, after).groupBy(side).count().collect()
    )
    assert move_counts == pytest.approx({shard: share * NUM_KEYS}, rel=0.04)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, spread_spark):
    rows = [
        *((n, "text") for n in range(300)),
        *[(None, "hot")] * 200,
        *make_edge_case_rows(),
    ]
    input_dfs = documents(spark, rows), documents(spread_spark, rows[::-1]).repartition(
        7
    )
    baseline, repartitioned = (
        collect_rows(
            assign_shards(with_conflicting_columns(df), "doc_id", 3)[
                "shard", "slot", "doc_id", "text"
            ]
        )
        for df in input_dfs
    )
    assert_same_rows(baseline, repartitioned)
    assert_same_rows((row[2:] for row in baseline), rows)
    for shard in range(3):
        slots = sorted(row[1] for row in baseline if row[0] == shard)
        assert slots == list(range(len(slots))) != []
    assert len({(row[0], row[2]) for row in baseline}) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_write_shards_partitions_by_shard_and_rejects_existing_path(spark, tmp_path):
    write_shards(spark.range(100), "id", 2, str(tmp_path / "shards"))
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
    }
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 100
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_shards(spark.range(1), "id", 2, str(tmp_path))


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), "doc_id", 4).isEmpty()
    for shards in (0, {1: 0}, {1: float("nan")}):
        with pytest.raises(ValueError):
            shard_for_key(col("id"), shards)
