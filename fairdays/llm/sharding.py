"""Stable sharding with weighted rendezvous hashing, using only built-in Spark functions.

Each shard is scored by hashing the record's key with the shard ID, and the record goes to the shard
with the highest score (Thaler and Ravishankar, 1998; weighting from Schindelhauer and Schomaker,
2005). A score does not depend on the other shards, so adding a shard only moves records into it and
removing one only moves its own records. Either way, no more records move than the weights require.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    lit,
    log,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from fairdays.llm.common.columns import row_hash, unique_column_name
from fairdays.runtime import stage

ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard ID for a key.

    ``shards`` is either a count of equally weighted shards numbered from 0, or a mapping of shard
    ID to weight. Keys are hashed as strings, so widening the key type does not change assignments.
    Null is treated as a regular key.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and weights must be positive and finite"
        )
    shard_structs_sql = ", ".join(
        f"named_struct('shard', {int(shard)}, 'weight', {float(weight)!r}D)"
        for shard, weight in weights.items()
    )

    def score_shard(candidate: Column) -> Column:
        hash_value = xxhash64(lit(seed), key.cast("string"), candidate["shard"])
        uniform = (shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)
        score = log(uniform) / candidate["weight"]
        return struct(score.alias("amount"), candidate["shard"].alias("shard"))

    return array_max(transform(expr(f"array({shard_structs_sql})"), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame, key_col: str, shards: ShardSpec, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard in pseudorandom order.

    Slots are unique within a shard. Rows with the same key, including null, share a shard and have
    consecutive slots. Existing ``shard`` and ``slot`` columns are replaced; no other column names
    are reserved.

    A shard does not need to fit in a single task. Rows are range-partitioned evenly, numbered
    within each partition, then offset by cumulative row counts. The offsets table has at most as
    many rows as there are partitions plus shards.
    """
    partition_col = unique_column_name(df, "slice")
    offset_col = unique_column_name(df, "first")
    tiebreak_col = unique_column_name(df, "tie")
    source_partition_col = unique_column_name(df, "origin")
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(col(key_col), shards, seed),
            "slot": xxhash64(lit(seed), col(key_col).cast("string")),
            tiebreak_col: row_hash(df),
            source_partition_col: spark_partition_id(),
        }
    )
    # Range boundaries are sampled, so materialise the result to give both consumers the same partitions.
    repartitioned_df = sharded_df.repartitionByRange(
        "shard", "slot", tiebreak_col, source_partition_col
    )
    staged_df = stage(
        repartitioned_df.withColumn(partition_col, spark_partition_id()).drop(
            source_partition_col
        )
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(partition_col)
    )
    counts_df = staged_df.groupBy("shard", partition_col).count()
    offsets_df = counts_df.select(
        "shard", partition_col, (cumulative_count - col("count")).alias(offset_col)
    )
    local_row_number = row_number().over(
        Window.partitionBy("shard", partition_col).orderBy("slot", tiebreak_col)
    )
    numbered_df = staged_df.withColumn("slot", local_row_number - 1).join(
        broadcast(offsets_df), ["shard", partition_col]
    )
    return numbered_df.withColumn("slot", col(offset_col) + col("slot")).drop(
        partition_col, offset_col, tiebreak_col
    )


def moves(
    df: DataFrame,
    key_col: str,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that change shard between two layouts, with ``from_shard`` and ``to_shard``."""
    from_shard, to_shard = (
        shard_for_key(col(key_col), layout, seed) for layout in (old_shards, new_shards)
    )
    return df.withColumns({"from_shard": from_shard, "to_shard": to_shard}).filter(
        "from_shard != to_shard"
    )


def write_shards(
    df: DataFrame, key_col: str, shards: ShardSpec, path: str, seed: int = 0
) -> None:
    """Write Parquet partitioned by shard, with files sorted by slot. ``path`` must not exist."""
    sharded_df = assign_shards(df, key_col, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)
