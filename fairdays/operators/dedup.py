"""Deduplicate and upsert rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit, row_number

from fairdays.operators.joins import null_safe_join, estimate_row_bytes
from fairdays.operators.ordering import MAX_PARTITIONS, count_and_split_skewed_groups
from fairdays.runtime import BROADCAST_BYTES_CONF, checkpoint, get_configured_limit

_ROWS_PER_RANGE = 500_000


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key. Null is a valid key, and nulls sort first.

    Spark plans the rank filter as a window group limit on both sides of the shuffle. Each map
    task therefore emits at most one row per key, however many duplicates that key has.
    """
    latest_first = Window.partitionBy(*key).orderBy(*(desc(name) for name in order))
    ranked_df = rows.withColumn("_rank", row_number().over(latest_first))
    return ranked_df.filter("_rank = 1").drop("_rank")


def keep_last_in_order(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``keep_last``, leaving the result range-partitioned and sorted by ``key``.

    A sorted export or a time-partitioned table then needs no additional shuffle. ``rows`` should
    come straight from files: they are scanned beforehand to choose the range boundaries and to
    detect skewed keys, which are deduplicated first.
    """
    row_count, unskewed_df, skewed_df = count_and_split_skewed_groups(rows, key)
    reduced_df = (
        unskewed_df
        if skewed_df is None
        else unskewed_df.unionByName(keep_last(skewed_df, key, order))
    )
    num_partitions = min(row_count // _ROWS_PER_RANGE, MAX_PARTITIONS)
    partition_args = (
        [num_partitions]
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else []
    )
    return keep_last(reduced_df.repartitionByRange(*partition_args, *key), key, order)


def keep_last_of_repeats(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``keep_last``, optimised for stored rows with sparse duplicates.

    Use this when duplicates occur under only a few values of the first key column. Only the keys
    are shuffled to find those values, and rows with any other value are not shuffled.
    """
    duplicate_keys_df = rows.groupBy(*key).count().filter("count > 1")
    affected_keys_df = checkpoint(duplicate_keys_df.select(key[0]).distinct())
    size_bytes = affected_keys_df.agg(
        F.sum(estimate_row_bytes(affected_keys_df))
    ).first()[0]
    if size_bytes is None:
        return rows
    if size_bytes > get_configured_limit(rows.sparkSession, BROADCAST_BYTES_CONF):
        return keep_last_in_order(rows, key, order)
    broadcast_keys_df = broadcast(affected_keys_df)
    affected_df, unaffected_df = (
        null_safe_join(rows, broadcast_keys_df, key[:1], how)
        for how in ("semi", "anti")
    )
    return unaffected_df.unionByName(keep_last_in_order(affected_df, key, order))


def merge_rows(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    batch_wins: bool = True,
    in_order: bool = False,
) -> DataFrame:
    """Upsert ``batch_df`` into ``existing_df``, keeping one row per key. Columns match by name.

    With ``batch_wins``, a batch row replaces the existing row and ``order`` only resolves duplicates
    within the batch. Otherwise ``order`` takes precedence, so batches may arrive out of order. With
    ``in_order``, the result is partitioned and sorted as in ``keep_last_in_order``.
    """
    combined_df = existing_df.withColumn("_in_batch", lit(False)).unionByName(
        batch_df.withColumn("_in_batch", lit(True)), allowMissingColumns=True
    )
    precedence = ["_in_batch", *order] if batch_wins else [*order, "_in_batch"]
    deduplicate = keep_last_in_order if in_order else keep_last
    return deduplicate(combined_df, key, precedence).drop("_in_batch")
