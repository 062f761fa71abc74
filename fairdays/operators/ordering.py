"""Skew-tolerant row numbering, running totals and top-N selection.

A plain window sends each group, or the whole table if unpartitioned, to a single task. Here, data
too large for one task is range-partitioned by its sort order. The ranges are processed in parallel
and combined using one summary row each.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from fairdays.operators.joins import null_safe_join, deterministic_salt
from fairdays.runtime import (
    SKEW_THRESHOLD_ROWS_CONF,
    checkpoint,
    get_configured_limit,
    get_shuffle_partitions,
    stage,
)

RANGE_ID = "_slice"

# Part files have five-digit numbers; beyond that, file name order would not match row order.
MAX_PARTITIONS = 100_000

_BUCKETS_PER_TASK = 16
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1


def split_skewed_groups(
    df: DataFrame, group_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and skewed groups (``None`` if there are none)."""
    _, unskewed_df, skewed_df = count_and_split_skewed_groups(df, group_by)
    return unskewed_df, skewed_df


def count_and_split_skewed_groups(
    df: DataFrame, group_by: Sequence[str]
) -> tuple[int, DataFrame, DataFrame | None]:
    """Return the row count and the two results of ``split_skewed_groups`` in a single pass.

    Rows are counted per hash bucket, which needs almost no shuffle. A bucket is skewed if it
    exceeds both the configured threshold and half of one task's share of the rows. Only skewed
    bucket IDs, at most two per task, are collected.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    bucket = pmod(xxhash64(*group_by), lit(num_partitions * _BUCKETS_PER_TASK))
    threshold = f"greatest({get_configured_limit(spark, SKEW_THRESHOLD_ROWS_CONF)}, sum(count) OVER () / {2 * num_partitions})"
    bucket_counts_df = df.groupBy(bucket.alias("bucket")).count()
    flagged_df = bucket_counts_df.selectExpr(
        "count", f"IF(count > {threshold}, bucket, NULL) AS hot"
    )
    row_count, skewed_buckets = flagged_df.agg(
        zeroifnull(F.sum("count")), collect_list("hot")
    ).first()
    if not skewed_buckets:
        return row_count, df, None
    return (
        row_count,
        df.filter(~bucket.isin(skewed_buckets)),
        df.filter(bucket.isin(skewed_buckets)),
    )


def with_range_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``RANGE_ID``, which numbers consecutive, evenly sized range partitions of ``order``.

    Range boundaries are sampled, so the result is materialised to give all readers the same IDs.
    """
    return stage(
        df.repartitionByRange(*order).withColumn(RANGE_ID, spark_partition_id())
    )


def with_global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "position",
    first: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Number all rows consecutively by ``order``. Only one count per partition is collected.

    Range partitioning is skipped if ``at_most``, an upper bound on the row count, fits in one task.
    """
    if at_most is not None and at_most <= get_configured_limit(
        df.sparkSession, SKEW_THRESHOLD_ROWS_CONF
    ):
        single_partition_df = df.repartition(1).sortWithinPartitions(*order)
        return single_partition_df.withColumn(
            output_col, monotonically_increasing_id() + first
        )
    local_index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = checkpoint(
        sorted_df.withColumns({RANGE_ID: spark_partition_id(), output_col: local_index})
    )
    range_sizes = dict(indexed_df.groupBy(RANGE_ID).count().collect())
    preceding_sizes = (
        range_sizes.get(range_id, 0) for range_id in range(max(range_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=first)
    )
    return indexed_df.withColumn(
        output_col, expr(f"array({offsets})[{RANGE_ID}] + {output_col}")
    ).drop(RANGE_ID)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""

    def cumulative_sum(
        frame_end: int, value: Column, partition_by: Sequence[str], order_by: Sequence
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.sum(value).over(window)

    unskewed_df, skewed_df = split_skewed_groups(df, group_by)
    unskewed_totals_df = unskewed_df.withColumn(
        output_col, cumulative_sum(0, amount, group_by, order)
    )
    if skewed_df is None:
        return unskewed_totals_df

    partitioned_df = with_range_id(skewed_df, [*group_by, *order])
    range_keys = [*group_by, RANGE_ID]
    # Only a range's first group can start in an earlier range, so this has at most one row per range.
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *range_keys,
            cumulative_sum(-1, col("_amount"), group_by, [RANGE_ID]).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    return unskewed_totals_df.unionByName(
        null_safe_join(partitioned_df, broadcast(offsets_df), range_keys, "left")
        .withColumn(
            output_col,
            cumulative_sum(0, amount, range_keys, order) + zeroifnull("_carried"),
        )
        .drop(RANGE_ID, "_carried")
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``, for a few very large groups.

    Spark applies a window group limit before the shuffle, but only for ``n`` up to a threshold.
    Above it, groups are salted by the ``spread_by`` columns and first reduced to ``n`` rows per salt.
    """

    def take_top_n(candidates_df: DataFrame, *extra_keys: Column) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*group_by, *extra_keys).orderBy(*order)
        )
        return candidates_df.withColumn("position", position).filter(
            col("position") <= n
        )

    uses_group_limit = n <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF))
    return take_top_n(
        df if uses_group_limit else take_top_n(df, deterministic_salt(df, spread_by))
    )
