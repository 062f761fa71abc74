"""Exact descriptive statistics for a few very large groups.

Spark's exact ``percentile`` holds all distinct values of a group in the memory of one task. This
module counts the values first and derives the quartiles from a distributed cumulative count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    min_by,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from fairdays.operators.joins import null_safe_join
from fairdays.operators.ordering import with_running_total
from fairdays.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per group, checkpointed for reuse."""
    return checkpoint(
        df.filter("value IS NOT NULL").groupBy(*group_cols, "value").count()
    )


def describe(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles from ``value_counts``.

    One row per group is broadcast, so groups must be low-cardinality (columns, seasons, dates).
    """
    value = col("value")
    count = col("count")
    group_size = col("value_count")
    totals = counts.groupBy(*group_cols).agg(
        F.sum(count).alias("value_count"),
        (F.sum(value * count) / F.sum(count)).alias("mean"),
    )
    cumulative_counts = with_running_total(
        counts, group_cols, ["value"], count, "through"
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("through") > index, value))

    def quantile(q: float) -> Column:
        position = (group_size - 1) * q
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position % 1)

    sum_of_squares = F.sum((value - col("mean")) ** 2 * count)
    return (
        null_safe_join(cumulative_counts, broadcast(totals), group_cols)
        .groupBy(*group_cols, "value_count", "mean")
        .agg(
            sqrt(try_divide(sum_of_squares, group_size - 1)).alias("stddev"),
            F.min(value).alias("minimum"),
            *(quantile(q).alias(name) for name, q in QUARTILES.items()),
            F.max(value).alias("maximum"),
        )
    )


def pearson_correlation(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over rows with both values; null if either is constant.

    Constant columns are detected by comparing min and max, because a variance merged from partial
    aggregates may not be exactly 0.
    """

    def has_variance(value: Column, other: Column) -> Column:
        paired = when(other.isNotNull(), value)
        return F.min(paired) < F.max(paired)

    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(
        has_variance(x, y) & has_variance(y, x), try_divide(regr_sxy(y, x), denominator)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    sort_key = when(col(value_col).isNotNull(), struct(-col(count_col), col(value_col)))
    return min_by(value_col, sort_key)
