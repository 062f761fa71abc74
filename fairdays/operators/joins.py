"""Null-safe joins and skew-tolerant lookups."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fairdays.runtime import (
    BROADCAST_BYTES_CONF,
    checkpoint,
    get_configured_limit,
    get_shuffle_partitions,
)

_ROWS_PER_TASK = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The returned key columns come from ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], at_most: int) -> DataFrame:
    """Partition up to ``at_most`` rows for a join or aggregation on ``keys`` that are not skewed.

    Spark never splits evenly sized shuffle partitions, however large they get. If the session has
    too few, the rows are repartitioned into more, and the join or aggregation reuses that shuffle.
    """
    num_partitions = ceil(at_most / _ROWS_PER_TASK)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else df
    )


def deterministic_salt(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a salt that spreads rows over all shuffle partitions and is stable across retries."""
    return pmod(xxhash64(*columns), lit(get_shuffle_partitions(df.sparkSession)))


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with few rows per key.

    The table is broadcast if it is no larger than ``spark.fairdays.broadcastBytes``. Its size is
    measured, unless all its columns are numeric and ``at_most`` gives an upper bound on its rows.

    A larger table uses ``salted_join``, or an unsalted join if ``spread_by`` is empty.
    """
    if at_most is not None and all(
        isinstance(f.dataType, NumericType) for f in table.schema
    ):
        size_bytes = at_most * _fixed_row_bytes(table)
    else:
        table = checkpoint(table)
        size_bytes = table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    if size_bytes <= get_configured_limit(df.sparkSession, BROADCAST_BYTES_CONF):
        return null_safe_join(df, broadcast(table), keys, how)
    if not spread_by:
        return null_safe_join(df, table, keys, how)
    return salted_join(df, table, keys, spread_by, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup``, for a table that is known to grow with the data.

    ``df`` is salted by the ``spread_by`` columns, and each table row is replicated only for the
    salt values that occur with its key.
    """
    salted_df = df.withColumn("_salt", deterministic_salt(df, spread_by))
    replicated_df = null_safe_join(
        salted_df.select(*keys, "_salt").distinct(), table, keys
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row when broadcast, in bytes."""
    string_columns = [
        name for name, dtype in table.dtypes if dtype in ("string", "array<string>")
    ]
    return octet_length(concat_ws("", *string_columns)) + _fixed_row_bytes(table)


def _fixed_row_bytes(table: DataFrame) -> int:
    return 8 * (len(table.columns) + 1)
