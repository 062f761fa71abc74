"""Helpers for applying vectorised functions to text columns in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from fairdays.llm.common.arrays import lengths_to_offsets, run_start_mask

BLOCK_BYTES = 3_500_000

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 10_000_000

# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 16


def sanitize_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def total_text_bytes(df: DataFrame, text: Column | str) -> int:
    """Return the size of a text column in bytes, including per-row overhead; always at least 1."""
    return (
        df.agg(F.sum(zeroifnull(octet_length(text)) + _ROW_OVERHEAD_BYTES)).first()[0]
        or 1
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few blocks, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, which by default can be 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)


def blocks(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into blocks balanced by the byte size of its first column.

    Unused memory is released to the OS afterwards, because Python workers are reused across tasks.
    """
    offsets = lengths_to_offsets(
        pc.binary_length(batch.column(0)).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    total_bytes = max(offsets[-1], 1)
    block_ids = offsets[:-1] * -(-total_bytes // block_bytes) // total_bytes
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(block_ids)), len(batch)]
    ):
        yield batch.slice(start, end - start)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def per_block(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *others: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to blocks of rows from ``text`` and ``others``."""

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(pa.RecordBatch.from_struct_array(batch), block_bytes):
                yield function(*block.columns)

    limit_arrow_batch_size(SparkSession.active())
    inputs = [
        column.alias(f"_{n}") for n, column in enumerate([sanitize_text(text), *others])
    ]
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply_to_blocks, result_type).asNondeterministic()(
        F.struct(*inputs)
    )


def iter_group_batches(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition that is sorted by the integer columns ``keys``."""
    group_slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(*key_columns)), len(batch)]
        ):
            group_key = [column[start] for column in key_columns]
            if group_slices and group_key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = group_key
    if group_slices:
        yield pa.concat_batches(group_slices)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{base_name}{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns, for use as a deterministic tie-breaker."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return xxhash64(F.struct(*quoted_names).cast("string"))


def require_integer_column(df: DataFrame, column: str) -> None:
    """Raise TypeError unless a column holds whole numbers."""
    data_type = df.schema[column].dataType
    if not isinstance(data_type, IntegralType):
        raise TypeError(
            f"{column} must hold whole numbers, not {data_type.simpleString()}"
        )
