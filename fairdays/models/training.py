"""Prepare training examples for MLlib."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fairdays.runtime import checkpoint, get_shuffle_partitions


def to_weighted_examples(examples_df: DataFrame) -> DataFrame:
    """Deduplicate the examples, adding a ``count`` column to use as the sample weight.

    This stops the cost of a solver iteration from growing with the history. Rows are partitioned
    and sorted deterministically, so the same examples give the same model even if the solver
    samples them.
    """
    weighted_df = examples_df.groupBy(*examples_df.columns).count()
    partitioned_df = weighted_df.repartition(
        get_shuffle_partitions(examples_df.sparkSession), *weighted_df.columns
    )
    return checkpoint(partitioned_df.sortWithinPartitions(*examples_df.columns))
