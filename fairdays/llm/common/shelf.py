"""Checkpoints for intermediate DataFrames, deleted as soon as a job no longer needs them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fairdays.runtime import staged

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointStore:
    """Manages checkpoints in the shared directory. They can be dropped in any order."""

    def __init__(self) -> None:
        self._tables: dict[DataFrame, ExitStack] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a new checkpoint and return the checkpointed DataFrame."""
        stack = ExitStack()
        checkpoint = stack.enter_context(staged(df))
        self._tables[checkpoint] = stack
        return checkpoint

    def drop(self, *checkpoints: DataFrame) -> None:
        """Delete checkpoints created by ``store``."""
        for checkpoint in checkpoints:
            self._tables.pop(checkpoint).close()

    def clear(self) -> None:
        """Delete all remaining checkpoints."""
        self.drop(*self._tables)


@contextmanager
def open_shelf(spark: SparkSession) -> Iterator[CheckpointStore]:
    """Yield a ``CheckpointStore`` that is cleared on exit.

    Within the context, Spark deletes each job's shuffle files as soon as the job finishes. Only
    the checkpoints are needed to recover from executor loss.
    """
    checkpoints = CheckpointStore()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield checkpoints
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        checkpoints.clear()
