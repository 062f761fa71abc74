"""Parquet tables that can recover from a failed write without losing data.

Plain Parquet has no transactions: an overwrite deletes the old files before moving the new ones
in. Replacement rows are therefore staged next to the table first, and a status file
(``<table>.status``) points to them until they are committed. The next write completes any
interrupted commit. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fairdays import filesystem
from fairdays.operators.dedup import keep_last, merge_rows
from fairdays.operators.joins import null_safe_join, estimate_row_bytes
from fairdays.runtime import (
    BROADCAST_BYTES_CONF,
    get_configured_limit,
    run_concurrently,
)
from fairdays.schemas import conform_to_schema, empty_dataframe

log = logging.getLogger(__name__)

# Assumed ratio of in-memory size to Parquet size for a table of distinct names.
_DECOMPRESSION_FACTOR = 10

# Limits on how many files a shuffle-free write may produce beyond one per partition.
_EXTRA_FILES_PER_TASK = 4
_ROWS_PER_EXTRA_FILE = 10_000


class IncompleteWriteError(RuntimeError):
    """Raised when a table is being rewritten or its last rewrite was interrupted."""


@dataclass(frozen=True)
class Table:
    """A Parquet directory with an explicit schema. A table that does not exist reads as empty."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table has been fully written and not discarded since."""
        status = self._note()
        if "staged" in status:
            raise IncompleteWriteError(
                f"{self.path} is half written; rerun the job that writes it"
            )
        return not status and filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan([self.path] if self.exists() else [])

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast, based on its size on disk."""
        size_bytes = (
            filesystem.get_size_in_bytes(self.spark, self.path) if self.exists() else 0
        )
        return size_bytes * _DECOMPRESSION_FACTOR <= get_configured_limit(
            self.spark, BROADCAST_BYTES_CONF
        )

    def read_for_join(self) -> DataFrame:
        """Read all rows, adding a broadcast hint if the table is small enough."""
        return self.read().hint("broadcast") if self.is_small() else self.read()

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. The existing rows are preserved if computing ``df`` fails."""
        self.recover()
        if self.exists():
            self._replace_safely(df)
        else:
            self.discard()
            self._publish(df, "static")
            self._set_note()

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with the result of applying ``transform`` to it."""
        self.recover()
        self.overwrite(transform(self.read()))

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self.recover()
        if self.exists():
            self._writer(df).mode("append").parquet(self.path)
        else:
            self.overwrite(df)

    def discard(self) -> None:
        """Soft-delete the table: it is treated as missing, but files remain until the next write."""
        self._set_note(discarded=True)

    def recover(self) -> None:
        """Complete an interrupted rewrite, if any. Only the table's writer may call this."""
        status = self._note()
        if "staged" in status:
            staging_dir = self.path + status["staged"]
            log.warning(
                "Finishing an interrupted write to %s from %s", self.path, staging_dir
            )
            self._finish(**status)

    def _replace_safely(self, df: DataFrame) -> None:
        with filesystem.staging_folder(
            self.spark, f"{self.path}.staged"
        ) as staging_dir:
            self._stage(df, staging_dir)
            self._swap_in(staged=staging_dir.removeprefix(self.path), mode="static")

    def _stage(self, df: DataFrame, new_dir: str) -> DataFrame:
        conform_to_schema(df, self.schema).write.mode("append").parquet(new_dir)
        return self._staged(new_dir)

    def _swap_in(self, **status: str) -> None:
        self._set_note(**status)
        self._finish(**status)

    def _finish(self, staged: str, mode: str | None, kept: str | None = None) -> None:
        """Publish the ``staged`` rows if ``mode`` is set, then move in the files under ``kept``."""
        if mode:
            self._publish(self._staged(self.path + staged), mode)
        if kept and mode == "static":
            # A static overwrite leaves only the published partitions, and each move needs an
            # existing target directory.
            for name in filesystem.list_names(self.spark, self.path + kept):
                if "=" in name:
                    filesystem.make_directory(self.spark, f"{self.path}/{name}")
        if kept:
            self._set_note(staged=staged, mode=None, kept=kept)
            for name in filesystem.list_names(self.spark, self.path + kept):
                if "=" in name:
                    source = f"{self.path}{kept}/{name}"
                    target = f"{self.path}/{name}"
                    filesystem.move_files(self.spark, source, target)
        self._set_note()

    def _publish(self, df: DataFrame, mode: str) -> None:
        writer = (
            self._writer(df).mode("overwrite").option("partitionOverwriteMode", mode)
        )
        writer.parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self.schema).write

    def _staged(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _note(self) -> dict:
        return json.loads(
            filesystem.read_text_file(self.spark, f"{self.path}.status") or "{}"
        )

    def _set_note(self, **status: str | bool | None) -> None:
        filesystem.write_text_file(
            self.spark, f"{self.path}.status", json.dumps(status)
        )


@dataclass(frozen=True)
class DatePartitionedTable(Table):
    """A table partitioned by a date column, so that a change rewrites only affected partitions.

    Partition values are safe to collect to the driver: their number depends on the date range,
    not the data volume.
    """

    partition: str
    sort_by: Sequence[str] = ()
    gathers: bool = True

    def unshuffled(self) -> DatePartitionedTable:
        """Return a copy that writes without rebalancing, for rows already clustered by partition."""
        return replace(self, gathers=False)

    def fitted_to(self, df: DataFrame) -> DatePartitionedTable:
        """Scan ``df`` and return ``unshuffled()`` if that would write few files, else ``self``."""
        task_df = df.select(spark_partition_id().alias("task"), self.partition)
        metrics = (
            count("*"),
            F.max("task") + 1,
            F.sum("count"),
            collect_set(self.partition),
        )
        num_files, num_tasks, num_rows, dates = (
            task_df.groupBy(task_df.columns).count().agg(*metrics).first()
        )
        if not num_files:
            return self
        max_extra_files = min(
            num_tasks * _EXTRA_FILES_PER_TASK, num_rows // _ROWS_PER_EXTRA_FILE
        )
        return self.unshuffled() if num_files <= len(dates) + max_extra_files else self

    def partitions(self, since: date = date.min) -> list[date]:
        """Return the existing partition dates in ascending order, without listing their files."""
        names = filesystem.list_names(self.spark, self.path) if self.exists() else []
        prefix = f"{self.partition}="
        dates = (
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        )
        return sorted(day for day in dates if day >= since)

    def partitions_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in ``df``, in ascending order."""
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def read_partitions(self, dates: Iterable[date]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._scan(
            [self._folder(day) for day in sorted(self._stored_among(dates))]
        )

    def inspect(self, day: date) -> DataFrame:
        """Read one partition using the schema of its files rather than the declared schema."""
        return self.spark.read.parquet(self._folder(day))

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with the result of ``transform``, which must be deterministic.

        For a large table, only the latest partition is staged and then rewritten. The other
        partitions are written once and their files are moved into place.
        """
        self.recover()
        dates = self.partitions()
        if not dates or self.is_small():
            super().update(transform)
            return
        updated_df = conform_to_schema(transform(self.read()), self.schema)
        is_latest = col(self.partition).eqNullSafe(dates[-1])
        with filesystem.staging_folder(
            self.spark, f"{self.path}.staged"
        ) as staging_dir:
            run_concurrently(
                self.spark,
                lambda: self._writer(updated_df.filter(~is_latest)).parquet(
                    f"{staging_dir}/others"
                ),
                lambda: self._stage(
                    updated_df.filter(is_latest), f"{staging_dir}/latest"
                ),
            )
            suffix = staging_dir.removeprefix(self.path)
            self._swap_in(
                staged=f"{suffix}/latest", mode="static", kept=f"{suffix}/others"
            )

    def replace_partitions(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, preserving the other partitions.

        The rows are not staged, so use this only for data a rerun can recompute from other tables.
        """
        self.recover()
        if not self.exists():
            self.overwrite(df)
            return
        existing_dates = self._stored_among(dates)
        self._publish(df, "dynamic")
        if existing_dates:
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition)
            for day in existing_dates.difference(self.partitions_of(df)):
                empty_df.write.mode("overwrite").parquet(self._folder(day))

    def upsert(
        self,
        batch_df: DataFrame,
        key_cols: Sequence[str],
        order: Sequence[str],
        batch_wins: bool = True,
        touched: Sequence[date] | None = None,
        distinct: bool = False,
    ) -> list[date]:
        """Upsert a batch (see ``merge_rows``) and return the affected partitions.

        A key must always map to the same partition. If all the batch's partitions are known, pass
        them as ``touched``; staging is skipped when all of them are new. Set ``distinct`` if the
        batch's keys are known to be unique, so that it need not be deduplicated.

        The batch is computed once, and only existing rows with a matching key are ranked against
        it. Unmatched rows are copied once, without a shuffle, to files that are then moved into
        place. If the keys are too large to broadcast, all existing rows in the affected partitions
        are ranked in a single shuffle that also clusters them by partition.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            return df if distinct else keep_last(df, key_cols, order or key_cols)

        self.recover()
        incoming_df = conform_to_schema(batch_df, self.schema)
        if touched is not None and not self._stored_among(touched):
            if touched:
                self.append(deduplicate(incoming_df))
            return sorted(touched)
        if not self.exists():
            self.overwrite(deduplicate(incoming_df))
            if not (touched := self.partitions()):
                self.discard()
            return touched

        with filesystem.staging_folder(
            self.spark, f"{self.path}.staged"
        ) as staging_dir:
            observation = Observation()
            key_bytes = zeroifnull(
                F.sum(estimate_row_bytes(incoming_df.select(*key_cols)))
            )
            metrics = collect_set(self.partition).alias("touched"), key_bytes.alias(
                "size"
            )
            incoming_df = self._stage(
                incoming_df.observe(observation, *metrics), f"{staging_dir}/batch"
            )
            touched, size = observation.get["touched"], observation.get["size"]
            if existing_dates := self._stored_among(touched):
                existing_df = self._scan([self._folder(day) for day in existing_dates])
                matched_df, unmatched_df = self.divide(
                    existing_df, incoming_df.select(*key_cols), size
                )
                if self._can_broadcast(size):
                    target, conflicting_df = self, (
                        matched_df.limit(0) if batch_wins else matched_df
                    )
                    merged_df = merge_rows(
                        conflicting_df, incoming_df, key_cols, order, batch_wins
                    )
                else:
                    target, range_cols = self.unshuffled(), [
                        *dict.fromkeys([self.partition, *key_cols])
                    ]
                    merged_df = merge_rows(
                        existing_df,
                        incoming_df,
                        range_cols,
                        order,
                        batch_wins,
                        in_order=True,
                    )
                run_concurrently(
                    self.spark,
                    lambda: self._by_partition(unmatched_df).parquet(
                        f"{staging_dir}/kept"
                    ),
                    lambda: self._stage(merged_df, f"{staging_dir}/merged"),
                )
                suffix = staging_dir.removeprefix(self.path)
                target._swap_in(
                    staged=f"{suffix}/merged", mode="dynamic", kept=f"{suffix}/kept"
                )
            elif touched:
                self.append(deduplicate(incoming_df))
        return sorted(touched)

    def divide(
        self, existing_df: DataFrame, keys_df: DataFrame, size: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``existing_df`` into rows that may match a key in ``keys_df`` and rows that do not.

        ``size`` is the size of the keys in bytes. If they are too large to broadcast, every row is
        treated as a possible match, since the join would cost more than it saves.
        """
        if not self._can_broadcast(size):
            return existing_df, existing_df.limit(0)
        broadcast_df = keys_df.hint("broadcast")
        matched_df, unmatched_df = (
            null_safe_join(existing_df, broadcast_df, keys_df.columns, how)
            for how in ("semi", "anti")
        )
        return matched_df, unmatched_df

    def _can_broadcast(self, size: int) -> bool:
        return size <= get_configured_limit(self.spark, BROADCAST_BYTES_CONF)

    def _stored_among(self, dates: Iterable[date]) -> set[date]:
        if not self.exists():
            return set()
        return {
            day for day in dates if filesystem.exists(self.spark, self._folder(day))
        }

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.partition}={day}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = conform_to_schema(df, self.schema)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return self._by_partition(
            df.hint("rebalance", self.partition) if self.gathers else df
        )

    def _by_partition(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(self.partition, *self.sort_by)
        return sorted_df.write.partitionBy(self.partition)
