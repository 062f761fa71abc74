"""Base class for streaming jobs.

A correction can arrive a year late and must still replace its row, which rules out watermarks.
Jobs therefore keep their state in warehouse tables and merge each micro-batch using precedence
columns in the data. This makes writes idempotent and independent of batch order.
IDs are only comparable within a feed, so each table should be written by a single stream.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fairdays.runtime import get_shuffle_partitions
from fairdays.sources.warehouse import Warehouse

_FILE_BYTES_PER_TASK = 32 << 20


class StreamJob(ABC):
    """Incrementally updates warehouse tables from a stream with schema ``input_schema``."""

    name: ClassVar[str]
    input_schema: ClassVar[StructType]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def watch(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of the Parquet files arriving in ``input_dir``.

        By default, the micro-batch size in bytes scales with the number of shuffle partitions.
        """
        spark = self.warehouse.spark
        reader = spark.readStream.schema(self.input_schema)
        if files_per_batch:
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
                input_dir
            )
        batch_bytes = get_shuffle_partitions(spark) * _FILE_BYTES_PER_TASK
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(input_dir)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint.

        With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Without one,
        it processes all available input and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/streams/{self.name}/progress",
            )
            .trigger(**trigger)
            .start()
        )
