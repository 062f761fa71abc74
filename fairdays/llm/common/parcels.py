"""Compact shuffle of small per-word records, at a few bytes per record.

Each Spark row costs about 20 bytes and a microsecond per shuffle. To reduce that overhead, all
integer records that one block sends to another are varint-encoded into a single row, a message.
Spark shuffles and stores messages like any other rows. Encoding is vectorized across receivers, so
a single-record message costs no more than a plain row.

Each receiver gets its messages sorted by sender. A block that sends records sorted by receiver
therefore gets the responses in request order, so responses do not need to include the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from fairdays.llm.common.arrays import lengths_to_offsets, run_start_mask
from fairdays.llm.common.columns import (
    blocks,
    iter_group_batches,
    limit_arrow_batch_size,
)
from fairdays.llm.common.words import to_binary_array, flatten_to_bytes

_MESSAGE_SCHEMA = "topic string, receiver long, sender long, records long, payload binary, amount double"
_MESSAGE_FIELDS = [field.split()[0] for field in _MESSAGE_SCHEMA.split(", ")]


@dataclass(frozen=True)
class Topic:
    """A record type with ``width`` integer columns. If ``ascending``, the first is delta-encoded."""

    name: str
    width: int = 1
    ascending: bool = False

    def send(
        self, sender: int, receivers: np.ndarray | int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Encode records as messages. Records for the same receiver must be contiguous."""
        records = np.column_stack(
            [column.astype(np.int64, copy=False) for column in columns]
        )
        receivers = np.broadcast_to(receivers, len(records))
        run_starts = np.flatnonzero(run_start_mask(receivers))
        if self.ascending:
            first_values = records[run_starts, 0]
            records[1:, 0] = np.diff(records[:, 0])
            records[run_starts, 0] = first_values
        data, offsets = _encode_varints(records.ravel().view(np.uint64))
        bounds = np.append(run_starts, len(records))
        payloads = to_binary_array(data, offsets[bounds * self.width])
        amounts = pa.nulls(len(run_starts), pa.float64())
        return _build_message_batch(
            self.name, receivers[run_starts], sender, np.diff(bounds), payloads, amounts
        )

    def read(self, batch: pa.RecordBatch) -> np.ndarray:
        """Decode this topic's records from a message batch, returning one array per column."""
        messages = self.among(batch)
        data, _ = flatten_to_bytes(messages["payload"])
        columns = _decode_varints(data).view(np.int64).reshape(-1, self.width).T.copy()
        if self.ascending:
            counts = messages["records"].to_numpy()
            prefix_sums = lengths_to_offsets(columns[0])
            columns[0] = prefix_sums[1:] - np.repeat(
                prefix_sums[lengths_to_offsets(counts)[:-1]], counts
            )
        return columns

    def senders(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the sender of each record returned by ``read``."""
        messages = self.among(batch.drop_columns("payload"))
        return np.repeat(messages["sender"].to_numpy(), messages["records"].to_numpy())

    def among(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Filter a batch to this topic's messages without decoding them."""
        return batch.filter(pc.equal(batch["topic"], self.name))


def emit_metrics(sender: int, **metrics: float) -> pa.RecordBatch:
    """Build metric messages, addressed to the sender itself, for ``collect_metrics`` to sum."""
    batches = (
        _build_message_batch(
            name, [sender], sender, [0], pa.array([b""]), pa.array([float(value)])
        )
        for name, value in metrics.items()
    )
    return pa.concat_batches(list(batches))


def collect_metrics(messages: DataFrame) -> dict[str, float]:
    """Return the sum of each metric in a message DataFrame, keyed by metric name."""
    return dict(
        messages.filter("amount IS NOT NULL").groupBy("topic").sum("amount").collect()
    )


def filter_by_topic(messages: DataFrame, *topics: Topic) -> DataFrame:
    """Return the messages that belong to any of the given topics."""
    return messages.filter(col("topic").isin([topic.name for topic in topics]))


MessageHandler = Callable[[int, pa.RecordBatch], Iterable[pa.RecordBatch]]


def map_blocks(df: DataFrame, handler: MessageHandler, block_bytes: int) -> DataFrame:
    """Apply ``handler(address, block)`` to each block of rows and return the resulting messages.

    The first column of ``df`` must be the text. Block boundaries depend on row order, so unless the
    rows are read directly from files, checkpoint the result before shuffling it. Otherwise a
    retried task could produce different blocks than the original attempt.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, block_bytes):
                yield from handler(block["_address"][0].as_py(), block)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("_address", monotonically_increasing_id()).mapInArrow(
        process_partition, _MESSAGE_SCHEMA
    )


def shuffle_and_apply(
    handler: MessageHandler, *message_dfs: DataFrame, schema: str = _MESSAGE_SCHEMA
) -> DataFrame:
    """Shuffle messages by receiver and apply ``handler(receiver, messages)`` to each group."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for messages in iter_group_batches(batches, "receiver"):
            yield from handler(messages["receiver"][0].as_py(), messages)

    shuffled = reduce(DataFrame.unionByName, message_dfs).repartition("receiver")
    return shuffled.sortWithinPartitions("receiver", "sender").mapInArrow(
        process_partition, schema
    )


def _build_message_batch(
    topic: str,
    receivers: Iterable[int],
    sender: int,
    record_counts: Iterable[int],
    payloads: pa.Array,
    amounts: pa.Array,
) -> pa.RecordBatch:
    topics, senders = (pa.repeat(value, len(payloads)) for value in (topic, sender))
    receivers, record_counts = (
        pa.array(values, pa.int64()) for values in (receivers, record_counts)
    )
    return pa.record_batch(
        [topics, receivers, senders, record_counts, payloads, amounts],
        names=_MESSAGE_FIELDS,
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode as unsigned LEB128: seven bits per byte, lowest first, plus a continuation bit."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= np.uint64(1 << shift)
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        continued = np.flatnonzero(values > 127)
        values = values[continued] >> np.uint64(7)
        positions = positions[continued] + 1
    data[offsets[1:] - 1] &= 127
    return data, offsets


def _decode_varints(encoded: bytes) -> np.ndarray:
    data = np.frombuffer(encoded, np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << np.uint64(7) | data[positions] & 127
        continued = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[continued]
        positions = positions[continued] - 1
    return values
