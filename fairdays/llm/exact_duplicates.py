"""Exact deduplication that shuffles only candidate duplicates.

Uses the distributed single-shot Bloom filter of Sanders, Schlag and Müller (IEEE Big Data 2013).

1. Each partition sorts short fingerprints of its texts and sends them, Golomb-coded, to the owner
   of each fingerprint range. This costs a few bytes per row.
2. Each owner responds with a bitmap of the fingerprints it received more than once.
3. The input is scanned again, and each partition loads its bitmaps from the shared directory. The
   flagged rows are candidate duplicates. Only those are shuffled and compared byte by byte.

Texts are equal if they are identical after ASCII lowercasing; null is treated as an empty string.
The input is scanned several times, so it should be materialized. Executors read the shared
directory with PyArrow, so it must be on a filesystem that PyArrow can access.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    translate,
    when,
)

from fairdays import filesystem
from fairdays.llm import golomb
from fairdays.llm.common.columns import (
    BLOCK_BYTES,
    blocks,
    iter_group_batches,
    limit_arrow_batch_size,
    per_block,
    row_hash,
    unique_column_name,
    sanitize_text,
)
from fairdays.llm.common.words import hash_strings
from fairdays.operators.joins import salted_join
from fairdays.runtime import new_scratch_path, get_shared_dir, stage

EXTRA_FINGERPRINT_BITS = 10
ROWS_PER_PARTITION = 100_000

_SENDERS_PER_DIRECTORY = 16
_MESSAGE_SCHEMA = "owner long, sender long, size long, width long, code binary"


def duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    spare_bits: int = EXTRA_FINGERPRINT_BITS,
    rows_per_owner: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return each row's id with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    In each group of equal texts, the row with the largest id is kept; null ids sort lowest. Exactly
    one row per group is ``kept``, even if that row appears more than once. ``text_sha256`` is the
    digest of the lowercased text. Other columns are ignored, and empty input gives an empty result.

    About one in ``2 ** spare_bits`` unique texts is a false positive and is shuffled unnecessarily.
    This does not affect the result.
    """
    df = documents.select(col(id_column).alias("id"), col(text).alias("text"))
    spark = df.sparkSession
    with filesystem.staging_folder(
        spark, f"{get_shared_dir(spark)}/bitmaps"
    ) as bitmap_dir:
        exchange = _run_fingerprint_exchange(
            df, "text", bitmap_dir, spare_bits, rows_per_owner
        )
        flagged = _flag_duplicate_candidates(df, "text", exchange, "mark").withColumn(
            "data", _lowercase_bytes("text")
        )
        hashed = stage(
            flagged.select(
                "id",
                sha2("data", 256).alias("text_sha256"),
                when(col("mark"), col("data")).alias("suspect"),
                monotonically_increasing_id().alias("serial"),
            )
        )
    unique_rows = hashed.filter("suspect IS NULL").selectExpr(
        "id", "id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )

    # Group on the full text bytes. The digest is only the key for joining groups back to rows.
    candidates = hashed.filter("suspect IS NOT NULL")
    groups = candidates.groupBy("text_sha256", "suspect").agg(
        F.max(struct("id", "serial")).alias("keeper"), count("*").alias("group_size")
    )
    members = salted_join(
        candidates.drop("suspect"),
        stage(groups.drop("suspect")),
        ["text_sha256"],
        ["serial"],
    )
    grouped_rows = members.selectExpr(
        "id",
        "keeper.id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "text_sha256",
    )
    return unique_rows.unionByName(grouped_rows).withColumnRenamed("id", id_column)


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    spare_bits: int = EXTRA_FINGERPRINT_BITS,
    rows_per_owner: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return the rows that ``duplicate_groups`` keeps, with all columns unchanged.

    Ties between rows with equal texts and equal ids are broken by a hash of all columns.
    """
    bitmap_dir = new_scratch_path(documents.sparkSession, "bitmaps")
    exchange = _run_fingerprint_exchange(
        documents, text, bitmap_dir, spare_bits, rows_per_owner
    )
    flag_column, rank_column = (
        unique_column_name(documents, name) for name in ("suspect", "rank")
    )
    flagged = _flag_duplicate_candidates(documents, text, exchange, flag_column)
    dedup_window = Window.partitionBy(_lowercase_bytes(text)).orderBy(
        desc(id_column), row_hash(documents)
    )
    ranked = flagged.filter(isnotnull(flag_column)).withColumn(
        rank_column, row_number().over(dedup_window)
    )
    deduplicated = ranked.filter(col(rank_column) == 1).drop(rank_column, flag_column)
    return flagged.filter(isnull(flag_column)).drop(flag_column).union(deduplicated)


def _flag_duplicate_candidates(
    df: DataFrame, text: str, exchange: _FingerprintExchange, name: str
) -> DataFrame:
    """Add a column that is true for candidate duplicates and null for other rows.

    The Python worker returns only this flag. It runs faster than the scan, and Spark does not read
    results while the worker is still accepting input, so returning the texts would fill the socket
    buffers in both directions and could deadlock.
    """
    sender_column = unique_column_name(df, "sender")
    is_candidate = per_block(exchange.suspects, "boolean", text, col(sender_column))
    return (
        df.withColumn(sender_column, spark_partition_id())
        .withColumn(name, is_candidate)
        .drop(sender_column)
    )


def _lowercase_bytes(text: str) -> Column:
    """Return the deduplication key: the ASCII-lowercased text as binary."""
    return translate(sanitize_text(text), ascii_uppercase, ascii_lowercase).cast(
        "binary"
    )


def _run_fingerprint_exchange(
    df: DataFrame, text: str, bitmap_dir: str, spare_bits: int, rows_per_owner: int
) -> _FingerprintExchange:
    """Exchange fingerprints and write the responses to a new directory, partitioned by sender."""
    spark = df.sparkSession
    row_count = max(df.count(), 1)
    limit_arrow_batch_size(spark)
    num_owners = -(-row_count // rows_per_owner)
    range_size = -(-(row_count << spare_bits) // num_owners)
    exchange = _FingerprintExchange(
        num_owners, range_size, filesystem.qualify_path(spark, bitmap_dir)
    )
    requests = df.select(sanitize_text(text)).mapInArrow(exchange.send, _MESSAGE_SCHEMA)
    shuffled = requests.repartition("owner").sortWithinPartitions("owner")
    responses = shuffled.mapInArrow(
        exchange.answer, f"{_MESSAGE_SCHEMA}, repeated binary"
    )
    bucketed = responses.withColumn(
        "senders", expr(f"sender div {_SENDERS_PER_DIRECTORY}")
    )
    bucketed.repartition("senders").write.mode("append").partitionBy("senders").parquet(
        bitmap_dir
    )
    return exchange


@dataclass
class _FingerprintExchange:
    """The three steps of the distributed Bloom filter.

    Owner ``n`` handles the fingerprint range ``[n * span, (n + 1) * span)``.
    """

    owners: int
    span: int
    folder: str
    _answers: dict[int, tuple[pa.Array, pa.Array]] = field(default_factory=dict)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode this partition's fingerprints as one message per owner.

        Each fingerprint is sent at most twice, which is enough to detect a duplicate.
        """
        fingerprint_chunks = [
            self._fingerprints(pc.ascii_lower(block.column(0)))
            for batch in batches
            for block in blocks(batch, BLOCK_BYTES)
        ]
        if not fingerprint_chunks:
            return
        distinct, counts = np.unique(
            np.concatenate(fingerprint_chunks), return_counts=True
        )
        owner_ids, values = np.divmod(
            np.repeat(distinct, counts.clip(max=2)), self.span
        )
        owners, sizes = np.unique(owner_ids, return_counts=True)
        bit_width = golomb.optimal_bit_width(self.span / sizes.mean())
        yield pa.record_batch(
            {
                "owner": owners,
                "sender": np.full_like(owners, TaskContext.get().partitionId()),
                "size": sizes,
                "width": np.full_like(owners, bit_width),
                "code": golomb.encode(values, sizes, bit_width),
            }
        )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return each message in full with its duplicate bitmap, since senders are stateless."""
        for messages in iter_group_batches(batches, "owner"):
            values, sizes = _decode_messages(messages)
            _, inverse, counts = np.unique(
                values, return_inverse=True, return_counts=True
            )
            yield messages.append_column(
                "repeated", golomb.pack_flags(counts[inverse] > 1, sizes)
            )

    def suspects(self, texts: pa.Array, senders: pa.Array) -> pa.Array:
        """Return true for texts whose fingerprint was flagged as a duplicate, and null otherwise.

        Spark may partition the input differently between scans, for example after executor loss.
        A row that has changed partition is then looked up in all responses from its owner, so its
        flag stays the same.
        """
        sender = senders[0].as_py()
        if sender not in self._answers:
            partition_path = f"/senders={sender // _SENDERS_PER_DIRECTORY}"
            chunks = [
                np.zeros((2, 0), np.int64),
                *self._read(partition_path, pc.field("sender") == sender),
            ]
            values, flags = np.concatenate(chunks, axis=1)
            self._answers = {sender: (pa.array(values), pa.array(flags > 0))}
        values, flags = self._answers[sender]

        fingerprints = self._fingerprints(pc.ascii_lower(texts))
        row_flags = flags.take(pc.index_in(fingerprints, values))
        is_candidate = np.array(row_flags.fill_null(False))
        if row_flags.null_count:
            owners = np.unique(
                fingerprints[np.asarray(row_flags.is_null())] // self.span
            )
            for values, flags in self._read("", pc.field("owner").isin(owners)):
                is_candidate |= np.isin(fingerprints, values[flags > 0])
        return pa.array(is_candidate, mask=~is_candidate)

    def _fingerprints(self, lowercased_texts: pa.Array) -> np.ndarray:
        return (
            hash_strings(lowercased_texts) % np.uint64(self.owners * self.span)
        ).astype(np.int64)

    def _read(self, subpath: str, predicate: pc.Expression) -> Iterator[np.ndarray]:
        """Yield batches of fingerprints and flags from stored responses that match ``predicate``."""
        fs, root = pyarrow.fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", self.folder)
        )
        if fs.get_file_info(root + subpath).type == pyarrow.fs.FileType.Directory:
            responses = ds.dataset(root + subpath, filesystem=fs)
            for messages in responses.to_batches(filter=predicate, use_threads=False):
                values, sizes = _decode_messages(messages)
                values += np.repeat(messages["owner"].to_numpy(), sizes) * self.span
                yield np.array(
                    [values, golomb.unpack_flags(messages["repeated"], sizes)]
                )


def _decode_messages(messages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sizes = messages["size"].to_numpy()
    return golomb.decode(messages["code"], sizes, messages["width"].to_numpy()), sizes
