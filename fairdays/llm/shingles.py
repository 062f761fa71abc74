"""Word shingle sets and the corpus-wide document frequency of each shingle.

Texts are split on ASCII whitespace, with A to Z lower-cased. A text's shingle set holds its distinct
n-grams of ``width`` words. A shorter text has a single shingle, and a text without words has none.
Shingles are compared by 64-bit hash, so for two sets of a million shingles, the probability that a
collision miscounts one shingle is about 1 in 10^7.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fairdays.llm.common.arrays import (
    unique_with_inverse,
    mixed,
    lengths_to_offsets,
    lengths_to_list_indices,
    concat_ranges,
    run_start_mask,
    stable_argsort,
    sum_by_group,
)
from fairdays.llm.common.columns import total_text_bytes, sanitize_text
from fairdays.llm.common.parcels import (
    Topic,
    filter_by_topic,
    shuffle_and_apply,
    map_blocks,
)
from fairdays.llm.common.shelf import CheckpointStore
from fairdays.llm.common.words import (
    NON_WHITESPACE_BYTES,
    TokenizedBlock,
    to_binary_array,
    hash_strings,
)

_ROWS_TOPIC = Topic("rows", 5)
_POSITIONS_TOPIC = Topic("places")
_COUNTS_TOPIC = Topic("counts", 2, ascending=True)
_LEVELS_TOPIC = Topic("levels")

_PROFILES_SCHEMA = (
    "id long, variant long, size long, digest_a long, digest_b long, levels binary"
)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = TokenizedBlock.split_lowered(texts, NON_WHITESPACE_BYTES)
    word_counts = words.counts
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_strings(
        words.vocabulary
    )[words.codes]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mixed(*(padded_hashes[i : i + padded_offsets[-1]] for i in range(width)))[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def profile_sets(
    df: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Checkpoint the shingle set ``size`` and digest of each row (``id``, ``variant``, ``text``).

    ``levels`` has one byte per shingle, in ``build_shingle_sets`` order: the ceiling of log2 of the
    shingle's document frequency. It is null if so many shingles are unique to the row that no other
    row can reach ``threshold`` similarity with it.

    Counts are pre-aggregated per block, so a shingle in every text shuffles one record per block.
    """
    total_bytes = total_text_bytes(df, "text")
    counter = _ShingleCounter(
        width, threshold, total_bytes.bit_length() + 5, -(-total_bytes // block_bytes)
    )
    texts_df = df.select(sanitize_text("text"), "id", "variant")
    messages_df = checkpoints.store(map_blocks(texts_df, counter.ask, block_bytes))
    levels_df = shuffle_and_apply(
        counter.count, filter_by_topic(messages_df, _COUNTS_TOPIC)
    )
    profiles_df = shuffle_and_apply(
        counter.profile,
        levels_df,
        filter_by_topic(messages_df, _ROWS_TOPIC, _POSITIONS_TOPIC),
        schema=_PROFILES_SCHEMA,
    )
    profiles_df = checkpoints.store(profiles_df)
    checkpoints.drop(messages_df)
    return profiles_df


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles by the top ``key_bits`` bits of their hash. Collisions only inflate counts."""

    width: int
    threshold: Fraction
    key_bits: int
    owners: int

    def ask(self, block_id: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, offsets = build_shingle_sets(batch.column(0), self.width)
        sizes = np.diff(offsets)
        digests = (
            np.diff(lengths_to_offsets(h.view(np.int64))[offsets])
            for h in (hashes, mixed(hashes))
        )
        ids = batch["id"].to_numpy()
        variants = batch["variant"].to_numpy()
        yield _ROWS_TOPIC.send(block_id, block_id, ids, variants, sizes, *digests)

        keys = (hashes >> np.uint64(64 - self.key_bits)).view(np.int64)
        order = stable_argsort(keys)
        keys = keys[order]
        is_run_start = run_start_mask(keys)
        yield _POSITIONS_TOPIC.send(
            block_id,
            block_id,
            lengths_to_list_indices(sizes)[order] << 1 | is_run_start,
        )
        keys = keys[is_run_start]
        counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        yield _COUNTS_TOPIC.send(
            block_id, keys // -(-(1 << self.key_bits) // self.owners), keys, counts
        )

    def count(
        self, partition_id: int, messages: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _COUNTS_TOPIC.read(messages)
        _, inverse = unique_with_inverse(keys)
        _, levels = np.frexp(sum_by_group(inverse, counts) - 1)
        yield _LEVELS_TOPIC.send(
            partition_id, _COUNTS_TOPIC.senders(messages), levels[inverse]
        )

    def profile(self, _: int, messages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, variants, sizes, digest_a, digest_b = _ROWS_TOPIC.read(messages)
        [packed_positions], [levels] = _POSITIONS_TOPIC.read(
            messages
        ), _LEVELS_TOPIC.read(messages)
        row_indices = packed_positions >> 1
        levels = levels.astype(np.uint8)[np.cumsum(packed_positions & 1) - 1]
        shared_counts = sum_by_group(row_indices, levels > 0, len(ids))
        is_candidate = (
            shared_counts * self.threshold.denominator
            >= sizes * self.threshold.numerator
        )
        levels = to_binary_array(
            levels[stable_argsort(row_indices)], lengths_to_offsets(sizes)
        )
        yield pa.record_batch(
            {
                "id": ids,
                "variant": variants,
                "size": sizes,
                "digest_a": digest_a,
                "digest_b": digest_b,
                "levels": pc.if_else(is_candidate & (sizes > 0), levels, None),
            }
        )
