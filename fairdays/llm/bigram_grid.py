"""Partition a corpus's bigrams over a 2D grid, and aggregate their scores per document.

Word ids are assigned by ``side ** 2`` vocabulary *shards*. A bigram maps to a grid *cell*: its
first word (the context) selects the row and its second (the target) selects the column. This limits
skew, as even the most frequent word's bigrams span a whole row and column. Each *block* of
documents deduplicates its bigrams before the shuffle, so the most frequent bigram costs one record
per block. Nothing is broadcast.

Text is split on ASCII whitespace, ASCII-lowercased and terminated with one end token, which also
serves as the context of a text's first word. Words are identified by 62-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairdays.llm.common.arrays import (
    unique_with_inverse,
    invert_permutation,
    lengths_to_offsets,
    lengths_to_list_indices,
    run_start_mask,
    stable_argsort,
    sum_by_group,
)
from fairdays.llm.common.parcels import (
    Topic,
    filter_by_topic,
    shuffle_and_apply,
    map_blocks,
)
from fairdays.llm.common.shelf import CheckpointStore
from fairdays.llm.common.words import NON_WHITESPACE_BYTES, TokenizedBlock, hash_strings

PAIRS_TOPIC = Topic("pairs", 3, ascending=True)

_TEXTS_TOPIC = Topic("texts", 4)
_CODES_TOPIC = Topic("codes")
_HASH_RANKS_TOPIC = Topic("hash_ranks")
_HASHES_TOPIC = Topic("hashes", 2, ascending=True)
_WORD_IDS_TOPIC = Topic("numbers", 2)
_DOCUMENTS_TOPIC = Topic("documents", 6)
_POSITIONS_TOPIC = Topic("places")
_SURPRISALS_TOPIC = Topic("surprisals")

_HASH_BITS = 62
_END_TOKEN_HASH = 0
_SURPRISAL_SCALE = 1 << 24
_SCORES_SCHEMA = "id long, trains boolean, n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class CellVocabulary:
    """A cell's distinct context or target words; bigram ``i`` uses word ``of_pairs[i]``."""

    shards: np.ndarray
    ranks: np.ndarray
    of_pairs: np.ndarray

    def send_sums(self, topic: Topic, cell: int, *values: np.ndarray) -> pa.RecordBatch:
        """Sum each per-bigram array by word, and send the sums and the word's rank to its shard."""
        sums = (sum_by_group(self.of_pairs, array) for array in values)
        return topic.send(cell, self.shards, self.ranks, *sums)


@dataclass(frozen=True)
class BigramGrid:
    """A 2D bigram partitioner. The word at ``rank`` in ``shard`` has id ``rank * side ** 2 + shard``.

    A word's row and column are its id modulo ``side``; the quotient is its local id within a cell.
    """

    side: int

    @classmethod
    def for_corpus(cls, corpus_bytes: int, cell_bytes: int) -> BigramGrid:
        """Create a grid with roughly one cell per ``cell_bytes`` of text."""
        return cls(math.ceil(math.sqrt(corpus_bytes / cell_bytes)))

    def spread(
        self, df: DataFrame, block_bytes: int, checkpoint_store: CheckpointStore
    ) -> DataFrame:
        """Checkpoint each cell's messages, from ``text`` and integers ``id``, ``unnamed``, ``trains``."""
        tokenized_df = checkpoint_store.store(map_blocks(df, self._split, block_bytes))
        word_ids_df = checkpoint_store.store(
            shuffle_and_apply(
                self._number, filter_by_topic(tokenized_df, _HASHES_TOPIC)
            )
        )
        bigrams_df = checkpoint_store.store(
            shuffle_and_apply(
                self._pair,
                word_ids_df,
                filter_by_topic(
                    tokenized_df, _TEXTS_TOPIC, _CODES_TOPIC, _HASH_RANKS_TOPIC
                ),
            )
        )
        checkpoint_store.drop(tokenized_df, word_ids_df)
        return bigrams_df

    def gather(self, bigrams_df: DataFrame, surprisals_df: DataFrame) -> DataFrame:
        """Aggregate the outputs of ``spread`` and ``answer`` into one row per document.

        ``log_counts`` is the sum of log10(1 + training count) over the document's tokens.
        """
        return shuffle_and_apply(
            self._total,
            surprisals_df,
            filter_by_topic(bigrams_df, _DOCUMENTS_TOPIC, _POSITIONS_TOPIC),
            schema=_SCORES_SCHEMA,
        )

    @staticmethod
    def merged_pairs(messages: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return a cell's contexts, targets and training counts, and each record's bigram index."""
        contexts, targets, counts = PAIRS_TOPIC.read(messages)
        stride = targets.max(initial=0) + 1
        keys, inverse = unique_with_inverse(contexts * stride + targets)
        return *np.divmod(keys, stride), sum_by_group(inverse, counts), inverse

    def words_of(
        self, cell: int, contexts: np.ndarray, targets: np.ndarray
    ) -> list[CellVocabulary]:
        """Return the context and target vocabularies of the given bigrams in a cell."""
        vocabularies = []
        for grid_index, local_ids in zip(
            divmod(cell, self.side), (contexts, targets), strict=True
        ):
            ranks, shard_groups = np.divmod(local_ids, self.side)
            stride = ranks.max(initial=0) + 1
            keys, inverse = unique_with_inverse(shard_groups * stride + ranks)
            vocabularies.append(
                CellVocabulary(
                    keys // stride * self.side + grid_index, keys % stride, inverse
                )
            )
        return vocabularies

    @staticmethod
    def answer(
        cell: int, messages: pa.RecordBatch, probabilities: np.ndarray
    ) -> pa.RecordBatch:
        """Send each record's surprisal (-log10 p) to its sender, in fixed point to seven decimals."""
        scaled_surprisals = np.rint(-np.log10(probabilities) * _SURPRISAL_SCALE)
        return _SURPRISALS_TOPIC.send(
            cell, PAIRS_TOPIC.senders(messages), scaled_surprisals
        )

    def _split(self, block: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenized = TokenizedBlock.split_lowered(batch["text"], NON_WHITESPACE_BYTES)
        ids, is_null_id, is_train = (
            batch[name].to_numpy() for name in ("id", "unnamed", "trains")
        )
        codes = np.insert(tokenized.codes + 1, tokenized.offsets[1:], 0)
        lengths = tokenized.counts + 1
        hashes = (
            hash_strings(tokenized.vocabulary) >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        hashes, ranks = np.unique(
            np.append(_END_TOKEN_HASH, hashes), return_inverse=True
        )
        counts = sum_by_group(ranks[codes], np.repeat(is_train, lengths))
        yield _TEXTS_TOPIC.send(block, block, ids, is_null_id, is_train, lengths)
        yield _CODES_TOPIC.send(block, block, codes)
        yield _HASH_RANKS_TOPIC.send(block, block, ranks)
        yield _HASHES_TOPIC.send(
            block, hashes // -(-(1 << _HASH_BITS) // self.side**2), hashes, counts
        )

    def _number(self, shard: int, messages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, counts = _HASHES_TOPIC.read(messages)
        _, inverse = np.unique(hashes, return_inverse=True)
        counts = sum_by_group(inverse, counts)
        word_ids = (
            invert_permutation(stable_argsort(counts.max() - counts)) * self.side**2
            + shard
        )
        yield _WORD_IDS_TOPIC.send(
            shard, _HASHES_TOPIC.senders(messages), word_ids[inverse], counts[inverse]
        )

    def _pair(self, block: int, messages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, is_null_id, is_train, lengths = _TEXTS_TOPIC.read(messages)
        word_ids, counts = _WORD_IDS_TOPIC.read(messages)
        tokens = _HASH_RANKS_TOPIC.read(messages)[0][_CODES_TOPIC.read(messages)[0]]
        doc_indices = lengths_to_list_indices(lengths)
        n_known = sum_by_group(doc_indices, (counts > 0)[tokens])
        starts = lengths_to_offsets(lengths)[:-1]
        log_counts = np.add.reduceat(np.log10(counts + 1)[tokens], starts).view(
            np.int64
        )
        yield _DOCUMENTS_TOPIC.send(
            block, block, ids, is_null_id, is_train, lengths, n_known, log_counts
        )

        word_ids, ranks = unique_with_inverse(word_ids)
        vocab_size = len(word_ids)
        grid_indices = word_ids % self.side
        tokens = ranks[tokens]
        target_keys = grid_indices * vocab_size**2 + np.arange(vocab_size)
        context_keys = (
            grid_indices * self.side * vocab_size + np.arange(vocab_size)
        ) * vocab_size
        keys = context_keys[np.roll(tokens, 1)] + target_keys[tokens]
        order = stable_argsort(keys)
        keys = keys[order]
        doc_indices = doc_indices[order]
        is_run_start = run_start_mask(keys)
        yield _POSITIONS_TOPIC.send(block, block, doc_indices << 1 | is_run_start)

        cells, bigram_keys = np.divmod(keys[is_run_start], vocab_size**2)
        contexts, targets = (
            (word_ids // self.side)[indices]
            for indices in np.divmod(bigram_keys, vocab_size)
        )
        counts = np.add.reduceat(is_train[doc_indices], np.flatnonzero(is_run_start))
        yield PAIRS_TOPIC.send(block, cells, contexts, targets, counts)

    def _total(self, _: int, messages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, is_null_id, is_train, lengths, n_known, log_counts = _DOCUMENTS_TOPIC.read(
            messages
        )
        [positions], [scaled_surprisals] = _POSITIONS_TOPIC.read(
            messages
        ), _SURPRISALS_TOPIC.read(messages)
        doc_surprisals = np.bincount(
            positions >> 1, scaled_surprisals[np.cumsum(positions & 1) - 1]
        )
        yield pa.record_batch(
            {
                "id": pa.array(ids, mask=is_null_id > 0),
                "trains": is_train > 0,
                "n_tokens": lengths,
                "n_known": n_known,
                "log_counts": log_counts.view(np.float64),
                "score": -doc_surprisals / _SURPRISAL_SCALE,
            }
        )
