"""Detect and remove benchmark contamination in training text.

Benchmark items are compiled into a suffix automaton that is sent to every task, so the corpus is
scanned without a shuffle. Words are runs of ASCII letters, digits and non-ASCII characters, with
ASCII letters lowercased. A *window* is an n-gram of ``window`` words from an item, or the whole
item if it is shorter. A document word is a *hit* if it falls within an occurrence of a window.

Each automaton covers about ``automaton_bytes`` of item text, which limits how much data is
collected and broadcast. A larger benchmark is partitioned, and the corpus is scanned against each
part in turn. The partitioning does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64

from fairdays.llm.common.arrays import (
    build_list_array,
    lengths_to_list_indices,
    concat_ranges,
    runs,
    build_struct_array,
    sum_by_group,
)
from fairdays.llm.common.columns import (
    per_block,
    unique_column_name,
    total_text_bytes,
    sanitize_text,
    with_struct_fields,
)
from fairdays.llm.common.shelf import CheckpointStore, open_shelf
from fairdays.llm.common.words import TokenizedBlock, compile_byte_class
from fairdays.llm.suffix_automaton import ROOT_STATE, SuffixAutomaton
from fairdays.runtime import stage

DEFAULT_WINDOW_WORDS = 10
MAX_AUTOMATON_BYTES = 8 << 20

_WORD_BYTES = compile_byte_class(rb"[0-9a-z\x80-\xFF]")
_CONTAMINATION_SCHEMA = (
    "struct<n_words: long, n_hit: long, longest_match: long, item_ids: array<string>, "
    "hits: array<struct<first_word: long, words: long, start: long, end: long>>>"
)
_CLEANED_TEXT_SCHEMA = "struct<text: string, n_words: long, n_removed: long>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    text_column: str = "text",
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit``, ``longest_match`` (in words, among matches that contain a window),
    ``item_ids`` (distinct, as sorted strings) and ``hits`` (runs of hit words, with code point
    offsets ``[start, end)``). Existing columns with these names are overwritten.

    All rows are preserved, including duplicates. Null or empty documents and items have no words.
    Items with a null id still match but are omitted from ``item_ids``. An empty benchmark produces
    no hits.
    """
    result_column = unique_column_name(documents, "findings")
    parts = _PartitionedBenchmark(benchmark, window, automaton_bytes)
    scanned = _scan_benchmark_parts(
        documents, col(text_column), parts, result_column, CheckpointStore()
    )
    return with_struct_fields(scanned, col(result_column)).drop(result_column)


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    max_coverage: float = 0.2,
    text_column: str = "text",
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Remove hit words and drop documents that lose more than ``max_coverage`` of their words.

    If a removal joins words that form a new window, those are removed too. Rows without hits,
    including null and empty texts, are unchanged, as are all other columns.
    """
    result_column = unique_column_name(documents, "remainder")
    parts = _PartitionedBenchmark(benchmark, window, automaton_bytes)
    result = col(result_column)
    if parts.count == 1:
        [index] = parts
        cleaned = documents.withColumn(
            result_column, per_block(index.cut, _CLEANED_TEXT_SCHEMA, text_column)
        )
    else:
        cleaned = _remove_hits_in_passes(documents, text_column, parts, result_column)
    return (
        cleaned.filter(result["n_removed"] <= max_coverage * result["n_words"])
        .withColumn(text_column, coalesce(result["text"], col(text_column)))
        .drop(result_column)
    )


class _PartitionedBenchmark:
    """A benchmark hash-partitioned into ``count`` parts of bounded size, indexed one at a time."""

    def __init__(self, benchmark: DataFrame, window: int, automaton_bytes: int) -> None:
        if window < 1:
            raise ValueError("A window has at least one word")
        item_id = col("item_id").cast("string")
        self._items = benchmark.select(
            item_id, sanitize_text("text").alias("text")
        ).distinct()
        self._window = window
        self.count = -(-total_text_bytes(self._items, "text") // automaton_bytes)

    def __iter__(self) -> Iterator[_WindowIndex]:
        partition_key = pmod(xxhash64("item_id", "text"), lit(self.count))
        for part in range(self.count):
            rows = self._items.filter(partition_key == part).collect()
            yield _WindowIndex(
                [row.item_id for row in rows], [row.text for row in rows], self._window
            )


def _scan_benchmark_parts(
    df: DataFrame,
    text: Column,
    parts: _PartitionedBenchmark,
    result_column: str,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Add a column with the merged matches from all benchmark parts.

    Rows are checkpointed between parts so that each task holds only one automaton.
    """
    previous_matches = lit(None).cast(_CONTAMINATION_SCHEMA)
    stale_checkpoints = []
    for part_number, index in enumerate(parts):
        if part_number:
            df = checkpoints.store(df)
            checkpoints.drop(*stale_checkpoints)
            previous_matches = col(result_column)
            stale_checkpoints = [df]
        df = df.withColumn(
            result_column,
            per_block(index.find, _CONTAMINATION_SCHEMA, text, previous_matches),
        )
    return df


def _remove_hits_in_passes(
    documents: DataFrame,
    text_column: str,
    parts: _PartitionedBenchmark,
    result_column: str,
) -> DataFrame:
    """Add the cleaned text that a single automaton over the whole benchmark would produce.

    Removing a span can break or create a window from another part, so each text is scanned against
    all parts both before and after a removal. Only texts modified in one pass enter the next.
    """
    matches_column = unique_column_name(documents, "findings")
    result = col(result_column)
    matches = col(matches_column)
    current_text = coalesce(result["text"], col(text_column))
    updated_result = struct(
        per_block(_remove_hits, "string", current_text, matches["hits"]).alias("text"),
        (result["n_removed"] + matches["n_words"]).alias("n_words"),
        (result["n_removed"] + matches["n_hit"]).alias("n_removed"),
    )
    pending = documents.withColumn(
        result_column, expr("(NULL, 0, 0)").cast(_CLEANED_TEXT_SCHEMA)
    )
    clean_dfs = []
    while True:
        with open_shelf(documents.sparkSession) as checkpoints:
            scanned = stage(
                _scan_benchmark_parts(
                    pending, current_text, parts, matches_column, checkpoints
                )
            )
        clean_dfs.append(scanned.filter(matches["n_hit"] == 0).drop(matches_column))
        contaminated = scanned.filter(matches["n_hit"] > 0)
        if contaminated.isEmpty():
            return reduce(DataFrame.union, clean_dfs)
        pending = contaminated.withColumn(result_column, updated_result).drop(
            matches_column
        )


class _WindowIndex:
    """A suffix automaton over benchmark items, with an inverted index from windows to items.

    A window is identified by its automaton state. ``_full`` maps any state to the state of its last
    ``window`` words. ``_short`` maps it to its longest suffix that is a complete item of fewer than
    ``window`` words.
    """

    def __init__(
        self, ids: Sequence[str | None], texts: Sequence[str], window: int
    ) -> None:
        words = TokenizedBlock.split_lowered(pa.array(texts, pa.string()), _WORD_BYTES)
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        word_counts = words.counts
        sequences = (
            words.codes[start:end].tolist()
            for start, end in zip(starts, ends, strict=True)
        )
        self._automaton = automaton = SuffixAutomaton.of(sequences)
        self._vocabulary = words.vocabulary
        self._window = window
        self._shortest = int(word_counts[word_counts > 0].min(initial=window))

        states, match_lengths = automaton.match(words.codes, starts, ends)
        short_ends = ends[(word_counts > 0) & (word_counts < window)] - 1
        full_ends = match_lengths >= window
        is_short = np.bincount(states[short_ends], minlength=len(automaton.links)) > 0
        self._short = automaton.nearest(is_short)
        self._full = automaton.nearest(automaton.lengths[automaton.links] < window)

        windows = np.append(self._full[states[full_ends]], states[short_ends])
        items = np.append(words.owners[full_ends], words.owners[short_ends])
        self._windows, self._items = _distinct_pairs(windows, items)
        self._ids = pa.array(ids, pa.string())

    def find(self, texts: pa.Array, previous_matches: pa.StructArray) -> pa.StructArray:
        """Find matches in a block of texts and merge them with those from earlier parts."""
        words = TokenizedBlock.split_lowered(texts, _WORD_BYTES)
        num_texts = len(texts)
        last_words, windows, match_lengths = self._occurrences(words)
        text_indices = words.owners[last_words]
        _, _, prev_longest, prev_ids, prev_hits = previous_matches.flatten()

        longest = prev_longest.fill_null(0).to_numpy().copy()
        np.maximum.at(longest, text_indices, match_lengths)

        prev_starts, prev_lengths = (
            field.to_numpy() for field in prev_hits.flatten().flatten()[:2]
        )
        prev_starts = (
            prev_starts + words.offsets[pc.list_parent_indices(prev_hits).to_numpy()]
        )
        word_starts, word_ends = _merge_word_ranges(
            words,
            np.append(self._first_words(last_words, windows), prev_starts),
            np.append(last_words + 1, prev_starts + prev_lengths),
        )
        hit_text_indices, char_starts, char_ends = words.locate(
            word_starts, word_ends - 1
        )
        relative_starts = word_starts - words.offsets[hit_text_indices]
        hits = build_struct_array(
            first_word=relative_starts,
            words=word_ends - word_starts,
            start=char_starts,
            end=char_ends,
        )
        return build_struct_array(
            n_words=words.counts,
            n_hit=sum_by_group(hit_text_indices, word_ends - word_starts, num_texts),
            longest_match=longest,
            item_ids=self._item_ids(text_indices, windows, prev_ids),
            hits=build_list_array(hit_text_indices, num_texts, hits),
        )

    def cut(self, texts: pa.Array) -> pa.StructArray:
        """Return each cleaned text (null if unchanged) with its original and removed word counts."""
        n_removed = np.zeros(len(texts), np.int64)
        cleaned = [None] * len(texts)
        words, pending_rows = TokenizedBlock.split_lowered(
            texts, _WORD_BYTES
        ), np.arange(len(texts))
        n_words = words.counts
        while len(pending_rows):
            last_words, windows, _ = self._occurrences(words)
            word_starts, word_ends = _merge_word_ranges(
                words, self._first_words(last_words, windows), last_words + 1
            )
            text_indices, char_starts, char_ends = words.locate(
                word_starts, word_ends - 1
            )
            n_removed += sum_by_group(
                pending_rows[text_indices], word_ends - word_starts, len(n_removed)
            )
            changed, group_starts, counts = np.unique(
                text_indices, return_index=True, return_counts=True
            )
            for text_index, low, high in zip(
                changed, group_starts, group_starts + counts, strict=True
            ):
                spans = char_starts[low:high], char_ends[low:high]
                cleaned[pending_rows[text_index]] = _remove_spans(
                    texts[text_index].as_py(), *spans
                )
            pending_rows = pending_rows[changed]
            texts = pa.array([cleaned[row] for row in pending_rows], pa.string())
            words = TokenizedBlock.split_lowered(texts, _WORD_BYTES)
        return build_struct_array(
            text=pa.array(cleaned, pa.string()), n_words=n_words, n_removed=n_removed
        )

    def _occurrences(
        self, words: TokenizedBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each occurrence's last word index, window state and longest match ending there."""
        automaton = self._automaton
        vocabulary_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        token_ids = vocabulary_ids[words.codes]
        starts, ends = runs(token_ids >= 0, words.offsets)
        is_long_enough = ends - starts >= self._shortest
        states, match_lengths = automaton.match(
            token_ids, starts[is_long_enough], ends[is_long_enough]
        )

        last_words = [np.flatnonzero(match_lengths >= self._window)]
        windows = [self._full[states[last_words[0]]]]
        positions = np.flatnonzero(states)
        suffixes = self._short[states[positions]]
        while len(positions):
            positions = positions[suffixes != ROOT_STATE]
            suffixes = suffixes[suffixes != ROOT_STATE]
            is_complete = automaton.lengths[suffixes] <= match_lengths[positions]
            last_words.append(positions[is_complete])
            windows.append(suffixes[is_complete])
            suffixes = self._short[automaton.links[suffixes]]
        last_words = np.concatenate(last_words)
        return last_words, np.concatenate(windows), match_lengths[last_words]

    def _first_words(self, last_words: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return (
            last_words + 1 - np.minimum(self._automaton.lengths[windows], self._window)
        )

    def _item_ids(
        self, text_indices: np.ndarray, windows: np.ndarray, prev_ids: pa.Array
    ) -> pa.ListArray:
        text_indices, windows = _distinct_pairs(text_indices, windows)
        low, high = (
            np.searchsorted(self._windows, windows, side) for side in ("left", "right")
        )
        items = self._items[concat_ranges(low, high - low)]
        text_indices, items = _distinct_pairs(
            text_indices[lengths_to_list_indices(high - low)], items
        )
        pairs = pa.table(
            {
                "owner": np.append(
                    text_indices, pc.list_parent_indices(prev_ids).to_numpy()
                ),
                "id": pa.concat_arrays(
                    [self._ids.take(items), prev_ids.flatten().cast(pa.string())]
                ),
            }
        )
        pairs = (
            pairs.drop_null().group_by(["owner", "id"], use_threads=False).aggregate([])
        )
        pairs = pairs.sort_by([("owner", "ascending"), ("id", "ascending")])
        return build_list_array(
            pairs["owner"].to_numpy(), len(prev_ids), pairs["id"].combine_chunks()
        )


def _remove_hits(texts: pa.Array, hits: pa.ListArray) -> pa.Array:
    cleaned = (
        _remove_spans(
            text, [hit["start"] for hit in text_hits], [hit["end"] for hit in text_hits]
        )
        for text, text_hits in zip(texts.to_pylist(), hits.to_pylist(), strict=True)
    )
    return pa.array(cleaned, pa.string())


def _remove_spans(text: str, starts: Sequence[int], ends: Sequence[int]) -> str:
    retained_spans = zip([0, *ends], [*starts, len(text)], strict=True)
    return "".join(text[start:end] for start, end in retained_spans)


def _merge_word_ranges(
    words: TokenizedBlock, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(words.codes) + 1) for bounds in (starts, ends)
    )
    return runs(np.cumsum(start_counts - end_counts)[:-1] > 0, words.offsets)


def _distinct_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(keys.astype(np.int64) << 32 | values), 1 << 32)
