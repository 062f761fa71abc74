"""Vectorised byte-pair merging over a batch of words, using an index of pair positions."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from fairdays.llm.common.arrays import lengths_to_offsets

_NO_RANK = np.iinfo(np.int32).max


class MergeRules:
    """BPE merge rules ``(left, right, merged)`` for token ids below ``size``, in priority order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], size: int) -> None:
        self.left, self.right, self.merged = np.array(rules, np.int64).reshape(-1, 3).T
        self.nothing = size
        keys, ranks = np.unique(self._key(self.left, self.right), return_index=True)
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, _NO_RANK).astype(np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``_NO_RANK`` if no rule matches."""
        keys = self._key(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within each word. ``offsets`` delimits non-empty words in ``symbols``."""
        merged = _PairIndex(self, symbols, offsets).merge_all()
        is_token = merged != self.nothing
        return merged[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self.nothing + 1) + right


class _PairIndex:
    """A doubly linked list of symbols, with the start positions of each active rank's pair.

    Position lists are append-only. An entry is stale when the pair now at its position has a
    different rank. Position -1 is a sentinel symbol that precedes and follows every word.
    """

    def __init__(
        self, rules: MergeRules, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._rules = rules
        self._symbols = np.append(symbols.astype(np.int64), rules.nothing)
        positions = np.arange(len(self._symbols))
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets[:-1]] = self._after[offsets[1:] - 1] = self._after[-1] = -1
        self._rank_at = np.full(len(positions), _NO_RANK, np.int32)
        self._lists: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        if len(symbols):
            self._enter(positions[:-1])

    def merge_all(self) -> np.ndarray:
        """Apply merges in ascending rank order, replacing consumed symbols with the sentinel."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._lists.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        return self._symbols[:-1]

    def _merge(self, rank: int, left: np.ndarray) -> None:
        if self._rules.left[rank] == self._rules.right[rank]:
            left = self._without_overlaps(np.sort(left))
        right = self._after[left]
        following = self._after[right]
        self._symbols[left], self._symbols[right] = (
            self._rules.merged[rank],
            self._rules.nothing,
        )
        self._rank_at[right] = _NO_RANK
        self._after[left], self._before[following] = following, left
        preceding = self._before[left]
        self._enter(np.concatenate([left, preceding[self._rank_at[preceding] != rank]]))

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        index = np.arange(len(left))
        overlaps_previous = np.append(False, self._after[left[:-1]] == left[1:])
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, index))
        return left[(index - run_start) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        symbols = self._symbols
        ranks = self._rules.rank_of(symbols[positions], symbols[self._after[positions]])
        self._rank_at[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        boundaries = ((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()
        starts = [0, *boundaries]
        ends = [*boundaries, len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts, ends, strict=True):
            if rank in self._lists:
                self._lists[rank].append(positions[start:end])
            elif rank != _NO_RANK:
                self._lists[rank] = [positions[start:end]]
                heapq.heappush(self._active, rank)
