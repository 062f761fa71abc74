"""A generalised suffix automaton over word IDs (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from fairdays.llm.common.arrays import lengths_to_list_indices, concat_ranges

ROOT_STATE = 0

_WORD_BITS = 32


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises every substring (contiguous run of words) of the input sequences.

    Each state represents the substrings that share a set of end positions. ``lengths`` holds the
    length of each state's longest substring, and ``links`` holds its suffix link. The transition
    from ``state`` on ``word`` is found by binary search of ``edges`` for ``state << 32 | word``.
    """

    lengths: np.ndarray
    links: np.ndarray
    edges: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
        """Build the automaton in time and space linear in the total sequence length."""
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = ROOT_STATE
            for word in sequence:
                state = builder.extend(state, word)
        transitions = builder.moves
        edges = np.fromiter(
            (
                state << _WORD_BITS | word
                for state, outgoing in enumerate(transitions)
                for word in outgoing
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for outgoing in transitions for target in outgoing.values()),
            np.int32,
        )
        order = np.argsort(edges)
        lengths, links = np.array(
            [builder.lengths, [ROOT_STATE, *builder.links[1:]]], np.int32
        )
        return cls(lengths, links, edges[order], targets[order])

    def match(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        The ranges of ``words`` given by ``starts`` and ``ends`` are matched in one vectorised pass,
        and must contain only words from the indexed sequences. Long ranges are split into chunks.
        Each chunk looks back by the length of the longest sequence, so no match is missed.
        """
        states, match_lengths = np.zeros((2, len(words)), np.int32)
        lookback = int(self.lengths.max())
        chunk_size = 4 * lookback + 64
        chunk_counts = -(-(ends - starts) // chunk_size)
        range_indices = lengths_to_list_indices(chunk_counts)
        chunk_start = starts[range_indices] + chunk_size * concat_ranges(
            0, chunk_counts
        )
        cursor, chunk_end = np.maximum(
            chunk_start - lookback, starts[range_indices]
        ), np.minimum(chunk_start + chunk_size, ends[range_indices])
        state, length = np.zeros((2, len(cursor)), np.int64)
        while len(cursor):
            edge_key = state.astype(np.int64) << _WORD_BITS | words[cursor]
            edge_index = np.searchsorted(self.edges, edge_key).clip(
                max=len(self.edges) - 1
            )
            has_transition = self.edges[edge_index] == edge_key
            state = np.where(
                has_transition, self.targets[edge_index], self.links[state]
            )
            length = np.where(has_transition, length + 1, self.lengths[state])
            to_record = np.flatnonzero(has_transition & (cursor >= chunk_start))
            states[cursor[to_record]], match_lengths[cursor[to_record]] = (
                state[to_record],
                length[to_record],
            )
            cursor = cursor + has_transition
            active = np.flatnonzero(cursor < chunk_end)
            cursor, chunk_start, chunk_end, state, length = (
                array[active]
                for array in (cursor, chunk_start, chunk_end, state, length)
            )
        return states, match_lengths

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (including itself), or the root."""
        ancestors = np.where(
            is_marked, np.arange(len(is_marked), dtype=np.int32), self.links
        )
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors


class _AutomatonBuilder:
    def __init__(self) -> None:
        self.lengths, self.links = [0], [-1]
        self.moves: list[dict[int, int]] = [{}]

    def extend(self, state: int, word: int) -> int:
        """Get or create the state for the longest substring of ``state`` followed by ``word``."""
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add(self.lengths[state] + 1, ROOT_STATE, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer substrings."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= 0 and self.moves[state][word] == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, suffix_link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1
