"""Size-aware set similarity join (Deng, Tao and Li, SIGMOD 2018), applied to Jaccard similarity.

The join uses prefix filtering. With elements in a global order, rarest first, two sets that share
``overlap`` elements must share two among the first ``size - overlap + 2`` of each, so candidate
generation only needs that prefix.

* A small set enumerates the two-element subsets of its prefix. Sets sharing a subset are candidates.
* A large set would have too many subsets, so it scans each prefix element's inverted list instead.

Elements that occur in only one set sort first and can never match, so only their count is stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from fairdays.llm.common.arrays import mixed, lengths_to_list_indices, concat_ranges
from fairdays.llm.common.words import flatten_to_bytes

SUBSET_SIZE = 2

# Posting role flags. SEEKS: the set probes this key for candidates. SHORT: the posting is within the
# shorter prefix that suffices for the smaller set of a pair. An inverted list needs both to match.
SEEKS, SHORT = 1, 2

# Approximate cost of shuffling one posting, relative to scanning one list entry within a task.
POSTING_COST = 1000

_BOUND_CHECK_THRESHOLD = 32


@dataclass(frozen=True)
class SetCollection:
    """A collection of sets in a flat array layout.

    ``sizes`` holds the full set sizes. ``elements`` holds only the elements that also occur in
    other sets, delimited per set by ``offsets``.
    """

    sizes: np.ndarray
    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> SetCollection:
        """Build a collection from the ``size`` and ``shared`` (eight bytes per element) columns."""
        data, offsets = flatten_to_bytes(batch["shared"])
        return cls(
            batch["size"].to_numpy(), np.frombuffer(data, np.int64), offsets // 8
        )


@dataclass(frozen=True)
class SizeAwareJoin:
    """Joins sets with similarity >= ``threshold``. Sets with size >= ``boundary`` count as large."""

    threshold: Fraction
    boundary: int = 0

    def prefix_lengths(
        self, sizes: np.ndarray, shared_counts: np.ndarray
    ) -> np.ndarray:
        """Return the number of shared elements in each set's prefix."""
        return _prefix_length(shared_counts, self._least_overlap(sizes))

    def postings(
        self, sets: SetCollection
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, set index, role flags and element count of every inverted index posting."""
        sizes = sets.sizes
        starts = sets.offsets[:-1]
        shared_counts = np.diff(sets.offsets)
        min_overlap = self._least_overlap(sizes)
        prefix_lengths = _prefix_length(shared_counts, min_overlap)
        short_prefix_lengths = _prefix_length(shared_counts, self._overlap(2 * sizes))

        # Sets that can match on a single common element may share no subset, so they also scan.
        uses_scan = (sizes >= self.boundary) | (min_overlap < SUBSET_SIZE)
        can_match_large = sizes >= self._least_overlap(self.boundary)
        indexed_lengths = prefix_lengths * (
            can_match_large | (self._least_overlap(min_overlap) < SUBSET_SIZE)
        )
        set_indices, positions = lengths_to_list_indices(
            indexed_lengths
        ), concat_ranges(0, indexed_lengths)
        roles = SEEKS * uses_scan[set_indices] + SHORT * (
            positions < short_prefix_lengths[set_indices]
        )
        element_postings = (
            sets.elements[starts[set_indices] + positions],
            set_indices,
            roles,
            np.ones_like(set_indices),
        )

        enumerated_lengths = prefix_lengths * ~uses_scan
        positions = concat_ranges(0, enumerated_lengths)
        set_indices = np.repeat(lengths_to_list_indices(enumerated_lengths), positions)
        first_pos = concat_ranges(0, positions)
        second_pos = np.repeat(positions, positions)
        keys = mixed(
            *(
                sets.elements[starts[set_indices] + pos]
                for pos in (first_pos, second_pos)
            )
        ).view(np.int64)
        roles = SEEKS + SHORT * (second_pos < short_prefix_lengths[set_indices])
        subset_postings = (
            keys,
            set_indices,
            roles,
            np.full_like(set_indices, SUBSET_SIZE),
        )
        return tuple(
            np.concatenate(arrays)
            for arrays in zip(element_postings, subset_postings, strict=True)
        )

    def links(
        self,
        sets: SetCollection,
        is_probe: np.ndarray,
        is_indexed: np.ndarray,
        groups: np.ndarray,
        merge: bool,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (probe set, indexed set, overlap) for each matching pair in different ``groups``.

        With ``merge``, each match merges its two groups, so n near-duplicates need n comparisons.
        """
        sizes = sets.sizes
        shared_counts = np.diff(sets.offsets)
        groups = groups.copy()
        counter = _OverlapCounter(sets)
        for probe, prefix_overlaps in self._common_prefix_elements(
            sets, is_probe, is_indexed
        ):
            required_overlaps = self._overlap(sizes[probe] + sizes)
            is_candidate = prefix_overlaps >= np.minimum(required_overlaps, SUBSET_SIZE)
            is_candidate &= (
                np.minimum(shared_counts, shared_counts[probe]) >= required_overlaps
            )
            is_candidate[probe:] &= ~is_probe[probe:]
            candidates = np.flatnonzero(is_candidate)
            batch_size = 1
            while len(candidates := candidates[groups[candidates] != groups[probe]]):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                if len(batch) >= _BOUND_CHECK_THRESHOLD:
                    batch = batch[
                        counter.upper_bounds(probe, batch) >= required_overlaps[batch]
                    ]
                overlaps = counter.overlaps(probe, batch)
                is_match = overlaps >= required_overlaps[batch]
                for match, overlap in zip(
                    batch[is_match], overlaps[is_match], strict=True
                ):
                    if groups[match] != groups[probe]:
                        yield probe, match, overlap
                        if merge:
                            groups[groups == groups[probe]] = groups[match]

    def _common_prefix_elements(
        self, sets: SetCollection, is_probe: np.ndarray, is_indexed: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        keys, set_indices, _, element_counts = self.postings(sets)
        indexed_postings = np.flatnonzero(is_indexed[set_indices])
        indexed_postings = indexed_postings[np.argsort(keys[indexed_postings])]
        indexed_keys = keys[indexed_postings]
        indexed_sets = set_indices[indexed_postings]
        starts = np.searchsorted(indexed_keys, keys)
        lengths = np.searchsorted(indexed_keys, keys, "right") - starts

        postings_by_set = np.argsort(set_indices, kind="stable")
        set_offsets = np.searchsorted(
            set_indices[postings_by_set], np.arange(len(is_probe) + 1)
        )
        for probe in np.flatnonzero(is_probe):
            probe_postings = postings_by_set[
                set_offsets[probe] : set_offsets[probe + 1]
            ]
            candidates = indexed_sets[
                concat_ranges(starts[probe_postings], lengths[probe_postings])
            ]
            yield probe, np.bincount(
                candidates,
                np.repeat(element_counts[probe_postings], lengths[probe_postings]),
                len(is_probe),
            )

    def _least_overlap(self, sizes: np.ndarray | int) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _overlap(self, summed_sizes: np.ndarray) -> np.ndarray:
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return -(-summed_sizes * numerator // (numerator + denominator))


def choose_size_boundary(size_classes: Iterable[tuple[int, float, float]]) -> int:
    """Return the lowest-cost boundary, given (max size, cost if small, cost if large) per size class."""
    sorted_classes = sorted(size_classes)
    boundaries = [0, *(max_size + 1 for max_size, _, _ in sorted_classes)]
    costs = accumulate(
        (small_cost - large_cost for _, small_cost, large_cost in sorted_classes),
        initial=0,
    )
    return min(zip(costs, boundaries, strict=True))[1]


def _prefix_length(shared_counts: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    return np.minimum(shared_counts, shared_counts - overlap + SUBSET_SIZE) * (
        shared_counts >= overlap
    )


class _OverlapCounter:
    def __init__(self, sets: SetCollection) -> None:
        encoded = pa.array(sets.elements).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._offsets = sets.offsets
        self._marked = np.zeros(len(encoded.dictionary), np.int32)

    def upper_bounds(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between ``probe`` and each candidate.

        The symmetric difference of two sets is at least the Hamming distance of their parity bitmaps.
        """
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[probe]
        ).sum(axis=1)
        lengths = np.diff(self._offsets)
        return (
            lengths[probe] + lengths[candidates] - hamming_distances.astype(np.int64)
        ) // 2

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        lengths = np.diff(self._offsets)
        num_bits = 64 * (int(lengths.mean()) // 32 + 1)
        bit_positions = (
            lengths_to_list_indices(lengths) * num_bits + self._codes % num_bits
        )
        counts = np.bincount(bit_positions, minlength=len(lengths) * num_bits)
        return np.packbits(counts & 1).view(np.uint64).reshape(len(lengths), -1)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        starts = self._offsets[candidates]
        lengths = self._offsets[candidates + 1] - starts
        self._marked[probe_codes] = 1
        hits = self._marked[self._codes[concat_ranges(starts, lengths)]]
        self._marked[probe_codes] = 0
        return np.add.reduceat(hits, np.cumsum(lengths) - lengths)
