"""NumPy helpers for ragged arrays: many short lists stored as flat values and offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The standard Fibonacci hashing multiplier: the odd integer nearest to 2^64 / golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_list_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and each row that differs from the previous."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of True, splitting before each break."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[breaks] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    """Sum integer ``values`` by group id, returning at least ``min_groups`` totals."""
    return np.bincount(group_ids, values, min_groups).astype(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative keys. Packing key and index into one integer is much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the position of each element in a permutation."""
    inverse = np.empty(len(permutation), np.intp)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's index among them. Keys must be non-negative."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    is_run_start = run_start_mask(sorted_keys)
    inverse = np.empty(len(keys), np.intp)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], inverse


def mixed(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns. Column order matters."""
    hashes = np.zeros(len(first), np.uint64)
    for column in (first, *others):
        hashes += np.asarray(column).astype(np.uint64, copy=False)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_list_array(
    list_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group values into ``num_lists`` lists. The values must be sorted by list index."""
    return lists(np.searchsorted(list_indices, np.arange(num_lists + 1)), values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
