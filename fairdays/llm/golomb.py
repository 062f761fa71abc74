"""Vectorized Golomb-Rice coding of batches of sorted lists.

Each list is delta-encoded and the deltas are divided by ``2 ** bit_width``. An encoded list stores
all remainders in ``bit_width`` bits each, then all quotients in unary, padded to a byte boundary.
For uniformly distributed values, this is within 0.1 bits per value of the theoretical minimum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fairdays.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_list_indices,
    concat_ranges,
)
from fairdays.llm.common.words import to_binary_array, flatten_to_bytes


def optimal_bit_width(mean_gap: float) -> int:
    """Return the near-optimal remainder bit width for geometrically distributed gaps."""
    return max(0, round(float(np.log2(mean_gap * np.log(2)))))


def encode(values: np.ndarray, lengths: np.ndarray, bit_width: int) -> pa.Array:
    """Encode flattened lists of the given ``lengths`` as one binary value per list.

    Each list must be non-empty, sorted in ascending order and contain no negative values.
    """
    offsets = lengths_to_offsets(lengths)
    list_indices = lengths_to_list_indices(lengths)
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    unary_offsets = lengths_to_offsets((deltas >> bit_width) + 1)
    byte_offsets = lengths_to_offsets(
        -(-(lengths * bit_width + np.diff(unary_offsets[offsets])) // 8)
    )
    start_bits = 8 * byte_offsets[:-1]

    bits = np.zeros(8 * byte_offsets[-1], np.uint8)
    remainder_offsets = start_bits[list_indices] + bit_width * concat_ranges(0, lengths)
    for bit in range(bit_width):
        bits[remainder_offsets + bit] = deltas >> bit & 1
    bits[
        (start_bits + lengths * bit_width - unary_offsets[offsets[:-1]])[list_indices]
        + unary_offsets[1:]
        - 1
    ] = 1
    return to_binary_array(np.packbits(bits), byte_offsets)


def decode(
    encoded: pa.Array, lengths: np.ndarray, bit_widths: np.ndarray
) -> np.ndarray:
    """Decode the ``encoded`` lists and return their values as one flat array."""
    data, byte_offsets = flatten_to_bytes(encoded)
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    start_bits = 8 * byte_offsets[:-1]
    offsets = lengths_to_offsets(lengths)
    list_indices = lengths_to_list_indices(lengths)
    positions = concat_ranges(0, lengths)
    value_widths = bit_widths[list_indices]

    remainders = np.zeros(len(list_indices), np.int64)
    remainder_offsets = start_bits[list_indices] + value_widths * positions
    for bit in range(bit_widths.max(initial=0)):
        active = np.flatnonzero(value_widths > bit)
        remainders[active] |= (
            bits[remainder_offsets[active] + bit].astype(np.int64) << bit
        )
        bits[remainder_offsets[active] + bit] = 0
    quotient_sums = (
        np.flatnonzero(bits)
        - (start_bits + lengths * bit_widths)[list_indices]
        - positions
    )
    remainder_sums = lengths_to_offsets(remainders)
    return (
        (quotient_sums << value_widths)
        + remainder_sums[1:]
        - remainder_sums[offsets[:-1]][list_indices]
    )


def pack_flags(flags: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack flattened boolean lists of the given ``lengths`` into one bitmap per list."""
    offsets = lengths_to_offsets(-(-lengths // 8))
    bits = np.zeros(8 * offsets[-1], bool)
    bits[concat_ranges(8 * offsets[:-1], lengths)] = flags
    return to_binary_array(np.packbits(bits), offsets)


def unpack_flags(bitmaps: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Unpack bitmaps created by ``pack_flags`` into a flat boolean array."""
    data, offsets = flatten_to_bytes(bitmaps)
    return np.unpackbits(np.frombuffer(data, np.uint8)).view(bool)[
        concat_ranges(8 * offsets[:-1], lengths)
    ]
