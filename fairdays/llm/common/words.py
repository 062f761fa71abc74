"""Vectorized word tokenization on UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fairdays.llm.common.arrays import lengths_to_offsets, lengths_to_list_indices, runs


def compile_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_WHITESPACE_BYTES = compile_byte_class(rb"[^\x20\x09-\x0D]")


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a table from ``compile_byte_class``."""
    return np.frombuffer(data.translate(table), bool)


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    digests = map(xxhash.xxh3_64_intdigest, np.asarray(values.cast(pa.large_binary())))
    return np.fromiter(digests, np.uint64, len(values))


@dataclass(frozen=True)
class TokenizedBlock:
    """The dictionary-encoded words of a block, in order. Word ``i`` is ``vocabulary[codes[i]]``.

    ``starts`` and ``ends`` are the byte offsets of each word in ``data``. Text boundaries are
    given as byte offsets by ``text_offsets`` and as word indices by ``offsets``.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> TokenizedBlock:
        """Tokenize texts into maximal runs of bytes in the byte class ``word_bytes``."""
        data, text_offsets = flatten_to_bytes(texts)
        return cls.from_mask(data, text_offsets, byte_class_mask(data, word_bytes))

    @classmethod
    def split_lowered(cls, texts: pa.Array, word_bytes: bytes) -> TokenizedBlock:
        """Like ``split``, but lowercase ASCII letters first. Other letters are unchanged."""
        return cls.split(pc.ascii_lower(texts), word_bytes)

    @classmethod
    def from_mask(
        cls,
        data: bytes,
        text_offsets: np.ndarray,
        word_mask: np.ndarray,
        *breaks: np.ndarray,
    ) -> TokenizedBlock:
        """Tokenize into runs of bytes set in ``word_mask``, also splitting before ``breaks``."""
        starts, ends = runs(word_mask, np.concatenate([text_offsets, *breaks]))
        words = to_binary_array(
            np.frombuffer(data, np.uint8)[word_mask], lengths_to_offsets(ends - starts)
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        codes = encoded.indices.to_numpy()
        return cls(data, text_offsets, starts, ends, offsets, codes, encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_list_indices(self.counts)

    def locate(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map inclusive word ranges to their text index and start and end code point offsets."""
        text_indices = np.searchsorted(self.offsets, first_words, "right") - 1
        if not len(first_words):
            return text_indices, text_indices, text_indices
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.text_offsets[text_indices],
                self.starts[first_words],
                self.ends[last_words],
            )
        )
        return text_indices, start - text_start, end - text_start
