"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each task deduplicates the words in a block of texts and applies the merge rules to all of them at
once, in rank order, in ``pair_index``. There is no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fairdays.llm.common.arrays import (
    lists,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
)
from fairdays.llm.common.columns import per_block, with_struct_fields
from fairdays.llm.common.words import (
    NON_WHITESPACE_BYTES,
    TokenizedBlock,
    flatten_to_bytes,
    byte_class_mask,
)
from fairdays.llm.pair_index import MergeRules

# The two supported pre-tokenization patterns. The first keeps the space before a word, as the
# ByteLevel pre-tokenizer does; the second drops all whitespace.
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_DECODE_BATCH_ROWS = 256


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, its ``decoded`` text.

    Texts are never truncated and no special tokens are added, but a special token that appears in
    a text is mapped to its id. A null or empty text has no tokens. All rows are preserved,
    including duplicates, and the new columns overwrite existing columns with the same names.
    """

    def encode_block(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return build_struct_array(
            token_ids=ids, **({"decoded": tokenizer.decode(ids)} if round_trip else {})
        )

    result_schema = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return with_struct_fields(documents, per_block(encode_block, result_schema, text))


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``. Null and unknown ids are skipped; a null list decodes to ""."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield tokenizer.decode(batch.slice(start, _DECODE_BATCH_ROWS))

    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(token_ids))


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix."""

    def __init__(self, description: dict) -> None:
        """Take the content of a ``tokenizer.json``; raise ValueError for what is not supported."""
        model = description["model"]
        decoder = (description["decoder"] or {}).get("type")
        _require_supported(model["type"] == "BPE", f"the model {model['type']}")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        self._splitter = _PreTokenizer(description)

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + suffix] for char in alphabet])
        self._special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._rules = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], max(id_to_token) + 1
        )

        # If the file specifies no decoder, decoding joins the raw tokens with spaces.
        self._restores_bytes = decoder == "ByteLevel"
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_bytes: list[bytes | None] = [None] * (self._rules.nothing + 1)
        for token_id, token in id_to_token.items():
            is_byte_level = self._restores_bytes and all(
                char in char_to_byte for char in token
            )
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a ``tokenizer.json`` from the driver's local filesystem."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = _split_into_chunks(texts)
        ids, offsets = self._encode_chunks(chunks.vocabulary.cast(pa.string()))
        ids, offsets = _gather_lists(ids, offsets, chunks.codes)
        return lists(offsets[chunks.offsets], ids)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        sentinel_id = self._rules.nothing
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = lengths_to_offsets(is_known)[offsets]
        if not self._restores_bytes:
            return pc.binary_join(lists(offsets, tokens), b" ").cast(pa.string())
        joined = pc.binary_join(lists(offsets, tokens), b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts, special_tokens = self._splitter.split(
            np.asarray(chunks).tolist()
        )
        words = words.dictionary_encode()
        data, offsets = flatten_to_bytes(words.dictionary)
        byte_values = np.frombuffer(data, np.uint8)
        last_indices = offsets[1:] - 1
        symbols = self._inner_ids[byte_values]
        symbols[last_indices] = self._final_ids[byte_values[last_indices]]
        ids, offsets = self._rules.apply(symbols, offsets)

        # Append each occurrence of a special token as an extra single-token word.
        codes = words.indices.fill_null(-1).to_numpy().copy()
        codes[codes < 0] = len(words.dictionary) + np.arange(len(special_tokens))
        offsets = np.append(offsets, len(ids) + 1 + np.arange(len(special_tokens)))
        ids = np.append(
            ids,
            np.array([self._special_ids[token] for token in special_tokens], np.int32),
        )
        ids, offsets = _gather_lists(ids, offsets, codes)
        return ids, offsets[lengths_to_offsets(word_counts)]


class _PreTokenizer:
    """Extracts special tokens, normalises text and splits it into words before BPE merging.

    Python and the ``tokenizers`` library support different Unicode versions, so the few chunks
    with a character newer than Unicode 3.2 fall back to ``tokenizers``, which is slower.
    """

    def __init__(self, description: dict) -> None:
        *split_steps, byte_level = _steps(
            description["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        _require_supported(
            byte_level.get("type") == "ByteLevel", "a vocabulary that is not byte-level"
        )
        _require_supported(not byte_level["add_prefix_space"], "add_prefix_space")
        keeps_spaces = byte_level.get("use_regex", True)
        bare_word_split = {
            "type": "Split",
            "pattern": {"Regex": _BARE_WORD_PATTERN},
            "behavior": "Removed",
        }
        _require_supported(
            split_steps
            == ([] if keeps_spaces else [bare_word_split | {"invert": True}]),
            "this splitting",
        )
        self._word = regex.compile(
            _SPACE_PREFIXED_WORD_PATTERN if keeps_spaces else _BARE_WORD_PATTERN
        )

        # Collapsing whitespace is a no-op when the split pattern drops whitespace anyway.
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        normalizers = _steps(description["normalizer"], "normalizers")
        step_types = [
            step["type"]
            for step in normalizers
            if keeps_spaces or step != collapse_whitespace
        ]
        _require_supported(
            step_types in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]),
            f"the steps {step_types}",
        )
        self._composes = "NFC" in step_types
        self._lowers = "Lowercase" in step_types

        added_tokens = description["added_tokens"]
        for option in (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if normalizers else []),
        ):
            _require_supported(
                not any(token[option] for token in added_tokens),
                f"{option} on an added token",
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        _require_supported(
            not regex.search(r"\s", "".join(special_tokens)),
            "white space in an added token",
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )

        empty_vocab_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(description | empty_vocab_config)
        )

    def split(self, chunks: list[str]) -> tuple[pa.Array, np.ndarray, list[str]]:
        """Return the words (null for a special token), word counts per chunk and special tokens."""
        special_tokens: list[str] = []
        all_text = " ".join(chunks)
        newer_chars = {
            c for c in set(all_text) if unicodedata.ucd_3_2_0.category(c) == "Cn"
        }

        def split_plain_text(text: str) -> list[str]:
            return (
                self._words(text)
                if newer_chars.isdisjoint(text)
                else self._library_words(text)
            )

        def split_with_special_tokens(chunk: str) -> list[str | None]:
            first, *rest = self._special.split(chunk)
            words: list[str | None] = [*split_plain_text(first)]
            for special_token, part in zip(rest[::2], rest[1::2], strict=True):
                special_tokens.append(special_token)
                words += [None, *split_plain_text(part)]
            return words

        split_chunk = (
            split_with_special_tokens
            if newer_chars or self._special.search(all_text)
            else self._words
        )
        words, offsets = [], [0]
        for chunk in chunks:
            words += split_chunk(chunk)
            offsets.append(len(words))
        return pa.array(words, pa.string()), np.diff(offsets), special_tokens

    def _words(self, text: str) -> list[str]:
        if self._composes:
            text = unicodedata.normalize("NFC", text)
        if self._lowers:
            # The Lowercase normalizer works per character, so it never produces a final sigma.
            text = text.replace("Σ", "σ").lower()
        return self._word.findall(text)

    def _library_words(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _split_into_chunks(texts: pa.Array) -> TokenizedBlock:
    """Split texts where whitespace follows a visible character, which is always a word boundary."""
    data, text_offsets = flatten_to_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    whitespace_indices = (
        np.flatnonzero(~byte_class_mask(data, NON_WHITESPACE_BYTES)[2:]) + 2
    )
    prev_byte = byte_values[whitespace_indices - 1]
    lead_byte = byte_values[whitespace_indices - 2]
    # Match a preceding character in U+0021 to U+007E or U+00C0 to U+07FF.
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    return TokenizedBlock.from_mask(
        data,
        text_offsets,
        np.ones(len(data), bool),
        whitespace_indices[follows_visible],
    )


def _gather_lists(
    ids: np.ndarray, offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of the lists at ``list_indices``."""
    lengths = np.diff(offsets)[list_indices]
    return ids[concat_ranges(offsets[list_indices], lengths)], lengths_to_offsets(
        lengths
    )


def _build_byte_alphabet() -> list[str]:
    """Map bytes to characters: visible bytes to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return (
        []
        if step is None
        else step[sequence_key] if step["type"] == "Sequence" else [step]
    )


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"The tokenizer file uses {feature}, which is not supported")
