"""BIO (begin, inside, outside) tagging of secrets with a conditional random field (CRF).

A token is a run of letters and digits, or any other single visible character. Each line is one
sequence for a linear-chain CRF. Features cover the shape of a token and its neighbours, nearby
credential keywords, the file type, and whether the token is in the body of a private key. Tags are
decoded with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairdays.llm.common.arrays import (
    unique_with_inverse,
    lengths_to_list_indices,
    concat_ranges,
    run_start_mask,
    runs,
    sum_by_group,
)
from fairdays.llm.common.chain_crf import ChainCrf, PackedSequences, SparseFeatures
from fairdays.llm.common.fitting import hash_features
from fairdays.llm.common.words import (
    NON_WHITESPACE_BYTES,
    TokenizedBlock,
    compile_byte_class,
    flatten_to_bytes,
    byte_class_mask,
)
from fairdays.llm.secret_examples import LabelledExample

OUTSIDE, BEGIN, INSIDE = range(3)

_PUNCTUATION_BYTES = compile_byte_class(rb"[^0-9A-Za-z\x80-\xFF\x20\x09-\x0D]")
_CHARACTER_CLASSES = [
    compile_byte_class(c) for c in (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xFF]")
]
_CLASS_BITS = sum(
    np.frombuffer(c, np.uint8) << bit for bit, c in enumerate(_CHARACTER_CLASSES)
)
_LENGTH_BIN_EDGES = (2, 4, 6, 8, 12, 16, 20, 28)
_TRANSITION_COUNT_BIN_EDGES = (1, 2, 3, 5, 8, 12)
_TRANSITION_RATE_BIN_EDGES = (0.3, 0.5)

# Lexical cues for the CRF: exact words (in lower case), and two categories matched by regex.
_CUE_WORDS = (
    "is was to use bearer authorization http https none null true live example".split()
)
_CREDENTIAL_NAME_PATTERN = (
    r"(password|passwd|pwd|passphrase|secret|token|key|credentials?|bearer)$"
)
_ISSUER_PREFIX_PATTERN = (
    r"^(AKIA|ASIA|AIza|eyJ)...|^(gh[opsu]|xox[abp]|sk|hf|npm|glpat)$"
)
_NAMES_CREDENTIAL, _NAMES_ISSUER, _ASSIGNS = range(
    len(_CUE_WORDS) + 1, len(_CUE_WORDS) + 4
)

_FILE_TYPE_PATTERNS = (
    r"\.(txt|md|rst|html?)$",
    r"\.(env|ini|cfg|conf|toml|ya?ml|json|xml|properties)$",
    r"\.(py|js|ts|java|go|rb|php|sh|c|cpp|cs|rs)$",
)

# Matches the opening line of a PEM private key, any header fields, and the Base64 body (group 1).
_PRIVATE_KEY_BODY_PATTERN = re.compile(
    rb"PRIVATE KEY(?: BLOCK)?-----\s++(?:[\w-]++: [^\n]{0,99}+\s++){0,9}+"
    rb"((?:[A-Za-z0-9+/=]{40,}+\s*+)++(?:[A-Za-z0-9+/=]++[ \r]*+(?:\n\s*+|\Z)){0,2})"
)

_NEIGHBOUR_OFFSETS = (-3, -2, -1, 0, 1, 2)
_CONTEXT_WINDOW = 6


@dataclass(frozen=True)
class SecretTagger:
    """A secret tagger backed by a fitted CRF."""

    field: ChainCrf

    @classmethod
    def fit(cls, examples: Sequence[LabelledExample]) -> SecretTagger:
        """Train on labelled texts. A token is part of a secret if it starts within the secret's span."""
        texts, paths = (
            pa.array([example[i] for example in examples], pa.string()) for i in (0, 1)
        )
        tokens = _tokenize(texts)
        token_indices = np.arange(len(tokens.codes))
        _, starts, _ = tokens.locate(token_indices, token_indices)
        tags = np.full(len(starts), OUTSIDE)
        for example, offset, count in zip(
            examples, tokens.offsets[:-1], tokens.counts, strict=True
        ):
            for span in example.spans:
                start, end = offset + np.searchsorted(
                    starts[offset : offset + count], span
                )
                tags[start:end] = BEGIN
                tags[start + 1 : end] = INSIDE
        line_lengths = _count_tokens_per_line(tokens)
        features = list(_extract_features(tokens, line_lengths, paths))
        return cls(
            ChainCrf.fit(
                features,
                PackedSequences(line_lengths),
                tags,
                3,
                ridge=0.5,
                iterations=100,
            )
        )

    def spans(
        self, texts: pa.Array, paths: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end code point offsets of each secret in a block."""
        tokens = _tokenize(texts)
        line_lengths = _count_tokens_per_line(tokens)
        tags = self.field.viterbi(
            _extract_features(tokens, line_lengths, paths),
            PackedSequences(line_lengths),
        )
        boundaries = np.append(np.flatnonzero(tags == BEGIN), np.cumsum(line_lengths))
        starts, ends = runs(tags != OUTSIDE, boundaries)
        return tokens.locate(starts, ends - 1)


def _tokenize(texts: pa.Array) -> TokenizedBlock:
    data, offsets = flatten_to_bytes(texts)
    punct_positions = np.flatnonzero(byte_class_mask(data, _PUNCTUATION_BYTES))
    return TokenizedBlock.from_mask(
        data,
        offsets,
        byte_class_mask(data, NON_WHITESPACE_BYTES),
        punct_positions,
        punct_positions + 1,
    )


def _count_tokens_per_line(tokens: TokenizedBlock) -> np.ndarray:
    newline_positions = np.flatnonzero(
        np.frombuffer(tokens.data, np.uint8) == ord("\n")
    )
    return np.diff(
        np.union1d(np.searchsorted(tokens.starts, newline_positions), tokens.offsets)
    )


def _extract_features(
    tokens: TokenizedBlock, line_lengths: np.ndarray, paths: pa.Array
) -> Iterator[SparseFeatures]:
    """Yield sparse features keyed by token signature.

    A signature combines all the attributes the CRF uses for a single token. There are only a few
    hundred distinct signatures.
    """
    if not len(tokens.codes):
        return
    line_positions = concat_ranges(0, line_lengths)
    remaining = np.repeat(line_lengths, line_lengths) - line_positions
    is_attached = (tokens.starts == np.roll(tokens.ends, 1)) & (line_positions > 0)
    attributes, attribute_ids = _extract_token_attributes(tokens.vocabulary)
    signatures = 2 * attribute_ids[tokens.codes] + is_attached
    punct, char_classes, length_bin, transition_bin, rate_bin, cue = np.repeat(
        attributes, 2, axis=1
    )
    num_signatures = len(punct)
    attached_flag = np.arange(num_signatures) % 2
    feature_crosses = [
        (punct, attached_flag),
        (char_classes, length_bin),
        (char_classes, transition_bin, rate_bin),
        (cue, attached_flag),
    ]

    def build_features(
        template_id: int, feature_keys: np.ndarray, num_contexts: int = 1
    ) -> SparseFeatures:
        context = np.repeat(np.arange(num_contexts), num_signatures)
        hashed_features = [
            hash_features(
                len(feature_crosses) * template_id + i,
                context,
                *np.tile(values, num_contexts),
            )
            for i, values in enumerate(feature_crosses)
        ]
        return SparseFeatures(
            feature_keys,
            len(context) + 1,
            [(np.arange(len(context)), buckets) for buckets in hashed_features],
        )

    for template_id, shift in enumerate(_NEIGHBOUR_OFFSETS):
        neighbours = np.roll(signatures, -shift)
        neighbours[line_positions < -shift if shift < 0 else remaining <= shift] = (
            num_signatures
        )
        yield build_features(template_id, neighbours)

    context_features = _extract_context_features(
        tokens,
        paths,
        line_positions,
        is_attached,
        cue[signatures],
        transition_bin[signatures],
    )
    for template_id, context in enumerate(context_features, len(_NEIGHBOUR_OFFSETS)):
        yield build_features(
            template_id, context * num_signatures + signatures, context.max() + 1
        )


def _extract_context_features(
    tokens: TokenizedBlock,
    paths: pa.Array,
    line_positions: np.ndarray,
    is_attached: np.ndarray,
    cues: np.ndarray,
    transition_bins: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield per-token categorical features: preceding cues, and the enclosing word, file and PEM block."""
    token_indices = np.arange(len(line_positions))

    def follows_cue(cue: int) -> np.ndarray:
        distance = token_indices - np.maximum.accumulate(
            np.where(cues == cue, token_indices, -_CONTEXT_WINDOW)
        )
        return (
            (distance > 0) & (distance < _CONTEXT_WINDOW) & (distance <= line_positions)
        )

    word_starts = np.flatnonzero(~is_attached)
    word_indices = np.cumsum(~is_attached) - 1
    follows_credential_name = follows_cue(_NAMES_CREDENTIAL)
    yield 2 * (
        follows_credential_name | follows_credential_name[word_starts][word_indices]
    ) + follows_cue(_ASSIGNS)
    yield 2 * np.maximum.reduceat(transition_bins, word_starts)[
        word_indices
    ] + follows_cue(_NAMES_ISSUER)

    assignment_ratio = sum_by_group(
        tokens.owners, cues == _ASSIGNS, len(paths)
    ) / tokens.counts.clip(1)
    path_matches = (
        pc.match_substring_regex(paths.fill_null(""), pattern)
        for pattern in _FILE_TYPE_PATTERNS
    )
    file_types = sum(
        type_id * np.asarray(is_match, int)
        for type_id, is_match in enumerate(path_matches, 1)
    )
    yield np.repeat(2 * file_types + (assignment_ratio > 0.05), tokens.counts)

    text_ranges = pairwise(tokens.text_offsets.tolist())
    key_matches = (
        match
        for start, end in text_ranges
        for match in _PRIVATE_KEY_BODY_PATTERN.finditer(tokens.data, start, end)
    )
    key_boundaries = np.array(
        [offset for match in key_matches for offset in match.span(1)],
        tokens.starts.dtype,
    )
    yield np.searchsorted(key_boundaries, tokens.starts, "right") % 2


def _extract_token_attributes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct combinations of six attributes, and each vocabulary token's index into them."""
    data, offsets = flatten_to_bytes(vocabulary)
    byte_values = np.frombuffer(data, np.uint8)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    class_bits = _CLASS_BITS[byte_values]
    token_indices = lengths_to_list_indices(lengths)
    char_classes = np.bitwise_or.reduceat(class_bits, starts)
    transition_counts = (
        sum_by_group(token_indices, run_start_mask(class_bits, token_indices)) - 1
    )
    punct_bytes = np.where(char_classes == 0, byte_values[starts], 0)

    lowercased = pc.ascii_lower(vocabulary.cast(pa.string()))
    cues = pc.index_in(lowercased, pa.array(_CUE_WORDS)).fill_null(-1).to_numpy() + 1
    cues[np.asarray(pc.match_substring_regex(lowercased, _CREDENTIAL_NAME_PATTERN))] = (
        _NAMES_CREDENTIAL
    )
    cues[np.asarray(pc.match_substring_regex(vocabulary, _ISSUER_PREFIX_PATTERN))] = (
        _NAMES_ISSUER
    )
    cues[np.isin(punct_bytes, list(b"=:"))] = _ASSIGNS

    attributes = (
        punct_bytes,
        char_classes,
        np.digitize(lengths, _LENGTH_BIN_EDGES),
        np.digitize(transition_counts, _TRANSITION_COUNT_BIN_EDGES),
        np.digitize(transition_counts / lengths, _TRANSITION_RATE_BIN_EDGES),
        cues,
    )
    dims = [int(attribute.max()) + 1 for attribute in attributes]
    combinations, inverse = unique_with_inverse(np.ravel_multi_index(attributes, dims))
    return np.array(np.unravel_index(combinations, dims)), inverse
