"""Word-level language identification using a linear-chain conditional random field (CRF).

A word's features are its byte n-grams, its prefixes and suffixes, and its entry in a lexicon of
common words. Training labels are document-level, so code-switched sequences are synthesized by
splicing runs of words from different documents, which also lets the CRF learn language transitions.

The model is fitted on a bounded sample and has a fixed size. Inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from fairdays.llm.common.arrays import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_list_indices,
    concat_ranges,
    run_start_mask,
    build_struct_array,
)
from fairdays.llm.common.chain_crf import ChainCrf, PackedSequences, SparseFeatures
from fairdays.llm.common.columns import (
    per_block,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from fairdays.llm.common.fitting import sample_excerpt, hash_features, sample_rows
from fairdays.llm.common.words import (
    TokenizedBlock,
    compile_byte_class,
    flatten_to_bytes,
)

UNDETERMINED_LANGUAGE = "und"

_WORD_BYTES = compile_byte_class(rb"[A-Za-z\x80-\xFF]")
_MAX_NGRAM_LENGTH = 3
_AFFIX_LENGTHS = (3, 4, 5)
_LEXICON_COUNT = 3
_MEAN_RUN_WORDS = 30
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"


def fit_language_tagger(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    excerpts_per_language: int = 500,
    excerpt_chars: int = 400,
    max_languages: int = 200,
) -> LanguageTagger:
    """Fit a tagger on up to ``excerpts_per_language`` excerpts of ``excerpt_chars`` per label.

    Rows with a null label or no letters are ignored. Raises ValueError if there are more than
    ``max_languages`` distinct labels.
    """
    excerpts_df = labelled_df.select(
        col(label).cast("string").alias("label"),
        sample_excerpt(sanitize_text(text), excerpt_chars).alias("text"),
    )
    valid_df = excerpts_df.filter(isnotnull("label") & col("text").rlike(r"\p{L}"))
    sample = sample_rows(valid_df, excerpts_per_language, "label", max_languages)
    return LanguageTagger.fit(
        [row.text for row in sample], [row.label for row in sample]
    )


def identify_languages(
    documents: DataFrame, tagger: LanguageTagger, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``lang_spans`` columns.

    ``score`` is the expected fraction of words in ``lang_pred``; ties are broken by language name.
    ``lang_spans`` holds the runs of words with the same most likely language, as code point offsets
    from ``start`` (inclusive) to ``end`` (exclusive). Texts are never truncated and no rows are
    dropped. Null texts and texts without letters are labelled ``und`` with a score of 0, as are all
    texts if the tagger had no training data.
    """
    return with_struct_fields(
        documents, per_block(tagger.label, _PREDICTION_SCHEMA, text)
    )


def filter_by_language(
    documents: DataFrame,
    tagger: LanguageTagger,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the tagger's languages. Rows are returned unchanged.
    """
    temp_column = unique_column_name(documents, "verdict")
    prediction = col(temp_column)
    allowed_languages = list(tagger.languages if languages is None else languages)
    is_accepted = prediction["lang_pred"].isin(allowed_languages) & (
        prediction["score"] >= min_score
    )
    scored_df = documents.withColumn(
        temp_column, per_block(tagger.label, _PREDICTION_SCHEMA, text)
    )
    return scored_df.filter(is_accepted).drop(temp_column)


@dataclass(frozen=True)
class _Lexicon:
    """Maps each common word to the language in which it has the highest relative frequency."""

    words: pa.Array
    languages: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, labels: np.ndarray, label_count: int) -> _Lexicon:
        encoded = tokens.dictionary_encode()
        counts = np.zeros((len(encoded.dictionary), label_count), np.float32)
        np.add.at(counts, (encoded.indices.to_numpy(), labels), 1)
        common_indices = np.flatnonzero(counts.sum(axis=1) >= _LEXICON_COUNT)
        frequencies = counts[common_indices] / counts.sum(axis=0).clip(min=1)
        return cls(encoded.dictionary.take(common_indices), frequencies.argmax(axis=1))


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted linear-chain CRF whose labels are indices into ``languages``."""

    languages: tuple[str, ...]
    lexicon: _Lexicon
    field: ChainCrf

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: Sequence[str], seed: int = 0
    ) -> LanguageTagger:
        """Fit the tagger on monolingual texts."""
        languages, text_labels = np.unique(
            np.array(labels, object), return_inverse=True
        )
        label_count = max(len(languages), 1)
        tokens, vocabulary, word_indices = _tokenize_words(pa.array(texts, pa.string()))
        token_ids = tokens.codes[word_indices]
        text_indices = tokens.owners[word_indices]
        lexicon = _Lexicon.of(
            vocabulary.take(token_ids), text_labels[text_indices], label_count
        )

        order, lengths = _splice_texts(text_indices, np.random.default_rng(seed))
        features = [_extract_features(vocabulary, token_ids[order], lexicon)]
        targets = text_labels[text_indices[order]]
        crf = ChainCrf.fit(
            features,
            PackedSequences(lengths),
            targets,
            label_count,
            ridge=1,
            iterations=40,
        )
        return cls(tuple(languages), lexicon, crf)

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language, score and spans of each text in a batch from per-word marginals."""
        batch_size = len(texts)
        language_names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        tokens, vocabulary, word_indices = _tokenize_words(texts)
        if not self.languages:
            word_indices = word_indices[:0]
        text_indices = tokens.owners[word_indices]
        word_counts = np.bincount(text_indices, minlength=batch_size)
        features = _extract_features(
            vocabulary, tokens.codes[word_indices], self.lexicon
        )
        marginals = self.field.marginals([features], PackedSequences(word_counts))
        scores = np.array(
            [np.bincount(text_indices, row, batch_size) for row in marginals]
        ) / word_counts.clip(1)

        labels = marginals.argmax(axis=0)
        is_span_start = run_start_mask(text_indices, labels)
        span_text_indices, starts, ends = tokens.locate(
            word_indices[is_span_start], word_indices[np.roll(is_span_start, -1)]
        )
        spans = build_struct_array(
            lang=language_names.take(labels[is_span_start]), start=starts, end=ends
        )
        return build_struct_array(
            lang_pred=language_names.take(
                np.where(word_counts > 0, scores.argmax(axis=0), len(self.languages))
            ),
            score=scores.max(axis=0).round(9).clip(0, 1),
            lang_spans=build_list_array(span_text_indices, batch_size, spans),
        )


def _tokenize_words(texts: pa.Array) -> tuple[TokenizedBlock, pa.Array, np.ndarray]:
    """Return the tokens, the lowercase vocabulary and the indices of tokens containing a letter."""
    tokens = TokenizedBlock.split_lowered(texts, _WORD_BYTES)
    vocabulary = pc.utf8_lower(tokens.vocabulary.cast(pa.string()))
    has_letter = np.asarray(pc.match_substring_regex(vocabulary, r"\p{L}"), bool)
    return tokens, vocabulary, np.flatnonzero(has_letter[tokens.codes])


def _splice_texts(
    text_indices: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into random runs of words, shuffle the runs and concatenate them in pairs.

    Returns the new word order and the length of each resulting sequence.
    """
    is_run_start = run_start_mask(text_indices) | (
        rng.random(len(text_indices)) < 1 / _MEAN_RUN_WORDS
    )
    starts = np.flatnonzero(is_run_start)
    run_order = rng.permutation(len(starts))
    run_lengths = np.diff(starts, append=len(text_indices))[run_order]
    return concat_ranges(starts[run_order], run_lengths), np.diff(
        lengths_to_offsets(run_lengths)[:-1:2], append=len(text_indices)
    )


def _extract_features(
    vocabulary: pa.Array, token_ids: np.ndarray, lexicon: _Lexicon
) -> SparseFeatures:
    templates = [
        (vocab_indices.astype(np.int32), hash_features(template_id, values))
        for template_id, (vocab_indices, values) in enumerate(
            _iter_feature_templates(vocabulary, lexicon)
        )
    ]
    return SparseFeatures(token_ids, len(vocabulary), templates)


def _iter_feature_templates(
    vocabulary: pa.Array, lexicon: _Lexicon
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vocabulary indices and corresponding feature values for each feature template."""
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(" ", vocabulary, " ", "")
    )
    byte_values = np.frombuffer(data, np.uint8).astype(np.int64)
    padded_lengths = np.diff(offsets)
    vocab_indices = lengths_to_list_indices(padded_lengths)
    ngrams = byte_values
    for length in range(1, max(_AFFIX_LENGTHS) + 1):
        if length > 1:
            ngrams = ngrams[:-1] << 8 | byte_values[length - 1 :]
        if length <= _MAX_NGRAM_LENGTH:
            within_word = (
                vocab_indices[: len(ngrams)] == vocab_indices[length - 1 :]
            ) & (ngrams != ord(" "))
            yield vocab_indices[: len(ngrams)][within_word], ngrams[within_word]
        if length in _AFFIX_LENGTHS:
            long_enough = np.flatnonzero(padded_lengths - 2 >= length)
            yield long_enough, ngrams[offsets[long_enough] + 1]
            yield long_enough, ngrams[offsets[long_enough + 1] - 1 - length]

    lexicon_indices = pc.index_in(vocabulary, lexicon.words).fill_null(-1).to_numpy()
    in_lexicon = np.flatnonzero(lexicon_indices >= 0)
    yield in_lexicon, lexicon_indices[in_lexicon]
    yield in_lexicon, lexicon.languages[lexicon_indices[in_lexicon]]
