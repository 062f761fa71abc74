"""Detect and redact credentials using three regex rules and a trained tagger.

The rules always apply. ``secret_tagger`` covers what they cannot express, such as tokens from other
issuers, private keys, passwords in sentences and credentials in URLs. Scanning needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from fairdays.llm.common.arrays import build_list_array, build_struct_array
from fairdays.llm.common.columns import per_block, sanitize_text
from fairdays.llm.common.fitting import sample_excerpt, sample_rows
from fairdays.llm.secret_examples import LabelledExample, generate_secret_examples
from fairdays.llm.secret_tagger import SecretTagger


class SecretRule(NamedTuple):
    """A regex rule for detecting secrets.

    The last capture group of each leftmost, non-overlapping match is a secret if it has at least
    ``shortest`` characters.
    """

    kind: str
    pattern: str
    shortest: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretRule("hex", r"([0-9a-f]{24,})", 24),
)
TAGGED_KIND = "tagged"
SECRET_KINDS = [*(rule.kind for rule in RULES), TAGGED_KIND]

_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, match_start: long>>"
)


def fit_secret_tagger(
    documents: DataFrame,
    labelled_df: DataFrame | None = None,
    text_col: str = "text",
    examples: int = 2000,
    excerpt_chars: int = 200,
    max_labelled_chars: int = 2000,
) -> SecretTagger:
    """Fit a tagger on ``examples`` texts with synthetic secrets, mostly excerpts of ``documents``.

    The excerpts provide in-domain clean text, so any that match a rule are excluded. If the corpus
    is empty, filler words are used instead. ``labelled_df`` (``text``, ``path``, ``spans`` with
    ``start`` and ``end``) adds up to ``examples`` more texts of at most ``max_labelled_chars``.
    """
    excerpts_df = documents.select(
        sample_excerpt(sanitize_text(text_col), excerpt_chars).alias("text")
    )
    # Drop each excerpt's first and last words: they may be truncated secrets that no rule matches.
    excerpts = [
        " ".join(row.text.split(" ")[1:-1])
        for row in sample_rows(excerpts_df, examples)
    ]
    flagged_indices = {
        text_index
        for text_index, *_ in _find_rule_matches(pa.array(excerpts, pa.string()))
    }
    clean_texts = [
        excerpt
        for i, excerpt in enumerate(excerpts)
        if excerpt and i not in flagged_indices
    ]
    training_examples = list(generate_secret_examples(clean_texts, examples))
    if labelled_df is not None:
        eligible_df = labelled_df.filter(length("text") <= max_labelled_chars).select(
            "text", "path", "spans"
        )
        for row in sample_rows(eligible_df, examples):
            spans = [(span.start, span.end) for span in row.spans or ()]
            training_examples.append(LabelledExample(row.text, row.path, spans))
    return SecretTagger.fit(training_examples)


def find_secrets(
    documents: DataFrame,
    tagger: SecretTagger,
    text_col: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Add or replace ``secrets``, an array of each secret's ``kind``, ``start`` and ``end``.

    Offsets are in code points and ``end`` is exclusive. Secrets are sorted by start, then by kind
    in ``RULES`` order with ``tagged`` last. Spans of different kinds may overlap. ``path`` names a
    nullable column of file paths. Texts are scanned in full, null or empty texts have no secrets,
    and no rows are dropped.

    ``match_start`` is the offset of the full match: the start of the variable name for an
    assignment, and equal to ``start`` for the other kinds.
    """
    secrets = per_block(
        partial(_scan, tagger), _SECRETS_SCHEMA, text_col, _path_column(path)
    )
    return documents.withColumn("secrets", secrets)


def redact_secrets(
    documents: DataFrame,
    tagger: SecretTagger,
    text_col: str = "text",
    path: str | None = None,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets with a single ``mask``.

    Texts without secrets, including nulls, are unchanged.
    """

    def redact(texts: pa.Array, paths: pa.Array) -> pa.Array:
        texts_with_spans = zip(
            texts, _scan(tagger, texts, paths).to_pylist(), strict=True
        )
        masked = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked, pa.string())

    redacted = per_block(redact, "string", text_col, _path_column(path))
    return documents.withColumn(text_col, coalesce(redacted, col(text_col)))


def _path_column(path: str | None) -> Column:
    return (col(path) if path else lit(None)).cast("string")


def _scan(tagger: SecretTagger, texts: pa.Array, paths: pa.Array) -> pa.ListArray:
    spans = zip(*tagger.spans(texts, paths), strict=True)
    tagger_matches = (
        (text_index, start, len(RULES), end, start) for text_index, start, end in spans
    )
    matches = sorted([*_find_rule_matches(texts), *tagger_matches])
    text_indices, starts, kinds, ends, match_starts = (
        np.array(matches, np.int64).reshape(-1, 5).T
    )
    secrets = build_struct_array(
        kind=pa.array(SECRET_KINDS).take(kinds),
        start=starts,
        end=ends,
        match_start=match_starts,
    )
    return build_list_array(text_indices, len(texts), secrets)


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (text index, start, rule index, end, match start) for each secret found by a rule.

    Texts are prefiltered with Arrow, so the Python regex only runs on those that match.
    """
    for rule_index, rule in enumerate(RULES):
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            for match in re.finditer(rule.pattern, texts[text_index].as_py(), re.ASCII):
                if len(match[1]) >= rule.shortest:
                    yield text_index, match.start(1), rule_index, match.end(
                        1
                    ), match.start()


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not segments:
            segments.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return mask.join([*segments, text[cursor:]])
