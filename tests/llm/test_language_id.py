"""Tests for language identification on held-out documents and code-switched text."""

from __future__ import annotations

from itertools import permutations

import pytest

from fairdays.llm.language_id import (
    fit_language_tagger,
    identify_languages,
    filter_by_language,
)
from fairdays.llm.queries import read_table
from tests.builders import table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return fit_language_tagger(
        read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def passages(sample_dir):
    """Return a 60-word passage per language, taken from documents held out from training."""
    held_out_rows = [
        row for row in read_parquet_rows(sample_dir, "documents") if row["doc_id"] % 2
    ]
    tokenized_docs = (
        (row["lang"], list(filter(str.isalpha, row["text"].split())))
        for row in held_out_rows
    )
    return {
        lang: " ".join(words[:60])
        for lang, words in tokenized_docs
        if len(words) >= 200
    }


def test_detects_boundary_between_two_languages(spark, tagger, passages):
    lang_pairs = list(permutations(passages, 2))
    rows = enumerate(
        f"{passages[first]} {passages[second]}" for first, second in lang_pairs
    )
    for row in identify_languages(documents(spark, rows), tagger).collect():
        first, second = row.lang_spans
        assert (first.lang, second.lang) == lang_pairs[row.doc_id]
        assert (first.start, second.end) == (0, len(row.text))
        assert abs(first.end - len(passages[first.lang])) < 20
        assert row.score == pytest.approx(0.5, abs=0.05)


def test_texts_without_letters_are_undetermined(spark, tagger):
    rows = [*make_edge_case_rows(), (1, "😀 — ½ ²")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), tagger
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in tagger.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


def test_filter_drops_mixed_excluded_and_undetermined_languages(
    spark, tagger, passages
):
    texts = [passages["en"], passages["fr"], " ".join(passages.values()), "404", None]
    corpus_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert filter_by_language(corpus_df, tagger).collect() == corpus_df.take(2)
    assert filter_by_language(corpus_df, tagger, ["en"]).collect() == corpus_df.take(1)


def test_handles_training_data_with_zero_or_one_label(spark):
    df = table(spark, "text string, lang string", [("plain words", None), (None, "xx")])
    empty_tagger = fit_language_tagger(df)
    assert {
        row.lang_pred for row in identify_languages(df, empty_tagger).collect()
    } == {"und"}
    assert identify_languages(df.limit(0), empty_tagger).isEmpty()
    single_label_tagger = fit_language_tagger(df.fillna("yy", "lang"))
    assert [
        row.lang_pred for row in identify_languages(df, single_label_tagger).collect()
    ] == ["yy", "und"]
