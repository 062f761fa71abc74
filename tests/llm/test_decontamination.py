"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from fairdays.llm.decontamination import find_contamination, remove_contamination
from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    ascii_lowercase,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

PASSAGE = "Which river, of all rivers, runs past the café at Avel?"


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))


def compute_expected_overlap(text, items, window):
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words_of(item)
        width = min(window, len(item))
        ngrams = {tuple(item[n : n + width]) for n in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(1, 10**6), (4, 10**6), (7, 300)]
)
def test_hits_match_brute_force_search(spark, window, automaton_bytes):
    items = [
        (n, prose(size, n, 3))
        for n, size in enumerate([3, 4, 5, 5, 6, 7, 9, 14, 20], 7)
    ]
    items += [items[0], (1, None), (2, "?!"), (None, "ÉCOLE école"), (3, "again " * 12)]
    rows = [
        (n, prose(n * 13, 100 + n, 3 + n % 2).upper()) for n in range(40)
    ] + make_edge_case_rows()
    corpus_df = with_conflicting_columns(documents(spark, rows))
    result_df = find_contamination(
        corpus_df, benchmark(spark, items), window, "text", automaton_bytes
    )
    expected = [
        (doc_id, *compute_expected_overlap(text, items, window))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids")),
        expected,
    )


def test_hits_use_code_point_offsets_and_never_span_documents(spark):
    prefix, suffix = PASSAGE.split(" runs")
    rows = [(1, f"Été 😀 {PASSAGE} Fin"), (2, prefix), (3, f"runs{suffix}")]
    result_df = find_contamination(
        documents(spark, rows).coalesce(1), benchmark(spark, [(9, PASSAGE)])
    )
    full_row, *partial_rows = result_df.orderBy("doc_id").collect()
    [hit] = full_row.hits
    assert (full_row.longest_match, hit.first_word, hit.words) == (11, 2, 11)
    assert full_row.text[hit.start : hit.end] == PASSAGE[:-1]
    assert [row.n_hit for row in partial_rows] == [0, 0]


@pytest.mark.parametrize("automaton_bytes", [10**6, 60])
def test_removes_passages_and_drops_heavily_contaminated_documents(
    spark, automaton_bytes
):
    clean_text = prose(200, 1)
    other_passage = prose(12, 2)
    nested = PASSAGE.replace("runs", f"{PASSAGE} runs")
    rows = [
        (1, f"{clean_text} {PASSAGE} {other_passage}."),
        (2, f"{PASSAGE} Yes."),
        (3, f"{clean_text} {nested}"),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    benchmark_df = benchmark(spark, [(1, PASSAGE), (2, other_passage)])

    cleaned_df = remove_contamination(
        corpus_df, benchmark_df, automaton_bytes=automaton_bytes
    )
    assert cleaned_df.dtypes == corpus_df.dtypes
    actual = collect_rows(cleaned_df)
    expected = [(1, f"{clean_text} ."), (3, f"{clean_text} "), *make_edge_case_rows()]
    without_question_marks = (
        (n, re.sub(r"\? ?", "", t) if n in (1, 3) else t) for n, t, *_ in actual
    )
    assert_same_rows(without_question_marks, expected)


@pytest.mark.parametrize("automaton_bytes", [10**6, 100])
def test_removes_overlapping_and_nested_items_regardless_of_sharding(
    spark, automaton_bytes
):
    texts = [f"link a{n} b{n} link" for n in range(6)]
    pairs = list(permutations(texts, 2))
    overlapping = [first + second.removeprefix("link") for first, second in pairs]
    nested = [outer.replace(" b", f" {inner} b") for outer, inner in pairs]
    rows = [(n, f"Été 😀 {text} fin") for n, text in enumerate(overlapping + nested)]
    corpus_df = documents(spark, [*rows, (-1, f"{nested[0]} fin")])

    benchmark_df = benchmark(spark, enumerate(texts))
    cleaned_df = remove_contamination(
        corpus_df, benchmark_df, max_coverage=0.75, automaton_bytes=automaton_bytes
    )
    actual = [(doc_id, text.split()) for doc_id, text in collect_rows(cleaned_df)]
    assert_same_rows(actual, [(doc_id, ["Été", "😀", "fin"]) for doc_id, _ in rows])


def test_empty_inputs_return_no_hits(spark):
    corpus_df = documents(spark, make_edge_case_rows())
    empty_benchmark_df = benchmark(spark, [])
    assert (
        find_contamination(corpus_df, empty_benchmark_df).filter("n_hit = 0").count()
        == corpus_df.count()
    )
    assert (
        remove_contamination(corpus_df, empty_benchmark_df).count() == corpus_df.count()
    )
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, PASSAGE)])
    ).isEmpty()
