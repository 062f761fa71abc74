"""Tests for the Jaccard join against a brute-force all-pairs join, with settings that force each code path."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from fairdays.llm.jaccard_join import JaccardJoin
from fairdays.llm.size_aware import choose_size_boundary
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    tokenize_on_whitespace,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def make_near_duplicate_texts():
    """Return (doc_id, text) rows of varying length, with near-duplicates made by successive random edits."""
    rng, texts = random.Random(5), []
    for seed, size in enumerate([1, 2, 3, 5, 8, 12, 20, 30, 60, 60, 150]):
        variants = [prose(size, seed, 40).split()]
        for _ in range(15):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 1)] = prose(
                rng.randint(0, 2), position
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [f"{prose(40, 99)} {prose(n, 100 + n)}" for n in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def shingles(text, width):
    words = tokenize_on_whitespace(text)
    starts = range(max(len(words) - width, 0) + 1)
    return {tuple(words[start : start + width]) for start in starts} - {()}


def brute_force_jaccard_join(rows, join):
    """Return the shingle sets, the similar pairs, and each row's connected component as a set of row indices."""
    shingle_sets = [shingles(text, join.width) for _, text in rows]
    edges = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(rows)), 2)
    ]
    edges = [
        edge for edge in edges if edge[2] >= Fraction(str(join.threshold)) * edge[3] > 0
    ]
    components = [{n} for n in range(len(rows))]
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        for member in merged:
            components[member] = merged
    return shingle_sets, edges, components


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(2, 0.8, boundary=0, tile_shingles=600, block_bytes=20_000),
        JaccardJoin(1, 0.5, boundary=12, tile_shingles=20_000),
    ],
    ids=["cheapest", "all large", "mixed"],
)
def test_components_match_brute_force(spark, join):
    rows = make_near_duplicate_texts() + make_edge_case_rows()
    shingle_sets, _, components = brute_force_jaccard_join(rows, join)
    expected = [
        (
            doc_id,
            len(shingle_set),
            min({rows[n][0] for n in component} - {None}, default=None),
        )
        for (doc_id, _), shingle_set, component in zip(
            rows, shingle_sets, components, strict=True
        )
    ]
    assert_same_rows(
        collect_rows(join.components(with_conflicting_columns(documents(spark, rows)))),
        expected,
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(1, 0.4, boundary=1000),
        JaccardJoin(3, 0.8, boundary=29, tile_shingles=900),
    ],
    ids=["all small", "mixed"],
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, join):
    rows = make_near_duplicate_texts()
    shingle_sets, edges, _ = brute_force_jaccard_join(rows, join)
    representative_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    pairs_df, members_df = join.pairs(documents(spark, rows))
    assert_same_rows(collect_rows(members_df), enumerate(representative_ids))
    assert_same_rows(
        collect_rows(pairs_df),
        [edge for edge in edges if {*edge[:2]} <= {*representative_ids}],
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spread_spark):
    words = [f"u{n}" for n in range(14)]
    borderline_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12]).upper()),
        (3, " ".join(words[3:])),
    ]
    cluster_rows = [(100 + n, f"{prose(100, 1)} own{n}") for n in range(300)]
    corpus_df = with_conflicting_columns(
        documents(spread_spark, borderline_rows + cluster_rows + make_edge_case_rows())
    )
    deduplicated_df = JaccardJoin(tile_shingles=20_000).drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert_same_rows(
        (row[:2] for row in collect_rows(deduplicated_df)),
        {
            borderline_rows[0],
            borderline_rows[2],
            cluster_rows[0],
            *make_edge_case_rows(),
        },
    )


def test_merges_copies_similar_only_to_original_and_excludes_near_misses(spark):
    rng = random.Random(3)
    original = prose(300, 1).split()

    def make_edited_row(doc_id, num_edits):
        words = list(original)
        for position in rng.sample(range(300), num_edits):
            words[position] = f"own{doc_id}"
        return doc_id, " ".join(words)

    rows = [
        *(make_edited_row(n, 4 + n % 3) for n in range(400)),
        make_edited_row(400, 0),
    ]
    join = JaccardJoin(3, 0.9, tile_shingles=60_000)
    _, _, components = brute_force_jaccard_join(rows, join)
    assert 200 < len(components[400]) < 400
    result_df = join.components(documents(spark, rows)).select("doc_id", "component_id")
    assert_same_rows(collect_rows(result_df), enumerate(map(min, components)))


def test_size_boundary_minimises_total_cost():
    assert choose_size_boundary([(40, 9, 2), (5, 1, 3), (10, 4, 3), (20, 1, 6)]) == 21
    assert choose_size_boundary([(5, 4, 3)]) == choose_size_boundary([]) == 0


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()
    with pytest.raises(TypeError, match="whole numbers"):
        JaccardJoin(id_column="text").components(documents(spark, []))
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)
