"""Tests for exact deduplication and the Golomb coding used to exchange fingerprints."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairdays.llm import exact_duplicates, golomb
from fairdays.llm.exact_duplicates import drop_exact_duplicates, duplicate_groups
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    ascii_lowercase,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

ROWS = [
    *((n, prose(5, n % 150)) for n in range(200)),
    *((n, "One Hot Text" if n % 2 else "one hot text") for n in range(200, 400)),
    (400, "École"),
    (401, "école"),
    (402, "one hot text "),
    (None, "ONE HOT TEXT"),
    *make_edge_case_rows(),
]


def expected_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[ascii_lowercase(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 5000), min_size=1), st.integers(0, 20)))
)
@settings(deadline=None, database=None)
def test_golomb_round_trips_batch_with_mixed_bit_widths(cases):
    codes = [
        golomb.encode(np.tile(sorted(v), 2), np.full(2, len(v)), width)
        for v, width in cases
    ]
    shapes = np.array([(len(values), width) for values, width in cases], int).reshape(
        -1, 2
    )
    sizes, widths = shapes.repeat(2, axis=0).T
    decoded = golomb.decode(
        pa.chunked_array(codes, pa.binary()).combine_chunks(), sizes, widths
    )
    assert list(decoded) == [
        value for values, _ in cases for value in 2 * sorted(values)
    ]
    flags = decoded % 3 == 0
    assert np.array_equal(
        golomb.unpack_flags(golomb.pack_flags(flags, sizes), sizes), flags
    )


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    [encoded] = golomb.encode(
        values, np.array([10_000]), golomb.optimal_bit_width(1 << 12)
    ).to_pylist()
    assert 8 * len(encoded) / 10_000 < 12 + np.log2(np.e) + 0.15


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_groups_are_exact_despite_fingerprint_collisions(spread_spark, spare_bits):
    corpus_df = with_conflicting_columns(documents(spread_spark, ROWS)).repartition(
        20, "doc_id"
    )
    groups_df = duplicate_groups(corpus_df, spare_bits=spare_bits, rows_per_owner=50)
    assert_same_rows(collect_rows(groups_df), expected_groups())


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    corpus_df = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes and {
        row[:2] for row in collect_rows(deduplicated_df)
    } <= set(ROWS)
    expected_ids = [
        (doc_id,) for doc_id, _, _, is_kept, _ in expected_groups() if is_kept
    ]
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id")), expected_ids)


def test_duplicate_candidates_are_few_and_independent_of_partition(spark, tmp_path):
    corpus_df = documents(
        spark, [(n, prose(8, n % 1990)) for n in range(2000)]
    ).repartition(3, "doc_id")
    exchange = exact_duplicates._run_fingerprint_exchange(
        corpus_df, "text", str(tmp_path / "bitmaps"), 10, 500
    )
    texts = corpus_df.toArrow()["text"].combine_chunks()
    from_first, from_second, from_unknown = (
        exchange.suspects(texts, pa.array([partition_id]))
        for partition_id in (0, 1, 99)
    )
    assert (
        from_first == from_second == from_unknown
        and 20 <= len(from_first.drop_null()) <= 30
    )


@pytest.mark.parametrize(
    ("operator", "left"), [(duplicate_groups, 40), (drop_exact_duplicates, 2)]
)
def test_udfs_do_not_return_text_to_spark(spark, monkeypatch, operator, left):
    original_per_block = exact_duplicates.per_block

    def with_size_check(func, *args):
        def wrapper(texts, partition_ids):
            result = func(texts, partition_ids)
            if result.nbytes > 2 * len(texts):
                raise ValueError(
                    f"{result.nbytes} bytes were returned for {len(texts)} texts"
                )
            return result

        return original_per_block(wrapper, *args)

    monkeypatch.setattr(exact_duplicates, "per_block", with_size_check)
    assert (
        operator(documents(spark, [(n, prose(500, n % 2)) for n in range(40)])).count()
        == left
    )


def test_empty_input_returns_no_groups(spark):
    assert duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
