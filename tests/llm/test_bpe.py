"""Tests for BPE encoding and decoding against the reference ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fairdays.llm import bpe
from tests.builders import table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)

CHARACTERS = "aelst'ÉΣİß1.!日😀 \n\t\x1c\x85\xa0́ "
FRAGMENTS = [*CHARACTERS, "<|endoftext|>", "<|ENDOFTEXT|>", "the"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(str(path))


def assert_same_ids(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        t for t, a, b in zip(texts, ids.to_pylist(), expected, strict=True) if a != b
    ] == []
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
@settings(deadline=None, database=None, max_examples=200)
def test_edge_case_texts_match_reference(both, texts):
    assert_same_ids(both, texts)


def test_repeated_symbols_merge_left_to_right(both):
    assert_same_ids(
        both, [unit * n for unit in ("a", "ha", ".", " ", "\n") for n in range(40)]
    )


def test_sample_documents_match_reference(both, sample_dir):
    assert_same_ids(
        both, [row["text"] for row in read_parquet_rows(sample_dir, "documents")]
    )


def test_code_points_across_unicode_versions_match_reference(both):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    samples = [f"a{c}\u0323{c}1" for c in map(chr, code_points)]
    assert_same_ids(
        both, [" ".join(samples[n : n + 16]) for n in range(0, len(samples), 16)]
    )


def test_encodes_and_decodes_every_row(spark, both):
    tokenizer, reference = both
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        tokenizer,
        round_trip=True,
    )
    rows = bpe.decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), tokenizer
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == row.at_once == reference.decode(row.token_ids, False)
    assert bpe.encode(documents(spark, []), tokenizer).isEmpty()


def test_decode_skips_invalid_token_ids(spark, both):
    tokenizer, reference = both
    token_ids_df = table(
        spark, "token_ids array<int>", [([64, None, -1, 10**6, 127],), (None,), ([],)]
    )
    decoded = [row.decoded for row in bpe.decode(token_ids_df, tokenizer).collect()]
    assert decoded == [reference.decode([64, 127]), "", ""]


def test_rejects_unsupported_tokenizer_config():
    config_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    with pytest.raises(ValueError, match="not supported"):
        bpe.Tokenizer(json.loads(config_json) | {"normalizer": {"type": "Strip"}})
