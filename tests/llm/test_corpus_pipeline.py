"""Tests for the corpus pipeline, using a synthetic corpus with cases targeting each stage."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fairdays.llm.queries import read_table
from fairdays.runtime import stage
from tests.llm.corpora import read_parquet_rows, with_conflicting_columns


@pytest.fixture(scope="module")
def planted_dir(sample_dir, tmp_path_factory):
    english_rows = [
        row for row in read_parquet_rows(sample_dir, "documents") if row["lang"] == "en"
    ]
    words = list(
        dict.fromkeys(
            w for row in english_rows for w in row["text"].split() if w.isalpha()
        )
    )
    clean_texts = [" ".join(words[200 * n : 200 * (n + 1)]) for n in range(7)]
    benchmark_text = read_parquet_rows(sample_dir, "benchmark")[0]["text"]
    texts = {
        1: clean_texts[1],
        2: None,
        3: "12 345",
        4: clean_texts[2].upper(),
        5: clean_texts[2],
        6: clean_texts[3],
        7: f"{clean_texts[3]} and so on",
        8: f"{clean_texts[4]} {benchmark_text} {clean_texts[5]}",
        9: benchmark_text,
        None: clean_texts[6],
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if doc_id else None,
            "n_chars": len(text or ""),
        }
        for doc_id, text in [*texts.items(), (1, clean_texts[1])]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), corpus_dir / "documents.parquet")
    shutil.copy(f"{sample_dir}/benchmark.parquet", corpus_dir)
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, planted_dir):
    docs_df = with_conflicting_columns(read_table(spark, planted_dir, "documents"))
    removed_ids = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, planted_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_rows = (
            docs_df.select("doc_id").exceptAll(output_df.select("doc_id")).collect()
        )
        removed_ids.append(sorted(row.doc_id for row in removed_rows))
        docs_df = output_df
    assert removed_ids == [[2, 3], [1, 4], [7], [9]]
    [decontaminated] = docs_df.filter("doc_id = 8").collect()
    assert (
        decontaminated.n_chars == len(decontaminated.text)
        and sum(map(str.isalpha, decontaminated.text.split())) == 400
    )


def test_run_returns_tokens_for_retained_documents(spark, planted_dir):
    rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 5, 6, 8]
    assert all(row.n_tokens == len(row.token_ids) >= 200 for row in rows)


def test_all_stages_handle_empty_input(spark, planted_dir):
    empty_df = stage(read_table(spark, planted_dir, "documents").limit(0))
    assert all(
        transform(spark, empty_df, planted_dir).isEmpty()
        for _, transform in corpus_pipeline.STAGES
    )
