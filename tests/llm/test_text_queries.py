"""Check the text queries on the sample tables against independent reference implementations."""

from __future__ import annotations

import hashlib
import html
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tokenizers

from fairdays.llm import queries
from fairdays.llm.__main__ import main
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_parquet_rows
from tests.test_executor_loss import simulate_executor_loss


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return {row["doc_id"]: row for row in read_parquet_rows(sample_dir, "documents")}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "exact_copies", "similar_documents"]
)
def test_query_matches_reference_sql_after_executor_loss(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, sample_dir, queries.load_reference_sql(name))


def test_token_digests_match_reference_tokenizer(spark, sample_dir, corpus):
    tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    encodings = tokenizer.encode_batch([row["text"] for row in corpus.values()], False)
    expected = [
        (
            doc_id,
            len(e.ids),
            sha256(" ".join(map(str, e.ids))),
            sha256(tokenizer.decode(e.ids, False)),
        )
        for doc_id, e in zip(corpus, encodings, strict=True)
    ]
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, sample_dir)), expected
    )


def test_page_texts_extracts_article_text(spark, sample_dir):
    expected = []
    for page in read_parquet_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(collect_rows(queries.page_texts(spark, sample_dir)), expected)


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, corpus
):
    scores = (
        queries.document_likelihoods(spark, sample_dir).where("held_out").toPandas()
    )
    assert set(scores.doc_id) == {n for n in corpus if zlib.crc32(b"%d" % n) % 7 == 2}
    assert scores.score.sum() > scores.base_score.sum()


def test_language_detection_is_accurate_on_held_out_documents(
    spark, sample_dir, corpus
):
    held_out = queries.document_languages(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in corpus if zlib.crc32(b"%d" % n) % 3 == 1
    }
    num_correct = sum(row.lang_pred == corpus[row.doc_id]["lang"] for row in held_out)
    assert num_correct > 0.98 * len(held_out)


def test_adding_shard_moves_documents_only_to_new_shard(spark, sample_dir, corpus):
    rows = queries.document_shards(spark, sample_dir).collect()
    sizes = Counter(row.shard for row in rows)
    assert {(r.shard, r.slot) for r in rows} == {
        (s, n) for s in range(16) for n in range(sizes[s])
    }
    assert 0 < sum(row.grown_shard == 16 for row in rows) < len(corpus) / 10
    for row in rows:
        text_bytes = corpus[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row.grown_shard in (row.shard, 16)


def test_reports_spans_only_for_documents_with_secrets(spark, sample_dir, corpus):
    for row in queries.document_secrets(spark, sample_dir).collect():
        text, spans = corpus[row.doc_id]["text"], row.spans.split(",")
        assert row.n_hex == len(re.findall("[0-9a-f]{24,}", text))
        assert row.base_sha256 == sha256(
            ",".join(s for s in spans if not s.startswith("tagged"))
        )
        assert bool(row.spans) == bool(row.n_assign + row.n_access + row.n_hex)


def test_secret_span_covers_full_regex_match(spark, tmp_path):
    # These credentials are made up for the test.
    fragments = [
        *(
            "password",
            "PassWD",
            "SECRET",
            "toKen",
            "api_key",
            "APIKEY",
            "to\N{KELVIN SIGN}en",
        ),
        *(
            "=",
            "=",
            ":",
            " = ",
            '": "',
            "'",
            " ",
            "\t",
            "\n",
            "\0",
            "é😀",
            "İ",
            "abc",
            "x+/_.-",
        ),
        *("AKIA", "AKIA" + "Z" * 15, "Z", "0123456789ab", "f" * 23, "F" * 24),
    ]
    random_texts = (
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(1000)
    )
    texts = [f'é token = "{"ab" * 12}"', *EDGE_CASE_TEXTS, *random_texts]
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())

    assert rows[0].base_sha256 == sha256("assign:2:35,hex:11:35")
    for row, text in zip(rows, texts, strict=True):
        matches = sorted(
            (match.start(), kind, match.end())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        spans = [f"{kind}:{start}:{end}" for start, kind, end in matches]
        counts = Counter(kind for _, kind, _ in matches)
        assert [row[f"n_{kind}"] for kind in rules] == [counts[kind] for kind in rules]
        assert row.base_sha256 == sha256(",".join(spans))
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(rules))
        ] == spans


def test_cli_saves_query_result(spark, sample_dir, tmp_path):
    main(
        ["formatted_chats", "--data", sample_dir, "--save-to", str(tmp_path / "chats")],
        spark,
    )
    saved_ids = {
        row.conv_id for row in spark.read.parquet(str(tmp_path / "chats")).collect()
    }
    assert saved_ids == {
        row["conv_id"] for row in read_parquet_rows(sample_dir, "conversations")
    }
