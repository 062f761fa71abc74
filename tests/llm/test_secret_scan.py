"""Tests for the secret detection rules and tagger. All credentials are fake and grant no access."""

from __future__ import annotations

import base64
import random
import textwrap

import pyarrow as pa
import pytest

from fairdays.llm.queries import read_table
from fairdays.llm.secret_examples import generate_secret_examples
from fairdays.llm.secret_scan import find_secrets, fit_secret_tagger, redact_secrets
from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

HEX_TOKEN = "0123456789abcdef01234567"
HIGH_ENTROPY_TOKEN = "q7Lm2XvB9tRk4ZpW8cNd3HyF6sJa1GuE5oTi"


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return fit_secret_tagger(read_table(spark, sample_dir, "documents"))


def secrets_in(spark, tagger, texts):
    rows = (
        find_secrets(documents(spark, enumerate(texts)), tagger)
        .orderBy("doc_id")
        .collect()
    )
    return [[(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in rows]


def test_rules_match_leftmost_then_discard_short_matches(spark, tagger):
    cases = {
        f'é😀 API_KEY" : "{HEX_TOKEN}"': [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
        f"{HEX_TOKEN[:-1]} AKIA{'Z' * 15} token=abcde": [],
        f"xAKIA{'Z' * 16}!": [("access", f"AKIA{'Z' * 16}")],
        "secret=token = abcdefgh": [],
        "passwd:token=abcdefgh": [("assign", "token=abcdefgh")],
        "to\N{KELVIN SIGN}en=abcdefgh ſecret=abcdefgh token\t=abcdefgh": [],
    }
    actual = secrets_in(spark, tagger, cases)
    assert [[s for s in secrets if s[0] != "tagged"] for secrets in actual] == list(
        cases.values()
    )


def test_tagger_detects_secrets_missed_by_rules_without_false_positives(spark, tagger):
    cases = {
        f"Clone it with ghp_{HIGH_ENTROPY_TOKEN} and push.": [
            f"ghp_{HIGH_ENTROPY_TOKEN}"
        ],
        "Her password is Tr0ub4dor77 until Monday.": ["Tr0ub4dor77"],
        "dsn: postgres://admin:k8Vw2mQz7x@db.example.com/shop": ["k8Vw2mQz7x"],
        f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}\nAccept: text/plain": [
            HIGH_ENTROPY_TOKEN
        ],
        "Write to ana.42@mail8.example.com or call +1 (202) 555-0199 from 10.20.30.40.": [],
        "Order 4041894974608795 ships under CC BY-NC 4.0. Forgot your password? Ask us.": [],
        "password = os.environ[DB_PASSWORD]\nretries = 12": [],
    }
    actual = secrets_in(spark, tagger, cases)
    assert [
        [text for kind, text in secrets if kind == "tagged"] for secrets in actual
    ] == [*cases.values()]


def test_span_precision_and_recall_on_held_out_secrets(spark, tagger):
    examples = list(generate_secret_examples([], 600, seed=77))
    rows = ((n, example.text, example.path) for n, example in enumerate(examples))
    files_df = table(spark, "n int, text string, path string", rows)
    expected_spans = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    predicted_spans = {
        (row.n, secret.start, secret.end)
        for row in find_secrets(files_df, tagger, path="path").collect()
        for secret in row.secrets
        if secret.kind == "tagged"
    }
    assert len(predicted_spans & expected_spans) > 0.93 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_private_keys_are_fully_redacted(spark, tagger):
    def make_pem_message(lines):
        header, footer = (
            f"-----{label} RSA PRIVATE KEY-----" for label in ("BEGIN", "END")
        )
        return "\n".join(["Voilà, as promised:", header, *lines, footer, "Regards"])

    bodies = (
        base64.b64encode(random.Random(n).randbytes(600 + n)).decode()
        for n in range(48)
    )
    keys = [textwrap.wrap(body, 64) for body in bodies]
    redacted_df = redact_secrets(
        documents(spark, enumerate(map(make_pem_message, keys))), tagger, mask="*"
    )
    assert_same_rows(
        collect_rows(redacted_df),
        enumerate(make_pem_message("*" * len(lines)) for lines in keys),
    )


def test_truncated_key_does_not_extend_into_next_document(tagger):
    texts = pa.array(
        [f"-----BEGIN PRIVATE KEY-----\n{HIGH_ENTROPY_TOKEN * 2}\n", "Regards\n"]
    )
    text_indices, _, _ = tagger.spans(texts, pa.nulls(2, pa.string()))
    assert list(text_indices) == [0]


def test_learns_new_secret_format_from_labelled_texts(spark):
    texts = [f"{'gate ' * (n % 4)}~{n * 7919 + 10**5}~ opens" for n in range(80)]
    rows = [
        (t, None, [{"start": t.index("~") + 1, "end": t.rindex("~")}]) for t in texts
    ]
    schema = "text string, path string, spans array<struct<start: int, end: int>>"
    labelled_df = table(spark, schema, rows)
    custom_tagger = fit_secret_tagger(documents(spark, []), labelled_df, examples=100)
    assert secrets_in(spark, custom_tagger, ["door ~424242~ shuts"]) == [
        [("tagged", "424242")]
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark, tagger):
    corpus_df = with_conflicting_columns(
        documents(
            spark,
            [(1, f'{HEX_TOKEN} é token = "{HEX_TOKEN}".'), *make_edge_case_rows()],
        )
    )
    redacted_df = redact_secrets(corpus_df, tagger)
    assert redacted_df.dtypes == corpus_df.dtypes
    expected = [(1, '[SECRET] é token = "[SECRET]".'), *make_edge_case_rows()]
    assert_same_rows((row[:2] for row in collect_rows(redacted_df)), expected)
    assert find_secrets(corpus_df, tagger).filter("size(secrets) = 0").count() == len(
        make_edge_case_rows()
    )
    assert find_secrets(documents(spark, []), tagger).isEmpty()
