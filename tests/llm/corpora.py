"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!... 123",
    "x",
    "ÉCOLE école İstanbul ΟΔΟΣ straße",
    "no\N{NO-BREAK SPACE}break 日本語 😀 nul\0byte e\N{COMBINING ACUTE ACCENT}",
    "again " * 30_000,
    "z" * 50_000,
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    id variant size vertex component count score shard slot secrets hits n_words item_ids decoded
    token_ids lang_pred suspect serial state part _0 _salt _rank0 _fields0 _screen0 _id0 a.b
""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    duplicate_row = (first_id - 1, "the very same row twice")
    extra_rows = [
        duplicate_row,
        duplicate_row,
        (first_id - 1, "another text"),
        (None, "a row without an id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *extra_rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def prose(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(vocab_size), k=num_words)
    )


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))


def read_parquet_rows(directory: str, name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()
