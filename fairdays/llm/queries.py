"""Queries that run each text operator on a directory of tables with production settings.

Queries return digests in place of long outputs, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from fairdays.llm import bpe, chat, sharding
from fairdays.llm.decontamination import find_contamination
from fairdays.llm.exact_duplicates import duplicate_groups
from fairdays.llm.html_extraction import extract_main_text, fit_content_model
from fairdays.llm.jaccard_join import JaccardJoin
from fairdays.llm.language_id import fit_language_tagger, identify_languages
from fairdays.llm.language_model import score_documents
from fairdays.llm.secret_scan import (
    SECRET_KINDS,
    RULES,
    TAGGED_KIND,
    find_secrets,
    fit_secret_tagger,
)

NUM_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_production_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def load_reference_sql(query: str) -> str:
    """Load the reference DuckDB SQL for a query. Only some queries have a file in ``sql``."""
    return (Path(__file__).parent / "sql" / f"{query}.sql").read_text(encoding="utf-8")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(documents, load_production_tokenizer(), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), trains=~_is_in_fold(2, of=7)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a tagger trained on the labels of 2/3 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    predictions = identify_languages(
        documents, fit_language_tagger(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with word-trigram Jaccard similarity >= 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    shard_after_resize = sharding.shard_for_key(col("doc_id"), NUM_SHARDS + 1)
    return sharding.assign_shards(records, "doc_id", NUM_SHARDS).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-rule secret counts, a digest of the rule matches, and all spans.

    A rule's span covers its whole match, so an assignment's span starts at the variable name.
    """
    documents = read_table(spark, data_dir, "documents")

    def build_spans_sql(secrets_expr: str) -> str:
        rank = f"array_position(array({', '.join(map(repr, SECRET_KINDS))}), s.kind) AS rank"
        span = "concat_ws(':', s.kind, s.match_start, s.end) AS span"
        sortable_spans = f"transform({secrets_expr}, s -> struct(s.match_start AS start, {rank}, {span}))"
        return f"array_join(sort_array({sortable_spans}).span, ',')"

    rule_matches = f"filter(secrets, s -> s.kind != '{TAGGED_KIND}')"
    return find_secrets(documents, fit_secret_tagger(documents)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{r.kind}'))) AS n_{r.kind}"
            for r in RULES
        ),
        f"sha2({build_spans_sql(rule_matches)}, 256) AS base_sha256",
        f"{build_spans_sql('secrets')} AS spans",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with loss spans."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and audit what can be parsed back from the output."""
    return chat.audit_conversations(chat.format_conversations(turns))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether a document hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
