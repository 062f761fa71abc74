"""From raw documents to token ids: filter by language, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
processes the full output of the previous stage. All but the last preserve their input columns,
including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, sha2, size, when

from fairdays.llm import bpe
from fairdays.llm.common.columns import unique_column_name
from fairdays.llm.common.shelf import open_shelf
from fairdays.llm.decontamination import remove_contamination
from fairdays.llm.exact_duplicates import drop_exact_duplicates
from fairdays.llm.jaccard_join import JaccardJoin
from fairdays.llm.language_id import fit_language_tagger, filter_by_language
from fairdays.llm.queries import load_production_tokenizer, read_table
from fairdays.runtime import build_session, stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their words in one of the languages learned from ``lang``.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are still classified.
    """
    return filter_by_language(docs, fit_language_tagger(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the smallest id.

    Null texts and texts without words never match.
    """
    return JaccardJoin(width=5, threshold=0.8).drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that were more than 20% contaminated.

    ``n_chars`` is recomputed for modified texts. Null and uncontaminated texts are unchanged.
    """
    original_bytes_col = unique_column_name(docs, "bytes")
    sized_df = docs.withColumn(original_bytes_col, octet_length("text"))
    cleaned_df = remove_contamination(sized_df, read_table(spark, sf_dir, "benchmark"))
    n_chars = when(octet_length("text") != col(original_bytes_col), length("text"))
    return cleaned_df.withColumn("n_chars", n_chars.otherwise(col("n_chars"))).drop(
        original_bytes_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded tokens.

    A null text has no tokens.
    """
    encoded_df = bpe.encode(docs, load_production_tokenizer(), round_trip=True)
    n_tokens = size("token_ids").cast("long")
    digest = sha2("decoded", 256)
    summary_cols = {"n_tokens": n_tokens, "decoded_sha256": digest}
    return encoded_df.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet between stages."""
    *filter_stages, (_, final_stage_fn) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    stale_checkpoints = []
    with open_shelf(spark) as checkpoint_store:
        for _, stage_fn in filter_stages:
            docs = checkpoint_store.store(stage_fn(spark, docs, sf_dir))
            checkpoint_store.drop(*stale_checkpoints)
            stale_checkpoints = [docs]
        return stage(final_stage_fn(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--save-to", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.save_to)
