"""Command-line interface: ``python -m fairdays.llm <query> --data <dir> [--save-to <dir>]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fairdays.llm import queries
from fairdays.runtime import build_session

COMMANDS = (
    queries.benchmark_overlap,
    queries.token_round_trip,
    queries.page_texts,
    queries.document_likelihoods,
    queries.document_languages,
    queries.similar_documents,
    queries.document_shards,
    queries.document_secrets,
    queries.formatted_chats,
    queries.exact_copies,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query, and show or save its result."""
    parser = argparse.ArgumentParser(prog="fairdays.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the result as Parquet"
        )
    args = parser.parse_args(argv)
    result_df = args.query(spark or build_session(), args.data)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
