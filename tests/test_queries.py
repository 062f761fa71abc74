"""Test that every query with a SQL equivalent returns the same result as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from fairdays.queries import catalog
from fairdays.queries.sql import load_equivalent_sql
from tests.comparison import assert_matches_sql

QUERIES, SQL = catalog(), load_equivalent_sql()


@pytest.fixture(scope="module")
def comparisons(
    request, spark, spread_spark, sample_dir, awkward_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""
    setups = {"sample": (spark, sample_dir), "awkward": (spread_spark, awkward_dir)}

    def compare(query_name: str, dataset: str) -> None:
        session, data_dir = setups[dataset]
        assert_matches_sql(
            QUERIES[query_name](session, data_dir), data_dir, SQL[query_name]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in docs] == []
