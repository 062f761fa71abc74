"""Every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is a landing directory. A query that writes tables does so in a new warehouse under
the session's shared directory, and returns what it wrote. Where a query's result can be expressed
in SQL, the equivalent SQL is in the same package; see ``fairdays.queries.sql``.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "history",
    "star",
    "profile",
    "travel",
    "touring",
    "quality",
    "streams",
    "models",
)


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions of each area's package), keyed by name."""
    queries = {}
    for area in AREAS:
        module = importlib.import_module(f"{__name__}.{area}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
