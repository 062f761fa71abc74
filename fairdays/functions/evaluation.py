"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for use in ``withColumn`` so that downstream operators do not recompute it.

    Spark inlines a projected expression into the filters and lambdas that reference its column.
    It does not inline generator output, so this uses a generator that yields exactly one row.
    """
    return explode(array(expr))
