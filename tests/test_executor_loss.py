"""Check that queries using sampled range boundaries or truncated lineage survive executor loss."""

from __future__ import annotations

import pytest

from fairdays.queries import profile, quality, touring, travel
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        travel.recommended_days,
        profile.city_temperature_series,
        quality.history_revisions,
        touring.nearby_alternatives,
    ],
)
def test_result_is_unchanged_after_executor_loss(spread_spark, awkward_dir, query):
    result_df = query(spread_spark, awkward_dir)
    expected = result_df.collect()
    simulate_executor_loss(spread_spark)
    assert expected
    assert_same_rows(result_df.collect(), expected)
