"""Impute the archive's condition label from a day's measures."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from fairdays.functions.times import timestamp_literal
from fairdays.functions.units import is_daily
from fairdays.operators.dedup import keep_last
from fairdays.operators.joins import lookup
from fairdays.operators.scoring import clean_observations, named
from fairdays.operators.statistics import most_frequent
from fairdays.runtime import staged
from fairdays.schemas import HISTORY_KEY

# Measures binned to the resolution a label depends on; trace rain is binned apart from no rain.
FEATURES = {
    "temp": "ceil(avg_temp)",
    "swing": "rint(max_temp - min_temp)",
    "damp": "rint(humidity / 3)",
    "rain": "ceil(2 * log1p(precipitation))",
    "sight": "ceil(visibility)",
}

# Grouping sets that define the cells: up to two features, the three moisture features, and all.
_FEATURE_SUBSETS = [
    *(subset for size in range(3) for subset in combinations(FEATURES, size)),
    ("damp", "rain", "sight"),
    tuple(FEATURES),
]

# A cell's confidence is the Wilson lower bound on its top label's share, at this z-score.
_WILSON_Z = 3


def impute_conditions(raw_df: DataFrame, train_before: date) -> DataFrame:
    """Predict labels for unlabelled archive days and, as a holdout, days from ``train_before`` on.

    Labelled days before that date are counted per label in cells of varying granularity. Each day
    gets the most frequent label of whichever of its cells has the highest Wilson lower bound on
    that label's share. Any number of labels is supported. Null is treated as a feature value.
    """
    archive_df = keep_last(
        named(clean_observations(raw_df)).filter(~is_daily()), HISTORY_KEY, ["row_id"]
    )
    features = (f"double({sql}) + 0 AS {name}" for name, sql in FEATURES.items())
    days_df = archive_df.selectExpr(*HISTORY_KEY, "conditions AS actual", *features)
    is_training = isnotnull("actual") & (
        col("observed_at") < timestamp_literal(train_before)
    )
    label = when(is_training, col("actual")).alias("label")

    with staged(days_df.groupBy(label, *FEATURES).count()) as counts_df:
        cell_labels_df = (
            _explode_to_cells(counts_df.filter("label IS NOT NULL"))
            .groupBy("cell", "label")
            .agg(F.sum("count").alias("days"))
            .groupBy("cell")
            .agg(
                most_frequent("label", "days").alias("predicted"),
                _wilson_lower_bound().alias("trust"),
            )
        )
        unlabelled_df = _explode_to_cells(counts_df.filter("label IS NULL"))
        best_label = F.max(struct("trust", "predicted"))["predicted"].alias("predicted")
        predictions_df = (
            lookup(unlabelled_df, cell_labels_df, ["cell"], list(FEATURES))
            .groupBy(*FEATURES)
            .agg(best_label)
        )
        labelled_df = lookup(
            days_df.filter(~is_training),
            predictions_df,
            list(FEATURES),
            HISTORY_KEY,
            "left",
        )
    return labelled_df.select(*HISTORY_KEY, "actual", "predicted")


def _explode_to_cells(df: DataFrame) -> DataFrame:
    """Explode each row into one row per feature subset, with a hashed ``cell`` key."""
    cell_hashes = (
        xxhash64(
            lit(subset_id), *(coalesce(name, lit(float("inf"))) for name in subset)
        )
        for subset_id, subset in enumerate(_FEATURE_SUBSETS)
    )
    return df.withColumn("cell", explode(array(*cell_hashes)))


def _wilson_lower_bound() -> Column:
    top_count, total = F.max("days"), F.sum("days")
    margin = _WILSON_Z * sqrt(top_count * (1 - top_count / total) + _WILSON_Z**2 / 4)
    return (top_count + _WILSON_Z**2 / 2 - margin) / (total + _WILSON_Z**2)
