"""Unsupervised anomaly detection for weather readings.

Each measure is first standardised against the baseline for its city, season and feed. One
correlation matrix is estimated from all standardised rows, and each row is scored by its
Mahalanobis distance. This also catches values that are plausible individually but inconsistent
together, such as a mean above its maximum.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    month,
    percentile_approx,
    struct,
)

from fairdays.functions.evaluation import evaluate_once
from fairdays.functions.times import season_of
from fairdays.functions.units import is_daily
from fairdays.operators.dedup import keep_last
from fairdays.operators.joins import null_safe_join, lookup
from fairdays.operators.scoring import clean_observations
from fairdays.runtime import checkpoint, stage
from fairdays.schemas import HISTORY_KEY, MEASURES

# Each signal's SQL expression and its minimum spread, which applies to low-variance groups.
SIGNALS = {
    "temperature": ("avg_temp", 1.5),
    "rise_to_max": ("max_temp - avg_temp", 0.8),
    "drop_to_min": ("avg_temp - min_temp", 0.8),
    "dampness": ("double(humidity)", 5.0),
    "rain": ("cbrt(precipitation)", 1.0),
    "wind": ("cbrt(wind_speed)", 0.2),
    "sight": ("visibility", 3.0),
}

_GROUP_COLUMNS = ("season", "daily")

# The interdecile range of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Z-scores are clipped to this magnitude during fitting so that outliers do not distort the model.
_TRIM_THRESHOLD = 3.0
# Added to the diagonal to keep the matrix invertible when signals are collinear.
_RIDGE_PENALTY = 0.05


def score_readings(
    raw_df: DataFrame, threshold: float = 7.0, min_rows: int = 20
) -> DataFrame:
    """Return every dated row with its ``anomaly_score``, ``oddest_signal`` and ``suspect`` flag.

    A city with fewer than ``min_rows`` values in a season falls back to the global baseline.
    Duplicate deliveries are all scored, but are deduplicated for fitting.
    """
    group_cols = {"season": season_of(month("observed_at")), "daily": is_daily()}
    signal_cols = {name: expr(sql) for name, (sql, _) in SIGNALS.items()}
    readings_df = clean_observations(raw_df).withColumns({**group_cols, **signal_cols})
    deduplicated_df = keep_last(readings_df, [*HISTORY_KEY, "daily"], ["row_id"])
    training_df = stage(
        deduplicated_df.select("row_id", "city", *_GROUP_COLUMNS, *SIGNALS)
    )
    city_baselines_df = checkpoint(_compute_city_baselines(training_df))
    global_baselines_df = checkpoint(_compute_global_baselines(city_baselines_df))
    valid_baselines_df = city_baselines_df.filter(
        isnotnull("city") & (col("rows") >= min_rows)
    ).drop("rows")

    def standardise(df: DataFrame) -> DataFrame:
        city_joined_df = lookup(
            df, valid_baselines_df, ["city", *_GROUP_COLUMNS], ["row_id"], "left"
        )
        # Safe to broadcast: at most eight rows (four seasons by two feeds).
        joined_df = null_safe_join(
            city_joined_df, broadcast(global_baselines_df), _GROUP_COLUMNS, "left"
        )
        return joined_df.withColumns(
            {name: expr(_robust_zscore_sql(name)) for name in SIGNALS}
        )

    score = expr(_mahalanobis_sql(_compute_correlations(standardise(training_df))))
    magnitudes = (
        struct(F.abs(name).alias("size"), lit(name).alias("name")) for name in SIGNALS
    )
    scored_df = standardise(readings_df).withColumn(
        "anomaly_score", evaluate_once(score)
    )
    return scored_df.select(
        "row_id",
        "run_date",
        *HISTORY_KEY,
        "season",
        *MEASURES.names,
        "anomaly_score",
        greatest(*magnitudes)["name"].alias("oddest_signal"),
        (col("anomaly_score") > threshold).alias("suspect"),
    )


def _compute_city_baselines(df: DataFrame) -> DataFrame:
    """Compute each signal's median and spread, using the interdecile range to resist outliers."""
    aggregations = []
    for name, (_, min_spread) in SIGNALS.items():
        deciles = percentile_approx(name, [0.1, 0.5, 0.9], 200)
        spread = greatest(
            (deciles[2] - deciles[0]) / _INTERDECILE_RANGE_SIGMAS, lit(min_spread)
        )
        aggregations += [
            deciles[1].alias(f"{name}_centre"),
            spread.alias(f"{name}_spread"),
        ]
    return df.groupBy("city", *_GROUP_COLUMNS).agg(
        count("*").alias("rows"), *aggregations
    )


def _compute_global_baselines(city_baselines_df: DataFrame) -> DataFrame:
    """Compute fallback baselines for unknown cities; the spread includes between-city variance."""
    templates = (
        "percentile_approx({0}_centre, 0.5D) AS any_{0}_centre",
        "sqrt(avg(pow({0}_spread, 2)) + var_pop({0}_centre)) AS any_{0}_spread",
    )
    aggregations = (
        expr(template.format(name)) for name in SIGNALS for template in templates
    )
    return city_baselines_df.groupBy(*_GROUP_COLUMNS).agg(*aggregations)


def _robust_zscore_sql(name: str) -> str:
    """Return SQL for a signal's robust z-score, which is 0 for missing values."""
    centre, spread = (
        f"coalesce({name}_{stat}, any_{name}_{stat})" for stat in ("centre", "spread")
    )
    return f"coalesce(({name} - {centre}) / {spread}, 0D)"


def _compute_correlations(zscores_df: DataFrame) -> np.ndarray:
    """Compute the median-centred correlation matrix with a single global aggregation."""
    clipped = (
        f"greatest(least({name}, {_TRIM_THRESHOLD}D), -{_TRIM_THRESHOLD}D) AS {name}"
        for name in SIGNALS
    )
    sums = (
        f"zeroifnull(sum({a} * {b}))"
        for a, b in combinations_with_replacement(SIGNALS, 2)
    )
    products = np.zeros((len(SIGNALS), len(SIGNALS)))
    products[np.triu_indices_from(products)] = (
        zscores_df.selectExpr(*clipped).selectExpr(*sums).first()
    )
    norms = np.sqrt(np.maximum(products.diagonal(), 1.0))
    upper = np.triu(products / np.outer(norms, norms), 1)
    return upper + upper.T + np.eye(len(SIGNALS)) * (1 + _RIDGE_PENALTY)


def _mahalanobis_sql(correlations: np.ndarray) -> str:
    """Return SQL for the Mahalanobis distance, i.e. the Euclidean norm of the whitened signals."""
    whitening = np.linalg.inv(np.linalg.cholesky(correlations)).tolist()
    components = (
        " + ".join(
            f"{w!r}D * {name}" for w, name in zip(row, SIGNALS, strict=True) if w
        )
        for row in whitening
    )
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
