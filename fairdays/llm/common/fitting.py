"""Utilities for fitting small models: bounded sampling, feature hashing and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from fairdays.llm.common.arrays import mixed

NUM_FEATURE_SLOTS = 1 << 16

_OVERSAMPLING_FACTOR = 2
_LBFGS_HISTORY_SIZE = 6


def sample_rows(
    df: DataFrame, sample_size: int, stratum: str | None = None, max_strata: int = 1
) -> list[Row]:
    """Collect up to ``sample_size`` distinct rows, per value of the non-null ``stratum`` if given.

    The rows with the lowest hashes are selected, so the sample is independent of partitioning and
    duplicates. A first pass estimates a hash threshold, and only rows below it are shuffled.
    """
    columns = df.columns
    stratum_key = col(stratum) if stratum else lit("")
    uniform_hash = shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
    hashed_df = df.withColumns({"_stratum": stratum_key, "_draw": uniform_hash})
    stratum_counts = (
        hashed_df.groupBy("_stratum")
        .agg(approx_count_distinct("_draw"))
        .take(max_strata + 1)
    )
    if len(stratum_counts) > max_strata:
        raise ValueError(f"{stratum} has more than {max_strata} values")
    if not stratum_counts:
        return []

    fractions = [
        (name, _OVERSAMPLING_FACTOR * (sample_size + 10) / max(count, 1))
        for name, count in stratum_counts
    ]
    threshold = create_map(*(lit(value) for pair in fractions for value in pair))[
        col("_stratum")
    ]
    rank = row_number().over(Window.partitionBy("_stratum").orderBy("_draw"))
    ranked_df = (
        hashed_df.filter(col("_draw") < threshold).distinct().withColumn("_rank", rank)
    )
    sampled_rows = (
        ranked_df.filter(col("_rank") <= sample_size)
        .select("_draw", struct(*columns))
        .collect()
    )
    return [row for _, row in sorted(sampled_rows, key=lambda pair: pair[0])]


def sample_excerpt(text: Column, length: int) -> Column:
    """Return a substring of up to ``length`` characters at an offset derived from the text's hash."""
    num_offsets = greatest(F.length(text) - length + 1, lit(1))
    return substring(text, (pmod(xxhash64(text), num_offsets) + 1).cast("int"), length)


def hash_features(template_id: int, *values: np.ndarray) -> np.ndarray:
    """Hash each combination of values to a feature slot for the given feature template."""
    return (mixed(*values, template_id + 1) & np.uint64(NUM_FEATURE_SLOTS - 1)).astype(
        np.int32
    )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    ridge: float,
    iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` (loss, gradient) plus an L2 penalty with L-BFGS, starting from zero."""

    def penalised_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(params)
        return loss + ridge / 2 * params @ params, gradient + ridge * params

    params = np.zeros(num_params)
    loss, gradient = penalised_objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-6:
            break
        step = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = penalised_objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        params, loss, gradient = params + step, new_loss, new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - (gradient_delta @ direction) / (step @ gradient_delta)
        ) * step
    return direction
