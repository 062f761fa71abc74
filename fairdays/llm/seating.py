"""Sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Conditioned on all other variables, the ``c`` customers of a dish occupy ``t`` tables with
probability proportional to ``S(c, t) * weight ** t``, where ``S`` is the generalised Stirling number
for the discount: the sum over all seating arrangements (Teh, 2006; Buntine and Hutter, 2010).
Predictions depend on the arrangement only through ``t``, so sampling it reseats all of the dish's
customers at once.
"""

from __future__ import annotations

import numpy as np

from fairdays.llm.common.arrays import stable_argsort

MAX_EXACT_CUSTOMERS = 128


def sample_table_counts(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish.

    Sampling is exact up to ``MAX_EXACT_CUSTOMERS`` customers. Stirling numbers take quadratic time,
    so larger counts use a binomial approximation with the saddle-point mean and variance.
    """
    tables = np.minimum(customers, 1)
    order = stable_argsort(customers)
    bounds = np.searchsorted(customers[order], np.arange(MAX_EXACT_CUSTOMERS + 2))
    log_stirling = np.zeros(1)
    for count in range(2, min(customers.max(initial=0), MAX_EXACT_CUSTOMERS) + 1):
        log_existing_table = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.concatenate(
            [
                log_existing_table[:1],
                np.logaddexp(log_existing_table[1:], log_stirling[:-1]),
                [0],
            ]
        )
        if len(dishes := order[bounds[count] : bounds[count + 1]]):
            logits = (
                log_stirling[:, None] + np.arange(count)[:, None] * log_weights[dishes]
            )
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cumulative < cumulative[-1] * rng.random(len(dishes))
            ).sum(axis=0)

    if len(dishes := order[bounds[-1] :]):
        extra_customers = customers[dishes] - 1
        mean, variance = _extra_table_moments(
            extra_customers, np.exp(log_weights[dishes]), discount
        )
        success_prob = np.maximum(1 - variance / mean, 1e-6)
        trials = np.maximum(np.rint(mean / success_prob), np.ceil(mean)).astype(
            np.int64
        )
        tables[dishes] += np.minimum(
            rng.binomial(trials, mean / trials), extra_customers
        )
    return tables


def _extra_table_moments(
    extra_customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and variance of the number of tables opened after the first customer.

    Both are derivatives of the log normaliser with respect to the log weight. The term that comes
    from the curvature at the saddle point is differentiated numerically, by central differences.
    """
    step = 0.1
    weights = np.outer(np.exp([-step, 0, step]), weights)

    def customers_at_other_tables(odds: np.ndarray) -> np.ndarray:
        return weights * odds * (1 + odds) ** -discount

    # Bisect for the saddle point, where customers at the first and other tables sum to the total.
    low = -60.0
    high = np.log(extra_customers / (1 - discount))
    for _ in range(32):
        middle = (low + high) / 2
        odds = np.exp(middle)
        exceeds_total = (1 - discount) * odds + customers_at_other_tables(
            odds
        ) > extra_customers
        low = np.where(exceeds_total, low, middle)
        high = np.where(exceeds_total, middle, high)

    curvature = (1 - discount) * odds * (1 + odds) + customers_at_other_tables(odds) * (
        1 + (1 - discount) * odds
    )
    mean = -weights / discount * np.expm1(-discount * np.log1p(odds))
    variance = mean - customers_at_other_tables(odds) ** 2 / curvature
    term_below, term_centre, term_above = -np.log(curvature) / 2
    corrected_mean = np.maximum(
        mean[1] + (term_above - term_below) / (2 * step), mean[1]
    )
    return (
        corrected_mean,
        variance[1] + (term_above - 2 * term_centre + term_below) / step**2,
    )
