"""Least-squares change point detection for a seasonal daily series. Runs inside Spark tasks."""

from __future__ import annotations

import numpy as np

_DAYS_PER_YEAR = 365.25
_TRIM_DEVIATIONS = 4.0
_EPSILON = 1e-9
_SHRINKAGE = 0.1
_NEWTON_ITERATIONS = 15

# A step's strength is underestimated while other steps are missing from the fit, so candidates
# are accepted at this fraction of the final threshold.
_CANDIDATE_THRESHOLD_RATIO = 1 / 3


def detect_change_points(
    day: np.ndarray,
    value: np.ndarray,
    min_days: int,
    min_strength: float,
    forced_index: int = 0,
    min_duration: int = 0,
) -> list[tuple[int, float, float]]:
    """Return the ``(index, size, strength)`` of each step change, in chronological order.

    Steps are chosen by forward selection followed by backward elimination. They are fitted
    jointly with the seasonal terms to avoid confounding the two. Strength is a t statistic,
    corrected for day-to-day autocorrelation.

    A step at ``forced_index`` is estimated regardless of strength, provided it has ``min_days``
    values on each side. Any other step must also be at least ``min_duration`` values away from
    neighbouring steps and from both ends of the series.
    """
    if len(day) < 2 * min_days:
        return []
    seasonal_terms = _seasonal_terms(day)
    forced_starts = (
        [forced_index] if min_days <= forced_index <= len(day) - min_days else []
    )
    fit = _SeasonalStepFit(seasonal_terms, value, forced_starts)
    while (start := fit.best_new_start(max(min_days, min_duration))) is not None:
        candidate_fit = _SeasonalStepFit(seasonal_terms, value, [*fit.starts, start])
        if candidate_fit.strengths[-1] < min_strength * _CANDIDATE_THRESHOLD_RATIO:
            break
        fit = candidate_fit
    while (strengths := fit.strengths[len(forced_starts) :]).min(
        initial=np.inf
    ) < min_strength:
        fit = _SeasonalStepFit(
            seasonal_terms,
            value,
            np.delete(fit.starts, len(forced_starts) + strengths.argmin()).tolist(),
        )
    return sorted(
        zip(fit.starts, fit.sizes.tolist(), fit.strengths.tolist(), strict=True)
    )


def estimate_log_mean_ratios(
    day: np.ndarray, amount: np.ndarray, starts: list[int]
) -> np.ndarray:
    """Estimate the log scale factor of each step, for amounts that are often zero.

    Fits a Poisson regression on the seasonal and step terms, with a small ridge penalty to keep
    the coefficients finite.
    """
    index = np.arange(len(day))
    terms = np.vstack([_seasonal_terms(day), *(index >= start for start in starts)])
    normalised = amount / (amount.mean() + _EPSILON)
    coefficients = np.zeros(len(terms))
    for _ in range(_NEWTON_ITERATIONS):
        expected = np.exp(coefficients @ terms)
        gradient = terms @ (normalised - expected) - _SHRINKAGE * coefficients
        hessian = (terms * expected) @ terms.T + _SHRINKAGE * np.eye(len(terms))
        update = np.linalg.solve(hessian, gradient)
        coefficients += update / max(np.abs(update).max(), 1)
    return coefficients[len(terms) - len(starts) :]


def _seasonal_terms(day: np.ndarray) -> np.ndarray:
    """Return an intercept and annual harmonic, plus a semi-annual one given a full year of data."""
    years = (day - day[0]) / _DAYS_PER_YEAR
    angles = 2 * np.pi * np.outer([1, 2] if years[-1] >= 1 else [1], years)
    return np.vstack([np.ones_like(years), np.cos(angles), np.sin(angles)])


class _SeasonalStepFit:
    """A least-squares fit of seasonal terms and step functions beginning at indexes ``starts``."""

    def __init__(
        self, seasonal_terms: np.ndarray, value: np.ndarray, starts: list[int]
    ):
        self.starts = starts
        self.index = np.arange(len(value))
        self.terms = np.vstack(
            [seasonal_terms, *(self.index >= start for start in starts)]
        )
        gram = self.terms @ self.terms.T
        self.inverse = np.linalg.inv(gram + _EPSILON * np.eye(len(gram)))

        # Clip isolated outliers, then refit.
        expected = self._coefficients(value) @ self.terms
        max_deviation = _TRIM_DEVIATIONS * np.std(value - expected)
        clipped = np.clip(value, expected - max_deviation, expected + max_deviation)
        coefficients = self._coefficients(clipped)
        self.residual = clipped - coefficients @ self.terms

        rss = self.residual @ self.residual + _EPSILON
        autocorr = min(max(self.residual[1:] @ self.residual[:-1] / rss, 0.0), 0.95)
        noise_var = (
            rss / max(len(value) - len(gram), 1) * (1 + autocorr) / (1 - autocorr)
        )
        std_errors = np.sqrt(noise_var * self.inverse.diagonal() + _EPSILON)
        self.sizes = coefficients[len(seasonal_terms) :]
        self.strengths = np.abs(self.sizes) / std_errors[len(seasonal_terms) :]

    def has_room(self, indexes: np.ndarray, min_days: int) -> np.ndarray:
        """Return whether each index is at least ``min_days`` from every step and both ends."""
        boundaries = np.array([0, len(self.index), *self.starts])
        return np.abs(indexes - boundaries[:, None]).min(axis=0) >= min_days

    def best_new_start(self, min_days: int) -> int | None:
        """Return the index where a new step most reduces the squared error, or None if none fits.

        All indexes are evaluated at once, since a dot product with a step is a suffix sum.
        """
        is_eligible = self.has_room(self.index, min_days)
        dot_products = _suffix_sums(self.terms)
        orthogonal_ss = (
            len(self.index)
            - self.index
            - (dot_products * (self.inverse @ dot_products)).sum(axis=0)
        )
        gain = _suffix_sums(self.residual) ** 2 / np.maximum(orthogonal_ss, _EPSILON)
        return (
            int(np.where(is_eligible, gain, -1).argmax()) if is_eligible.any() else None
        )

    def _coefficients(self, value: np.ndarray) -> np.ndarray:
        return self.inverse @ (self.terms @ value)


def _suffix_sums(array: np.ndarray) -> np.ndarray:
    return np.cumsum(array[..., ::-1], axis=-1)[..., ::-1]
