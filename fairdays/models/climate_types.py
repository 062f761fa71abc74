"""Nearest-neighbour search and clustering of cities by monthly temperature profile."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, array_position, col, element_at, expr, sqrt

from fairdays.operators.ordering import with_global_row_number
from fairdays.operators.scoring import named
from fairdays.operators.spatial import FANOUT, BoxedPoints, nearest
from fairdays.runtime import checkpoint

log = logging.getLogger(__name__)

MONTH_COLUMNS = tuple(f"m{month:02d}" for month in range(1, 13))

Profile = Sequence[float]


def build_temperature_profiles(history_df: DataFrame) -> DataFrame:
    """Return monthly mean temperatures (``m01`` to ``m12``) for cities with all twelve months."""
    monthly_means = (
        expr(f"avg(avg_temp) FILTER (WHERE month = {month}) AS {name}")
        for month, name in enumerate(MONTH_COLUMNS, start=1)
    )
    return named(history_df).groupBy("city").agg(*monthly_means).dropna()


def find_similar_climates(
    profiles_df: DataFrame,
    num_neighbours: int = 5,
    approx_factor: float = 1.1,
    fanout: int = FANOUT,
) -> DataFrame:
    """Return each city's nearest neighbours, within ``approx_factor`` times the exact distance."""
    coefficients = _fourier_coefficients()
    index = BoxedPoints.of(
        profiles_df.withColumns(coefficients).select("city", *coefficients),
        list(coefficients),
        ["city"],
        fanout,
    )
    cities_df = index.points.select("slot", "city")
    return (
        nearest(index, num_neighbours, approx_factor)
        .join(cities_df, "slot")
        .join(cities_df.toDF("other", "neighbour"), "other")
        .select("city", "position", "neighbour", "distance")
    )


def cluster_climates(
    profiles_df: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.002,
    max_iterations: int = 300,
) -> DataFrame:
    """Cluster the profiles with k-means and return each city's ``distance`` to its centroid.

    Clusters are initialised from equal-sized bands of annual temperature instead of random seeds,
    so the result is deterministic and never worse than those bands. Each iteration is a single
    aggregation to one row per cluster. Iteration stops once the relative improvement in inertia
    falls below ``tolerance``; a warning is logged if it does not converge.
    """
    annual_temp = expr(f"({' + '.join(MONTH_COLUMNS)}) / 12")
    cities_df = checkpoint(profiles_df.withColumn("annual_temp", annual_temp))
    num_clusters = (
        cities_df.select(*MONTH_COLUMNS).distinct().limit(num_clusters).count()
    )
    if not num_clusters:
        return cities_df.selectExpr(
            "city", "1 AS cluster", "annual_temp", "0D AS distance"
        )

    best = current = _Clustering.of(_assign_temperature_bands(cities_df, num_clusters))
    for _ in range(max_iterations):
        centroids = current.centres
        if len(centroids) < num_clusters:
            centroids = [*centroids, _find_furthest_profile(cities_df, centroids)]
        current = _Clustering.of(
            cities_df.withColumn("cluster", _nearest_centroid(centroids))
        )
        if len(current.centres) == num_clusters:
            converged = current.inertia >= best.inertia * (1 - tolerance)
            best = current
            if converged:
                break
    else:
        log.warning(
            "The climate clusters had not settled after %d passes", max_iterations
        )
    distance = sqrt(element_at(_squared_distances(best.centres), col("cluster")))
    return best.members.select(
        "city", "cluster", "annual_temp", distance.alias("distance")
    )


@dataclass(frozen=True)
class _Clustering:
    members: DataFrame
    centres: list[Profile]
    inertia: float

    @classmethod
    def of(cls, members_df: DataFrame) -> _Clustering:
        centroid = expr(f"array({', '.join(f'avg({name})' for name in MONTH_COLUMNS)})")
        inertia = expr(
            f"count(*) * ({' + '.join(f'var_pop({name})' for name in MONTH_COLUMNS)})"
        )
        stats = sorted(members_df.groupBy("cluster").agg(centroid, inertia).collect())
        return cls(members_df, [row[1] for row in stats], sum(row[2] for row in stats))


def _assign_temperature_bands(cities_df: DataFrame, num_bands: int) -> DataFrame:
    """Compute ``ntile`` by annual temperature without a single-partition sort."""
    band_size, remainder = divmod(cities_df.count(), num_bands)
    band = expr(
        f"int(greatest(rank div {band_size + 1}, (rank - {remainder}) div {band_size})) + 1"
    )
    return with_global_row_number(
        cities_df, ["annual_temp", "city"], "rank", first=0
    ).withColumn("cluster", band)


def _squared_distances(centroids: Sequence[Profile]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {mean!r}D, 2)"
            for name, mean in zip(MONTH_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Sequence[Profile]) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _find_furthest_profile(
    cities_df: DataFrame, centroids: Sequence[Profile]
) -> Profile:
    """Return the profile furthest from its nearest centroid, used to reseed an empty cluster."""
    min_distance = array_min(_squared_distances(centroids))
    return tuple(
        cities_df.orderBy(min_distance.desc(), "city").select(*MONTH_COLUMNS).first()
    )


def _fourier_coefficients() -> dict[str, Column]:
    """Return columns that project the profile onto an orthonormal Fourier basis.

    The projection preserves distances but concentrates nearly all variance in the annual mean
    and the first harmonic, which keeps the spatial index's bounding boxes tight.
    """
    coefficients = {}
    for basis_fn, harmonics in ((math.cos, range(7)), (math.sin, range(1, 6))):
        for harmonic in harmonics:
            weights = [
                basis_fn(math.tau * harmonic * month / 12) for month in range(12)
            ]
            norm = math.hypot(*weights)
            terms = (
                f"{w / norm!r}D * {name}"
                for w, name in zip(weights, MONTH_COLUMNS, strict=True)
            )
            coefficients[f"{basis_fn.__name__}{harmonic}"] = expr(" + ".join(terms))
    return coefficients
