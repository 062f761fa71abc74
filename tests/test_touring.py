"""Test the touring reports against a brute-force search over all city pairs."""

from __future__ import annotations

import math
from itertools import pairwise
from random import Random

import pytest

from fairdays.queries import touring as queries
from fairdays.queries.sql import shared_sql
from fairdays.reports import touring
from tests.builders import date_range, july, table
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows


def make_clustered_coordinates() -> dict[str, tuple[float, float]]:
    """Place a third of the cities at one point and the rest near the antimeridian or North Pole."""
    rng = Random(4)
    points = [(10.0, 179.9)] * 40
    points += [
        (rng.uniform(9, 11), rng.uniform(358, 362) % 360 - 180) for _ in range(65)
    ]
    points += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(15)]
    rng.shuffle(points)
    return {f"city {index:03d}": point for index, point in enumerate(points)}


CITY_COORDINATES = make_clustered_coordinates()


def haversine_km(city_a: str, city_b: str) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, CITY_COORDINATES[city]) for city in (city_a, city_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.fixture
def places(spark):
    rows = [(city, *coordinates) for city, coordinates in CITY_COORDINATES.items()]
    return table(spark, "city string, lat double, lon double", rows)


def assert_optimal_routes(routes, scores, edges, days):
    """Assert that each route is feasible and has the highest total score for its start city.

    ``scores`` maps (city, date) to a score; ``edges`` holds the city pairs within travel range.
    """
    best_totals = {
        city: score for (city, day), score in scores.items() if day == days[-1]
    }
    for day in reversed(days[:-1]):
        next_totals, best_totals = best_totals, {}
        for city, neighbour in edges:
            if (city, day) in scores and neighbour in next_totals:
                best_totals[city] = max(
                    best_totals.get(city, 0), scores[city, day] + next_totals[neighbour]
                )
    assert best_totals and len(routes) == len(best_totals)
    for start, total, route in routes:
        assert route[0] == start and set(pairwise(route)) <= edges
        assert (
            total
            == best_totals[start]
            == sum(scores[stop] for stop in zip(route, days, strict=True))
        )


def test_alternatives_break_ties_by_distance_and_name(spark, places):
    rng = Random(5)
    recommended_counts = {
        (city, month): rng.randint(0, 3)
        for city in CITY_COORDINATES
        for month in (6, 7)
    }
    rows = [
        (*key, day < count)
        for key, count in recommended_counts.items()
        for day in range(3)
    ]
    history_df = table(spark, "city string, month int, recommended boolean", rows)

    expected = []
    for (city, month), city_count in recommended_counts.items():
        candidates = [
            (-recommended_counts[c, month], haversine_km(city, c), c)
            for c in CITY_COORDINATES
            if haversine_km(city, c) <= 50
        ]
        negated_count, distance, alternative = min(candidates)
        if -negated_count > city_count:
            expected.append(
                (city, month, city_count / 3, alternative, -negated_count / 3, distance)
            )
    actual_df = touring.nearby_alternatives(history_df, places, min_days=3, fanout=4)
    assert_same_rows(collect_rows(actual_df), expected)


def test_areas_match_connected_components(spark, places):
    areas = {city: {city} for city in CITY_COORDINATES}
    for a, b in (
        (a, b)
        for a in CITY_COORDINATES
        for b in CITY_COORDINATES
        if haversine_km(a, b) <= 30
    ):
        merged_area = areas[a] | areas[b]
        areas.update(dict.fromkeys(merged_area, merged_area))
    history_df = table(spark, "city string, recommended boolean", [("city 000", True)])
    expected = [
        (city, min(area), len(area), 1.0 if "city 000" in area else None)
        for city, area in areas.items()
    ]
    assert_same_rows(
        collect_rows(touring.touring_areas(history_df, places, fanout=4)), expected
    )


def test_routes_are_feasible_and_optimal(spark, places):
    rng, days = Random(6), date_range(july(12), 4)
    stops = [
        (city, day) for city in CITY_COORDINATES for day in days if rng.random() < 0.7
    ]
    scores = {stop: rng.randint(0, 100) for stop in stops}
    rows = [(*stop, score) for stop, score in scores.items()]
    weather_df = table(spark, "city string, observed_date date, score int", rows)

    routes_df = touring.touring_route(weather_df, places, days[0], length=4, fanout=4)
    edges = {
        (a, b)
        for a in CITY_COORDINATES
        for b in CITY_COORDINATES
        if haversine_km(a, b) <= 50
    }
    assert_optimal_routes(collect_rows(routes_df), scores, edges, days)


def test_routes_from_landing_tables_are_optimal(spread_spark, awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        daily_scores = (
            connection.sql(shared_sql("days"))
            .select("city, observed_date, score")
            .fetchall()
        )
        distances = connection.sql(shared_sql("distances")).fetchall()
    assert_optimal_routes(
        collect_rows(queries.touring_route(spread_spark, awkward_dir)),
        {(city, day): score for city, day, score in daily_scores},
        {(a, b) for a, b, distance in distances if distance <= 50},
        date_range(july(12), 7),
    )
