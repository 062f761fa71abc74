"""Check the skew-handling operators against plain Python reference implementations."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit

from fairdays.operators.components import with_connected_component
from fairdays.operators.joins import lookup
from fairdays.operators.ordering import (
    RANGE_ID,
    with_global_row_number,
    with_running_total,
    with_range_id,
    split_skewed_groups,
)
from fairdays.operators.spatial import BoxedPoints, RadiusSearchResult, nearest
from fairdays.operators.statistics import describe, value_counts
from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed():
    """Return ``(key, n)`` rows, most of which share a single hot key."""
    rng = Random(0)
    return [(rng.choice(["hot"] * 8 + ["a", "z", None]), n) for n in range(600)]


def test_range_partitioning_splits_hot_key(spread_spark, skewed):
    regular_df, skewed_df = split_skewed_groups(
        table(spread_spark, "key string, n int", skewed), ["key"]
    )
    assert {row.key for row in regular_df.collect()} == {"a", "z", None}
    partitioned_df = with_range_id(skewed_df, ["key", "n"])
    assert (
        max(Counter(row[RANGE_ID] for row in partitioned_df.collect()).values())
        < len(skewed) / 3
    )


def test_row_numbers_are_consecutive_across_range_partitions(either_spark, skewed):
    df = table(either_spark, "key string, n int", skewed)
    sorted_rows = sorted(skewed, key=lambda row: (row[0] or "", -row[1]))
    expected = [(*row, position) for position, row in enumerate(sorted_rows, start=10)]
    assert_same_rows(
        collect_rows(with_global_row_number(df, ["key", desc("n")], first=10)), expected
    )
    assert with_global_row_number(df.limit(0), ["n"]).isEmpty()


def test_running_totals_accumulate_across_range_partitions(either_spark, skewed):
    totals, expected = Counter(), []
    for key, n in skewed:
        totals[key] += n
        expected.append((key, n, totals[key]))
    df = table(either_spark, "key string, n int", skewed)
    assert_same_rows(
        collect_rows(with_running_total(df, ["key"], ["n"], col("n"), "total")),
        expected,
    )


def test_left_lookup_join_is_null_safe_and_keeps_unmatched_rows(either_spark, skewed):
    labels = {"hot": "H", None: "N", "unused": "U"}
    df = table(either_spark, "key string, n int", skewed)
    labels_df = table(either_spark, "key string, label string", labels.items())
    joined_df = lookup(df, labels_df, ["key"], spread_by=["n"], how="left")
    assert_same_rows(
        collect_rows(joined_df), [(key, n, labels.get(key)) for key, n in skewed]
    )


def test_statistics_are_exact_when_all_values_are_distinct(spread_spark):
    groups = {
        "many": np.random.default_rng(0).normal(size=1001),
        "few": np.array([1.0, 2, 3, 4]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    counts_df = value_counts(
        table(spread_spark, "name string, value double", rows), ["name"]
    )
    expected = [
        (
            name,
            len(v),
            v.mean(),
            v.std(ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, v in groups.items()
    ]
    assert_same_rows(collect_rows(describe(counts_df, ["name"])), expected)


def test_connected_components_of_chain_star_and_isolated_vertices(spark):
    chain_edges = [(n, n + 1) for n in range(99)]
    star_edges = [(100, n) for n in range(100, 150)]
    edges_df = table(
        spark, "a bigint, b bigint", chain_edges + star_edges + chain_edges[:5]
    )
    components = {}
    for vertex, component in collect_rows(
        with_connected_component(spark.range(152), "id", edges_df, "id")
    ):
        components.setdefault(component, set()).add(vertex)
    expected = [set(range(100)), set(range(100, 150)), {150}, {151}]
    assert sorted(components.values(), key=min) == expected


def test_query_planning_stays_fast_across_iterations_on_long_chain(spark):
    edges_df = spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    components_df = with_connected_component(spark.range(100_001), "id", edges_df, "id")
    assert components_df.select("component").distinct().count() == 1


def make_boxed_points(spark, fanout):
    """Return a spatial index of uniform, clustered and duplicate points and its distance matrix by slot."""
    rng = np.random.default_rng(1)
    point_groups = [
        rng.uniform(-50, 50, (70, 2)),
        rng.normal(9, 0.5, (61, 2)),
        np.ones((60, 2)),
    ]
    rows = [(n, *map(float, point)) for n, point in enumerate(np.vstack(point_groups))]
    points_df = table(spark, "n int, x double, y double", rows)
    index = BoxedPoints.of(points_df, ["x", "y"], ["n"], fanout)
    points = np.array(collect_rows(index.points.orderBy("slot").select("x", "y")))
    return index, np.linalg.norm(points[:, None] - points[None], axis=2)


def test_radius_search_is_exact_without_enumerating_all_pairs(either_spark):
    index, distances = make_boxed_points(either_spark, fanout=4)
    result = RadiusSearchResult.of(index, 12.0)
    contained_boxes = collect_rows(
        result.boxes.filter("inside").select("slot", "level", "box")
    )
    boundary_points = collect_rows(
        result.on_the_edge(index.points).select("slot", lit(0), "other")
    )
    coverage = np.zeros_like(distances)
    for slot, level, box in contained_boxes + boundary_points:
        coverage[slot, box * 4**level : (box + 1) * 4**level] += 1
    assert (coverage == (distances <= 12.0)).all()
    assert len(contained_boxes + boundary_points) < coverage.sum() / 4

    best_by_slot = dict(
        collect_rows(
            result.best(index.points.withColumn("v", expr("slot * 7 % 50")), "v")
        )
    )
    values = np.where(distances <= 12.0, np.arange(index.size) * 7 % 50, -1)
    assert [values[slot, best_by_slot[slot]] for slot in range(index.size)] == list(
        values.max(axis=1)
    )


@pytest.mark.parametrize(("slack", "fanout"), [(1.0, 4), (1.0, 9), (1.1, 9)])
def test_nearest_neighbours_are_within_approximation_factor(
    spread_spark, slack, fanout
):
    index, distances = make_boxed_points(spread_spark, fanout)
    neighbours = collect_rows(nearest(index, 5, slack))
    assert (
        len({(slot, neighbour) for slot, _, neighbour, _ in neighbours})
        == len(neighbours)
        == 5 * index.size
    )
    for slot, rank, neighbour, distance in neighbours:
        assert neighbour != slot and distance == pytest.approx(
            distances[slot, neighbour]
        )
        assert distance <= slack * np.sort(distances[slot])[rank] + 1e-9
