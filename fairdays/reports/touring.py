"""Spatial reports on neighbouring cities: nearby alternatives, touring areas and routes.

All three are exact, and none materializes every pair of cities within the search radius.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    isnull,
    min_by,
    posexplode,
    struct,
    when,
)

from fairdays.functions.geo import (
    EARTH_RADIUS_KM,
    to_cartesian,
    chord_km,
    great_circle_km,
)
from fairdays.operators.components import with_connected_component
from fairdays.operators.geocodes import COORDINATE_COLUMNS
from fairdays.operators.joins import lookup
from fairdays.operators.spatial import FANOUT, BoxedPoints, RadiusSearchResult
from fairdays.reports.travel import (
    MIN_DAYS_FOR_SHARE,
    indicator_aggregates,
    monthly_shares,
)
from fairdays.runtime import checkpoint, stage

# The search uses chord distances and the final ranking uses great-circle distances. This tolerance,
# in square kilometres, allows for their different rounding errors.
_TOLERANCE_KM2 = 1e-6


def build_spatial_index(
    places: DataFrame, key: list[str], fanout: int = FANOUT
) -> BoxedPoints:
    """Index rows by ``lat`` and ``lon`` for neighbour searches."""
    axes = to_cartesian(col("lat"), col("lon"))
    return BoxedPoints.of(places.withColumns(axes), list(axes), key, fanout)


def nearby_alternatives(
    history: DataFrame,
    places: DataFrame,
    radius_km: float = 50.0,
    min_days: int = MIN_DAYS_FOR_SHARE,
    fanout: int = FANOUT,
) -> DataFrame:
    """For each city and month, find the nearby city with the highest share of recommended days.

    An alternative must be within ``radius_km`` and have a strictly higher share; ties are broken
    by distance, then by name. Co-located cities share a search and are represented by the one
    with the highest share.
    """
    shares = monthly_shares(history).filter(col("days") >= min_days)
    geocoded_shares = checkpoint(
        shares.join(places, "city").select(
            "city", "month", "share", *COORDINATE_COLUMNS
        )
    )
    index = build_spatial_index(
        geocoded_shares.select(*COORDINATE_COLUMNS).distinct(),
        list(COORDINATE_COLUMNS),
        fanout,
    )
    sites = checkpoint(
        geocoded_shares.groupBy(*COORDINATE_COLUMNS, "month")
        .agg(
            F.min("share").alias("lowest"),
            F.max("share").alias("highest"),
            expr("min_by(city, struct(-share, city))").alias("best_city"),
        )
        .join(index.points, list(COORDINATE_COLUMNS))
    )
    targets = sites.selectExpr(
        "slot",
        "month",
        *index.axes,
        "lat AS to_lat",
        "lon AS to_lon",
        "highest",
        "best_city",
    )
    candidate_boxes = _find_candidate_boxes(index, sites, chord_km(radius_km) ** 2)
    distance = great_circle_km(*map(col, ("lat", "lon", "to_lat", "to_lon")))
    sort_key = expr("struct(-highest, distance, best_city)")
    best_alternatives = (
        index.open_boxes(candidate_boxes, targets, by=["month"])
        .filter(
            (col("highest") > col("lowest")) & (col("gap") <= chord_km(radius_km) ** 2)
        )
        .withColumn("distance", distance)
        .groupBy(*COORDINATE_COLUMNS, "month")
        .agg(
            min_by("best_city", sort_key).alias("alternative"),
            F.max("highest").alias("alternative_share"),
            min_by("distance", sort_key).alias("distance_km"),
        )
    )
    suggestions = lookup(
        geocoded_shares,
        best_alternatives,
        [*COORDINATE_COLUMNS, "month"],
        spread_by=["city"],
    )
    return suggestions.filter("alternative_share > share").drop(*COORDINATE_COLUMNS)


def touring_areas(
    history: DataFrame, places: DataFrame, hop_km: float = 30.0, fanout: int = FANOUT
) -> DataFrame:
    """Cluster cities into areas and compute each area's share of recommended days.

    Areas are the connected components of the graph linking cities at most ``hop_km`` apart.
    """
    index = build_spatial_index(places, ["city"], fanout)
    neighbours = RadiusSearchResult.of(index, chord_km(hop_km))
    cell_id = _grid_cell_id(chord_km(hop_km))
    cities = index.points.select(
        "slot", "city", *index.axes, cell_id.alias("component")
    )
    cities = checkpoint(
        with_connected_component(
            cities, "component", _build_interior_edges(neighbours, cell_id), "slot"
        )
    )
    cities = with_connected_component(
        cities, "component", _build_boundary_edges(neighbours, cities), "slot"
    )
    cities = cities.select("city", "component")
    city_stats = history.groupBy("city").agg(
        *indicator_aggregates("days", "recommended_days")
    )
    areas = (
        cities.join(city_stats, "city", "left")
        .groupBy("component")
        .agg(
            F.min("city").alias("area"),
            count("*").alias("area_cities"),
            (F.sum("recommended_days") / F.sum("days")).alias("area_share"),
        )
    )
    return lookup(cities, areas, ["component"], spread_by=["city"]).drop("component")


def touring_route(
    days: DataFrame,
    places: DataFrame,
    start_date: date,
    length: int = 7,
    hop_km: float = 50.0,
    fanout: int = FANOUT,
) -> DataFrame:
    """Find the route with the highest total score from each city, with one stop per day.

    Uses dynamic programming from the last day backwards: a city's best total is its own score
    plus the best total among the next day's routes that start within ``hop_km``.
    """
    dates = [start_date + timedelta(days=offset) for offset in range(length)]
    stop_columns = [f"stop_{day}" for day in range(length)]
    index = build_spatial_index(places, ["city"], fanout)
    neighbours = RadiusSearchResult.of(index, chord_km(hop_km))
    scores = checkpoint(
        days.filter(col("observed_date").between(dates[0], dates[-1]))
        .join(index.points, "city")
        .select("slot", *index.axes, "observed_date", "score")
    )

    def get_stops_for_day(day: int) -> DataFrame:
        day_scores = scores.filter(col("observed_date") == dates[day])
        return day_scores.withColumn(stop_columns[day], col("slot"))

    routes = get_stops_for_day(length - 1).withColumnRenamed("score", "total")
    for day in reversed(range(length - 1)):
        next_routes = routes.selectExpr(
            "slot AS other", "total", *stop_columns[day + 1 :]
        )
        best_hops = get_stops_for_day(day).join(
            neighbours.best(routes, "total"), "slot"
        )
        routes = stage(
            lookup(
                best_hops, next_routes, ["other"], ["slot"], at_most=index.size
            ).selectExpr(
                "slot", *index.axes, "score + total AS total", *stop_columns[day:]
            )
        )

    route_stops = routes.select(
        "stop_0", "total", posexplode(array(*stop_columns)).alias("day", "slot")
    )
    return (
        lookup(
            route_stops,
            index.points.select("slot", "city"),
            ["slot"],
            spread_by=["stop_0"],
        )
        .groupBy("stop_0", "total")
        .agg(expr("sort_array(collect_list(struct(day, city))).city AS route"))
        .selectExpr("route[0] AS start_city", "total AS best_total", "route")
    )


def _grid_cell_id(diagonal_km: float) -> Column:
    """Return a point's 3D grid cell ID. Points in one cell are at most ``diagonal_km`` apart."""
    cell_size_km = diagonal_km / math.sqrt(3)
    cells_per_axis = math.ceil(2 * EARTH_RADIUS_KM / cell_size_km) + 1
    if cells_per_axis**3 >= 2**63:
        raise ValueError("Hops of less than about ten metres are not supported")
    x, y, z = (floor((col(axis) + EARTH_RADIUS_KM) / cell_size_km) for axis in "xyz")
    return (x * cells_per_axis + y) * cells_per_axis + z


def _build_interior_edges(neighbours: RadiusSearchResult, cell_id: Column) -> DataFrame:
    """Build edges linking grid cells through bounding boxes fully inside a city's search radius.

    The city is adjacent to every member of such a box, so the box becomes a virtual vertex with
    a negative ID, which avoids enumerating those pairs.
    """
    index = neighbours.boxed
    interior_boxes = neighbours.boxes.filter("inside")
    points = index.points.select("slot", *index.axes)
    box_keys = interior_boxes.select("level", "box").distinct()
    members = lookup(
        index.in_boxes(points), box_keys, ["level", "box"], ["slot"], at_most=index.size
    )
    edge_columns = [
        cell_id.alias("a"),
        expr(f"-(box * {len(index.levels)} + level) AS b"),
    ]
    return interior_boxes.select(edge_columns).unionByName(members.select(edge_columns))


def _build_boundary_edges(
    neighbours: RadiusSearchResult, cities: DataFrame
) -> DataFrame:
    """Build edges between neighbouring ``cities`` in different components.

    A box on the boundary of a city's search radius is scanned only if it contains a component
    other than the city's own. In dense regions, interior edges already connect nearly all cities.
    """
    index = neighbours.boxed
    component_bounds = cities.groupBy(index.box_of(1).alias("box")).agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    queries = neighbours.boxes.join(cities.select("slot", "component"), "slot")
    candidate_boxes = lookup(
        queries, component_bounds, ["box"], ["slot"], at_most=index.size
    ).filter("component != lowest OR component != highest")
    targets = cities.selectExpr("slot", *index.axes, "component AS b")
    return neighbours.on_the_edge(targets, candidate_boxes).selectExpr(
        "component AS a", "b"
    )


def _find_candidate_boxes(
    index: BoxedPoints, sites: DataFrame, radius_squared: float
) -> DataFrame:
    """For each site and month, find the boxes that may hold the nearest top-share site in range.

    Uses branch and bound: each box is represented by one member with its highest share. If that
    member is within the radius, boxes with a lower share, or equal but further away, are pruned.
    """
    box_aggregates = [
        F.max("highest").alias("highest"),
        expr("max_by(struct(x, y, z), struct(highest, slot))").alias("champion"),
    ]
    representative_dist_sq = index.sum_of_squares("{0} - champion.{0}")
    loss = (-col("highest")).alias("loss")
    upper_bound = when(
        representative_dist_sq <= radius_squared,
        struct(loss, representative_dist_sq.alias("distance")),
    )
    lower_bound = struct(loss, (col("near") - _TOLERANCE_KM2).alias("distance"))

    queries = index.at_root(
        sites.select("slot", "month", "lowest", *COORDINATE_COLUMNS, *index.axes)
    )
    for level in index.levels:
        queries = checkpoint(
            index.step_down(queries, level, sites, ["month"], box_aggregates)
            .filter((col("highest") > col("lowest")) & (col("near") <= radius_squared))
            .withColumn(
                "assured", F.min(upper_bound).over(Window.partitionBy("slot", "month"))
            )
            .filter(isnull("assured") | (lower_bound <= col("assured")))
            .select(*queries.columns)
        )
    return queries
