"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from fairdays.operators.joins import lookup
from fairdays.runtime import (
    SKEW_THRESHOLD_ROWS_CONF,
    checkpoint,
    get_configured_limit,
    stage,
)


def with_connected_component(
    df: DataFrame, vertex_col: str, edges_df: DataFrame, spread_by: str
) -> DataFrame:
    """Add a ``component`` ID shared by vertices connected through ``edges_df`` (``a``, ``b``).

    Each iteration merges every vertex into the neighbour with the lowest hash. The hash is reseeded
    each time, so the graph shrinks geometrically and even a long chain needs few iterations. Once
    at most ``spark.fairdays.hotGroupRows`` edges remain, a single task resolves them with
    union-find. Vertex IDs must be longs.
    """
    contractions: list[tuple[DataFrame, int]] = []
    edges_df = _normalize_edges(edges_df)
    while edge_count := edges_df.count():
        max_vertices = 2 * edge_count
        if edge_count <= get_configured_limit(
            df.sparkSession, SKEW_THRESHOLD_ROWS_CONF
        ):
            contractions.append(
                (checkpoint(_find_component_roots(edges_df)), max_vertices)
            )
            break
        mapping_df = checkpoint(
            _select_representatives(edges_df, seed=len(contractions))
        )
        contractions.append((mapping_df, max_vertices))
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            edges_df = _relabel(
                edges_df, endpoint, other_endpoint, mapping_df, max_vertices
            )
        edges_df = _normalize_edges(edges_df)

    # Compose the mappings in reverse so that each join is no larger than its iteration's graph.
    labels = None
    for mapping_df, max_vertices in reversed(contractions):
        if labels:
            mapping_df = checkpoint(_relabel(mapping_df, "leader", "member", *labels))
        labels = mapping_df, max_vertices
    labelled_df = df.withColumn("component", col(vertex_col))
    return (
        _relabel(labelled_df, "component", spread_by, *labels)
        if labels
        else labelled_df
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    undirected_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(undirected_df.distinct())


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS member", f"{min_hash_endpoint} AS offered"
    )
    representative = expr(f"min_by(offered, xxhash64({seed}, offered))")
    return candidates_df.groupBy("member").agg(representative.alias("leader"))


def _find_component_roots(edges_df: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(vertex: int) -> int:
            while (parent := parents.setdefault(vertex, vertex)) != vertex:
                parents[vertex] = parents[parent]
                vertex = parent
            return vertex

        for batch in batches:
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                parents[find_root(a)] = find_root(b)
        yield pa.record_batch(
            {"member": list(parents), "leader": list(map(find_root, parents))}
        )

    return edges_df.coalesce(1).mapInArrow(union_find, "member long, leader long")


def _relabel(
    df: DataFrame, column: str, spread_by: str, mapping_df: DataFrame, max_vertices: int
) -> DataFrame:
    lookup_df = mapping_df.selectExpr(f"member AS {column}", "leader AS _new_label")
    joined_df = lookup(df, lookup_df, [column], [spread_by], "left", max_vertices)
    return joined_df.withColumn(column, coalesce("_new_label", column)).drop(
        "_new_label"
    )
