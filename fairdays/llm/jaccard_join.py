"""Exact Jaccard similarity self-join on word shingles, and connected components of the matches.

1. ``shingles`` computes the frequency of every shingle. Most documents have too many unique
   shingles to match any other and are pruned here. Identical sets are deduplicated.
2. The small/large size boundary for ``size_aware`` is chosen from the estimated cost of treating
   each set size as small or as large.
3. Spark builds the inverted index. Instead of expanding posting lists into pairs,
   ``build_neighbourhoods`` groups them into neighbourhoods, each joined locally within a task.
4. A neighbourhood too large for one task is partitioned into *tiles*. The first pass compares each
   set with the most typical set (the leader) and with the sets in two tiles, which connects most of
   the neighbourhood. The second pass only compares pairs with a set outside the largest component.

Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Null
texts and texts without words never match. IDs must be integers but may be null or duplicated; each
row is treated as a separate document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    struct,
    xxhash64,
    zeroifnull,
)

from fairdays.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_list_indices,
    concat_ranges,
    stable_argsort,
    build_struct_array,
    sum_by_group,
)
from fairdays.llm.common.columns import (
    BLOCK_BYTES,
    iter_group_batches,
    per_block,
    require_integer_column,
    row_hash,
    unique_column_name,
)
from fairdays.llm.common.shelf import CheckpointStore, open_shelf
from fairdays.llm.common.words import to_binary_array, flatten_to_bytes
from fairdays.llm.neighbourhoods import build_neighbourhoods
from fairdays.llm.shingles import profile_sets, build_shingle_sets
from fairdays.llm.size_aware import (
    POSTING_COST,
    SetCollection,
    SizeAwareJoin,
    choose_size_boundary,
)
from fairdays.operators.components import with_connected_component
from fairdays.operators.joins import lookup, salted_join
from fairdays.runtime import checkpoint, stage

_ROW_KEY_COLUMNS = ["id", "variant"]
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_TILE_KEY_COLUMNS = ["leader", "low", "high"]
_COMPONENT_COLUMNS = ["vertex", "component"]

# Fixed per-set overhead on top of its element count. Also bounds the number of sets per tile.
_SET_WEIGHT = 200

# Shrink tiles by this factor to increase parallelism when doing so adds no set replication.
_SPREAD_FACTOR = 16


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard similarity self-join on shingles of ``width`` words.

    The last three settings affect performance only: ``boundary`` is the minimum size of a large set
    (chosen by estimated cost by default), ``tile_shingles`` is the maximum number of shingles per
    side of a tile, and ``block_bytes`` is the batch size in bytes for counting shingles.
    """

    width: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text: str = "text"
    boundary: int | None = None
    tile_shingles: int = 500_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's ID, ``n_shingles`` and ``component_id`` (its component's lowest ID)."""
        with open_shelf(documents.sparkSession) as checkpoints:
            components_df = _JoinStages(
                self, documents, checkpoints
            ).with_first_of_component()
            return stage(
                components_df.select(
                    _id_from_row_key("row").alias(self.id_column),
                    col("size").alias("n_shingles"),
                    _id_from_row_key("first").alias("component_id"),
                )
            )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the ``representative`` of each row's set.

        Each pair has the representative IDs ``id_a`` and ``id_b``, the intersection size
        ``n_common`` and the union size ``n_either``. The number of pairs is quadratic in the size
        of a near-duplicate cluster; use ``components`` to avoid that cost.
        """
        with open_shelf(documents.sparkSession) as checkpoints:
            stages = _JoinStages(self, documents, checkpoints)
            edges = stages.all_links()
            for side, other_side in ("ab", "ba"):
                row_keys_df = stages.sets.select(
                    col("vertex").alias(side), _build_row_key().alias(f"row_{side}")
                )
                edges = salted_join(edges, row_keys_df, [side], [other_side])
            pairs_df = edges.select(
                _id_from_row_key("least(row_a, row_b)").alias("id_a"),
                _id_from_row_key("greatest(row_a, row_b)").alias("id_b"),
                "n_common",
                "n_either",
            )
            members = stages.with_first(
                stages.sets.withColumn("first", _build_row_key())
            ).select(
                _id_from_row_key("row").alias(self.id_column),
                _id_from_row_key("first").alias("representative"),
            )
            return stage(pairs_df), stage(members)

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep only the row with the lowest ID in each component, with all columns unchanged."""
        with open_shelf(documents.sparkSession) as checkpoints:
            components_df = _JoinStages(
                self, documents, checkpoints
            ).with_first_of_component()
            retained_keys_df = stage(
                components_df.filter("row = first")
                .select("row.id", "row.variant")
                .distinct()
            )
        deduplicated_df, key_columns = self.distinct_rows(
            documents, row_hash(documents)
        )
        return deduplicated_df.join(
            retained_keys_df.toDF(*key_columns), key_columns, "left_semi"
        ).drop(*key_columns)

    def row_key(self) -> list[Column]:
        """Return the composite row key: the ID, and a text hash whose low bit flags a null ID."""
        id_column = col(self.id_column).cast("long")
        variant = shiftleft(xxhash64(self.text), 1) + id_column.isNull().cast("long")
        return [zeroifnull(id_column), variant]

    def distinct_rows(
        self, documents: DataFrame, order_by: Column
    ) -> tuple[DataFrame, list[str]]:
        """Return the first row for each ``row_key`` and the names of the added key columns."""
        *key_columns, rank_column = (
            unique_column_name(documents, name) for name in (*_ROW_KEY_COLUMNS, "rank")
        )
        keyed_df = documents.withColumns(
            dict(zip(key_columns, self.row_key(), strict=True))
        )
        ranked_df = keyed_df.withColumn(
            rank_column,
            row_number().over(Window.partitionBy(key_columns).orderBy(order_by)),
        )
        return ranked_df.filter(col(rank_column) == 1).drop(rank_column), key_columns


class _JoinStages:
    """The checkpointed stages of a single join.

    Each distinct candidate set is a ``vertex``. Sets with the most frequent prefixes get the lowest
    vertex IDs, so the original of many edited copies becomes the leader of their neighbourhood.
    """

    def __init__(
        self, config: JaccardJoin, documents: DataFrame, checkpoints: CheckpointStore
    ) -> None:
        require_integer_column(documents, config.id_column)
        threshold = Fraction(config.threshold).limit_denominator(10**6)
        self._tile = config.tile_shingles
        self._shelf = checkpoints

        keyed_df = documents.select(*config.row_key(), config.text).toDF(
            *_ROW_KEY_COLUMNS, "text"
        )
        self._profiles = profile_sets(
            keyed_df, config.width, threshold, config.block_bytes, checkpoints
        )
        self.sets = checkpoints.store(self._distinct_sets(config, documents, threshold))
        self._elements = self.sets.select("vertex", "size", "shared")
        size_buckets = self._size_classes()
        self._count = sum(row[0] for row in size_buckets)
        optimal_boundary = choose_size_boundary(row[1:] for row in size_buckets)
        boundary = optimal_boundary if config.boundary is None else config.boundary
        self._join = SizeAwareJoin(threshold, boundary)
        members = checkpoints.store(
            build_neighbourhoods(self.sets, self._join, self._count)
        )
        self._members = members.selectExpr(
            "leader", "vertex", f"size + {_SET_WEIGHT} AS weight"
        )

    def with_first_of_component(self) -> DataFrame:
        """Return each ``row`` key, its ``size`` and its component's lowest row key as ``first``."""
        labelled_df = self._shelf.store(self._labelled_sets())
        representatives = labelled_df.groupBy("component").agg(
            F.min(_build_row_key()).alias("first")
        )
        return self.with_first(
            self._add_first(labelled_df, representatives, ["component"], "vertex")
        )

    def with_first(self, sets: DataFrame) -> DataFrame:
        """Return each ``row`` key, its ``size`` and the representative of its set as ``first``.

        Pruned rows are their own representative.
        """
        profiles_df = self._profiles.withColumn("row", _build_row_key())
        pruned_df = profiles_df.filter("levels IS NULL").selectExpr(
            "row", "size", "row AS first"
        )
        candidates_df = profiles_df.filter("levels IS NOT NULL").select(
            "row", "size", *_DIGEST_COLUMNS
        )
        return pruned_df.unionByName(
            self._add_first(candidates_df, sets, _DIGEST_COLUMNS, "row").drop(
                *_DIGEST_COLUMNS
            )
        )

    def all_links(self) -> DataFrame:
        """Return all distinct edges between matching vertices."""
        members = self._members.withColumn("component", col("vertex"))
        block_counts = self._blocks(loose=F.sum("weight"), settled=lit(0))
        layout = members.groupBy("leader").agg(lit(-1).alias("core"), *block_counts)
        tiles = self._filled(_assign_non_core_tiles(members, layout))
        return self._links(tiles, merge=False).distinct()

    def _add_first(
        self,
        df: DataFrame,
        representatives: DataFrame,
        join_keys: list[str],
        salt_column: str,
    ) -> DataFrame:
        lookup_df = representatives.selectExpr(
            *join_keys, "first.id AS first_id", "first.variant AS first_variant"
        )
        joined_df = lookup(df, lookup_df, join_keys, [salt_column], at_most=self._count)
        return joined_df.select(*df.columns, _build_row_key("first_").alias("first"))

    def _distinct_sets(
        self, config: JaccardJoin, documents: DataFrame, threshold: Fraction
    ) -> DataFrame:
        first_row = F.min(struct(_build_row_key().alias("row"), "levels")).alias(
            "first"
        )
        representatives = (
            self._profiles.filter("levels IS NOT NULL")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(first_row)
        )
        representatives = representatives.select(
            *_DIGEST_COLUMNS, "first.row.id", "first.row.variant", "first.levels"
        )
        texts_df, key_columns = config.distinct_rows(documents, col(config.id_column))
        texts_df = texts_df.select(*key_columns, config.text).toDF(
            *_ROW_KEY_COLUMNS, "text"
        )
        sorter = _ShingleSorter(
            config.width, SizeAwareJoin(threshold), self._tile // _SET_WEIGHT
        )
        sorted_set = per_block(
            sorter, _ShingleSorter.RESULT, "text", col("levels")
        ).alias("set")
        vertex_id = (shiftleft("set.rarity", 54) + monotonically_increasing_id()).alias(
            "vertex"
        )
        sets = texts_df.join(representatives, _ROW_KEY_COLUMNS).select(
            *_ROW_KEY_COLUMNS, *_DIGEST_COLUMNS, sorted_set
        )
        return sets.select(vertex_id, *_ROW_KEY_COLUMNS, *_DIGEST_COLUMNS, "set.*")

    def _size_classes(self) -> list[Row]:
        """Collect the set count, maximum size and both cost estimates for each size bucket.

        Buckets are logarithmic, with eight per doubling of set size.
        """
        buckets_df = self.sets.groupBy(floor(8 * log2("size")).alias("class")).agg(
            count("*"),
            F.max("size"),
            expr(f"sum({POSTING_COST}D * prefix * (prefix - 1) / 2)"),
            expr(f"sum({POSTING_COST}D * prefix + scanned)"),
        )
        return buckets_df.drop("class").collect()

    def _labelled_sets(self) -> DataFrame:
        """Label each set with its connected ``component``."""
        tile_count = ceil(F.sum("weight") * _SPREAD_FACTOR / self._tile).alias("tiles")
        tile_counts_df = self._members.groupBy("leader").agg(tile_count)
        oversized_df = checkpoint(tile_counts_df.filter("tiles > 1"))
        oversized_count = oversized_df.count()
        members = lookup(
            self._members, oversized_df, ["leader"], ["vertex"], "left", oversized_count
        )
        assignments = _assign_overlapping_tiles(members.fillna(1, "tiles"))
        tiles = self._filled(assignments.filter("tiles = 1 OR vertex != leader"))
        if oversized_count:
            leader_assignments = assignments.filter("tiles > 1").withColumns(
                dict.fromkeys(_COMPONENT_COLUMNS, col("leader"))
            )
            leaders = salted_join(
                leader_assignments.distinct(),
                self._elements,
                ["vertex"],
                _TILE_KEY_COLUMNS,
            )
            tiles = tiles.unionByName(leaders)
        edges = self._links(tiles, merge=True)
        vertices = self.sets.select("vertex", *_ROW_KEY_COLUMNS, *_DIGEST_COLUMNS)
        labelled_df = with_connected_component(vertices, "vertex", edges, "id")
        if not oversized_count:
            return labelled_df

        oversized_members = members.filter("tiles > 1").join(
            labelled_df.select("vertex", "component"), "vertex"
        )
        oversized_members = self._shelf.store(oversized_members)
        component_weights = oversized_members.groupBy("leader", "component").agg(
            F.sum("weight").alias("weight")
        )
        layout = component_weights.groupBy("leader").agg(
            F.max(struct("weight", "component"))["component"].alias("core"),
            *self._blocks(
                loose=F.sum("weight") - F.max("weight"), settled=F.max("weight")
            ),
        )
        tiles = self._filled(
            _assign_non_core_tiles(oversized_members, layout.filter("loose > 0"))
        )
        return with_connected_component(
            labelled_df, "component", self._links(tiles, merge=True), "vertex"
        )

    def _filled(self, tiles: DataFrame) -> DataFrame:
        return tiles.join(self._elements, "vertex")

    def _links(self, tiles: DataFrame, merge: bool) -> DataFrame:
        """Run the join within each tile and return edges between components ``a`` and ``b``."""
        join = self._join
        output_columns = ["a", "b", "n_common", "n_either"]

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in iter_group_batches(batches, *_TILE_KEY_COLUMNS):
                sets = SetCollection.of(tile)
                component_ids = tile["component"].to_numpy()
                side_masks = (np.asarray(tile[side]) for side in ("probing", "indexed"))
                if matches := list(join.links(sets, *side_masks, component_ids, merge)):
                    left, right, intersection_sizes = np.array(matches, np.int64).T
                    endpoints = np.sort(
                        [component_ids[left], component_ids[right]], axis=0
                    )
                    union_sizes = (
                        sets.sizes[left] + sets.sizes[right] - intersection_sizes
                    )
                    yield pa.record_batch(
                        [*endpoints, intersection_sizes, union_sizes],
                        names=output_columns,
                    )

        partitioned_df = tiles.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
            *_TILE_KEY_COLUMNS, "vertex"
        )
        return partitioned_df.mapInArrow(
            join_partition, ", ".join(f"{name} long" for name in output_columns)
        )

    def _blocks(self, **weights: Column) -> list[Column]:
        """Return the block counts for the non-core (``loose``) and core (``settled``) members.

        Every block is compared with every non-core block. Blocks are small when there are few
        non-core members, to increase parallelism, and grow up to the full tile size, to limit set
        replication.
        """
        block_size = least(
            greatest(weights["loose"], lit(self._tile)) / _SPREAD_FACTOR,
            lit(self._tile),
        )
        return [
            ceil(weight / block_size).alias(name) for name, weight in weights.items()
        ]


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood's members into its ``tiles``.

    Multi-tile neighbourhoods are partitioned twice with different hashes, so that components can
    merge across tiles.
    """
    replicated_df = members.selectExpr(
        "*", "explode(sequence(1L, least(tiles, 2))) AS low"
    )
    return replicated_df.selectExpr(
        "leader",
        "tiles",
        "low",
        "pmod(xxhash64(low, vertex), tiles) AS high",
        "vertex",
        "vertex AS component",
        "true AS probing",
        "true AS indexed",
    )


def _assign_non_core_tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Assign tiles that cover every pair of members, except pairs within the ``core`` component.

    Non-core members are hashed into ``loose`` blocks and core members into ``settled`` blocks. Each
    tile pairs a non-core block with itself or with a later block.
    """
    block_expr = (
        "IF(component = core, loose + pmod(xxhash64(vertex), settled), "
        "pmod(xxhash64(vertex), loose)) AS block"
    )
    other_block_expr = (
        "explode(sequence(0L, loose - 1 + IF(component = core, 0, settled))) AS other"
    )
    replicated_df = salted_join(members, layout, ["leader"], ["vertex"]).selectExpr(
        "*", block_expr, other_block_expr
    )
    return replicated_df.selectExpr(
        "leader",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "vertex",
        "component",
        "block <= other AS probing",
        "block >= other AS indexed",
    )


@dataclass(frozen=True)
class _ShingleSorter:
    """Sorts each text's shared shingles in join order and estimates its prefix's scan cost."""

    RESULT = "size long, shared binary, prefix long, scanned long, rarity long"

    width: int
    join: SizeAwareJoin
    longest_list: int

    def __call__(self, texts: pa.Array, packed_levels: pa.Array) -> pa.StructArray:
        hashes, offsets = build_shingle_sets(texts, self.width)
        levels = np.frombuffer(flatten_to_bytes(packed_levels)[0], np.uint8)
        sizes = np.diff(offsets)
        shared_indices = np.flatnonzero(levels)
        set_indices = lengths_to_list_indices(sizes)[shared_indices]
        shared_indices = shared_indices[
            stable_argsort(set_indices << 8 | levels[shared_indices])
        ]
        shared_counts = np.bincount(set_indices, minlength=len(sizes))
        offsets = lengths_to_offsets(shared_counts)
        prefix_lengths = self.join.prefix_lengths(sizes, shared_counts)
        prefix_levels = levels[
            shared_indices[concat_ranges(offsets[:-1], prefix_lengths)]
        ]
        set_indices = lengths_to_list_indices(prefix_lengths)
        mean_levels = sum_by_group(set_indices, prefix_levels, len(sizes)) / (
            prefix_lengths + sizes - shared_counts
        )
        return build_struct_array(
            size=sizes,
            shared=to_binary_array(hashes[shared_indices], 8 * offsets),
            prefix=prefix_lengths,
            scanned=sum_by_group(
                set_indices,
                (2.0**prefix_levels).clip(max=self.longest_list),
                len(sizes),
            ),
            rarity=(255 - 6 * mean_levels).clip(0).astype(np.int64),
        )


def _build_row_key(prefix: str = "") -> Column:
    """Build the row key as a struct that sorts null IDs last."""
    id_column, variant = (col(prefix + name).alias(name) for name in _ROW_KEY_COLUMNS)
    return struct(variant.bitwiseAND(1).alias("unnamed"), id_column, variant)


def _id_from_row_key(key_expr: str) -> Column:
    return expr(f"IF({key_expr}.unnamed = 1, NULL, {key_expr}.id)")
