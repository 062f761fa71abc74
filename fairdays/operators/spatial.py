"""Neighbour searches that do not pair up all points, however densely they cluster.

A grid join pairs everything within a cell, which is quadratic wherever points pile up. Here points
are numbered along a space-filling curve and boxed ``FANOUT`` at a time, then the boxes likewise,
up to a single root. A search joins its way down these levels and discards, or accepts, whole boxes
at once. No join pairs a row with more than ``FANOUT`` others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from fairdays.functions.evaluation import evaluate_once
from fairdays.operators.joins import lookup
from fairdays.operators.ordering import with_global_row_number
from fairdays.runtime import checkpoint

FANOUT = 32

# The curve tells points apart down to this distance, over a range of 2^24 times as much. Both
# only affect how tight the boxes are, never a result.
_Z_ORDER_RESOLUTION = 0.002
_Z_ORDER_BITS = 24


@dataclass(frozen=True)
class BoxedPoints:
    """Points with a ``slot`` from 0. At level n from 1 up, a point's box is ``slot div fanout^n``.

    A search is a row with a point's ``slot`` and coordinates, and a ``box`` to look into.
    """

    points: DataFrame
    axes: Sequence[str]
    size: int
    fanout: int = FANOUT

    @classmethod
    def of(
        cls,
        points: DataFrame,
        axes: Sequence[str],
        key: Sequence[str],
        fanout: int = FANOUT,
    ) -> BoxedPoints:
        """Box ``points``, which are unique on ``key`` and have Euclidean coordinates ``axes``."""
        fixed = checkpoint(points)
        on_curve = fixed.withColumn("_curve", _z_order_key(axes))
        numbered = with_global_row_number(
            on_curve, ["_curve", *key], "slot", first=0
        ).drop("_curve")
        return cls(numbered, tuple(axes), fixed.count(), fanout)

    @property
    def levels(self) -> list[int]:
        """The levels below the root, from the top down to 1."""
        top = 1
        while self.fanout ** (top + 1) < self.size:
            top += 1
        return list(range(top, 0, -1))

    def box_of(self, level: int, slot: str = "slot") -> Column:
        """The box that holds a slot at a level."""
        return expr(f"{slot} div {self.fanout**level}")

    def in_boxes(self, rows: DataFrame) -> DataFrame:
        """Repeat rows that have a ``slot`` for each ``level`` and ``box`` that holds it."""
        boxes = (
            struct(lit(level).alias("level"), self.box_of(level).alias("box"))
            for level in self.levels
        )
        return rows.select("*", inline(array(*boxes)))

    def at_root(self, points: DataFrame) -> DataFrame:
        """Start a search from each of ``points``."""
        return points.withColumn("box", self.box_of(self.levels[0] + 1))

    def step_down(
        self,
        searches: DataFrame,
        level: int,
        targets: DataFrame | None = None,
        by: Sequence[str] = (),
        summary: Sequence[Column] = (),
    ) -> DataFrame:
        """Replace each search's box by its children, which are of ``level``.

        A child is drawn around the ``targets`` (by default, all points) that agree with the search
        on ``by``. It brings its number of ``members``, their ``summary``, and as ``near`` the
        least squared distance that any of them can have.
        """
        bounds = (
            expr(f"{end}({a}) AS {end}_{a}")
            for a in self.axes
            for end in ("min", "max")
        )
        children = (
            (self.points if targets is None else targets)
            .groupBy(
                *by,
                self.box_of(level + 1).alias("parent"),
                self.box_of(level).alias("box"),
            )
            .agg(F.count("*").alias("members"), *bounds, *summary)
        )
        at_most = None if by else self.size // self.fanout**level + 1
        parents = searches.withColumnRenamed("box", "parent")
        met = lookup(parents, children, [*by, "parent"], ["slot"], at_most=at_most)
        near = self.sum_of_squares("greatest(min_{0} - {0}, {0} - max_{0}, 0D)")
        return met.withColumn("near", evaluate_once(near))

    def open_boxes(
        self, searches: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Pair searches with the ``targets`` in their boxes, which are of level 1.

        A target's slot comes back as ``other``, and its squared distance as ``gap``.
        """
        renamed = {"slot": "other", **{axis: f"other_{axis}" for axis in self.axes}}
        members = targets.withColumn("box", self.box_of(1)).withColumnsRenamed(renamed)
        pairs = lookup(
            searches, members, [*by, "box"], ["slot"], at_most=None if by else self.size
        )
        return pairs.withColumn("gap", self.sum_of_squares("{0} - other_{0}"))

    def sum_of_squares(self, term: str) -> Column:
        """The sum over the axes of an SQL term squared, in which ``{0}`` stands for the axis."""
        return expr(" + ".join(f"pow({term.format(axis)}, 2)" for axis in self.axes))


@dataclass(frozen=True)
class RadiusSearchResult:
    """For each point, the ``boxes`` that hold all points within ``radius`` of it.

    A box that lies wholly ``inside`` is one row, whatever it holds. The others are the boxes of
    level 1 on the edge of the circle.
    """

    boxed: BoxedPoints
    radius: float
    boxes: DataFrame

    @classmethod
    def of(cls, boxed: BoxedPoints, radius: float) -> RadiusSearchResult:
        """Search from every point."""
        searches = boxed.at_root(boxed.points.select("slot", *boxed.axes))
        found = []
        far_corner = boxed.sum_of_squares("greatest({0} - min_{0}, max_{0} - {0})")
        inside = (far_corner <= radius**2).alias("inside")
        for level in boxed.levels:
            touched = boxed.step_down(searches, level).filter(col("near") <= radius**2)
            met = checkpoint(
                touched.select(*searches.columns, lit(level).alias("level"), inside)
            )
            found.append(met.filter("inside OR level = 1"))
            searches = met.filter("NOT inside").select(*searches.columns)
        return cls(boxed, radius, reduce(DataFrame.unionByName, found))

    def on_the_edge(
        self, targets: DataFrame, boxes: DataFrame | None = None
    ) -> DataFrame:
        """Pair each point with the ``targets`` in its reach that no ``inside`` box holds.

        ``boxes`` may narrow the search to some of this reach's rows.
        """
        searches = (self.boxes if boxes is None else boxes).filter("NOT inside")
        pairs = self.boxed.open_boxes(searches, targets)
        return pairs.filter(col("gap") <= self.radius**2)

    def best(self, targets: DataFrame, value: str) -> DataFrame:
        """Per ``slot``, the slot (``other``) of a target in reach with the top integer ``value``.

        A box on the edge is opened only if it holds more than the best box inside.
        """
        boxed = self.boxed
        offers = targets.select("slot", *self.boxed.axes, value)

        def leader(slot: str) -> Column:
            return max_by(slot, col(value).cast("bigint") * boxed.size + col(slot))

        leaders = (
            boxed.in_boxes(offers)
            .groupBy("level", "box")
            .agg(F.max(value).alias("top"), leader("slot").alias("leader"))
        )
        assured = expr(
            "max(IF(inside, struct(top, leader), NULL)) OVER (PARTITION BY slot)"
        )
        promising = (
            lookup(self.boxes, leaders, ["level", "box"], ["slot"], at_most=boxed.size)
            .withColumn("assured", assured)
            .filter("assured IS NULL OR top > assured.top OR leader = assured.leader")
            .select("slot", *boxed.axes, boxed.box_of(1, "leader").alias("box"))
        )
        in_reach = boxed.open_boxes(promising, offers).filter(
            col("gap") <= self.radius**2
        )
        return in_reach.groupBy("slot").agg(leader("other").alias("other"))


def nearest(boxed: BoxedPoints, count: int, slack: float = 1.0) -> DataFrame:
    """Per ``slot``, its ``count`` nearest ``other`` slots with ``position`` and ``distance``.

    A ``slack`` above 1 opens fewer boxes; every distance is then within that factor of the true
    one at its position.
    """
    points = boxed.points.select("slot", *boxed.axes)
    position = row_number().over(Window.partitionBy("slot").orderBy("gap", "other"))

    def closest(pairs: DataFrame) -> DataFrame:
        others = pairs.filter("other != slot").select("slot", "other", "gap")
        return others.withColumn("position", position).filter(col("position") <= count)

    # A point's box mates give a first answer, and a distance that others have to beat.
    mates = checkpoint(
        closest(boxed.open_boxes(points.withColumn("box", boxed.box_of(1)), points))
    )
    furthest = mates.filter(col("position") == count).selectExpr(
        "slot", "gap AS to_beat"
    )
    searches = boxed.at_root(
        points.join(furthest, "slot", "left").fillna({"to_beat": math.inf})
    )

    # One box with enough members also rules out every box that begins beyond its far end.
    diagonal = boxed.sum_of_squares("max({0}) - min({0})").alias("diagonal")
    far = expr("near + 2 * sqrt(near * diagonal) + diagonal").alias("far")
    enough = when(col("members") > count, struct(far, "box"))
    for level in boxed.levels:
        searches = checkpoint(
            boxed.step_down(searches, level, summary=[diagonal])
            .filter(col("near") * slack**2 < col("to_beat"))
            .withColumn("sure", F.min(enough).over(Window.partitionBy("slot")))
            .filter("sure IS NULL OR box = sure.box OR near < sure.far")
            .select(*searches.columns)
        )
    away = searches.filter(col("box") != boxed.box_of(1))
    better = boxed.open_boxes(away, points).filter("gap < to_beat")
    return closest(mates.unionByName(better, allowMissingColumns=True)).selectExpr(
        "slot", "position", "other", "sqrt(gap) AS distance"
    )


def _z_order_key(axes: Sequence[str]) -> Column:
    """A sort key that interleaves the bits of the coordinates, one array element per bit."""
    # Shifting by a third of the range keeps values around zero clear of the coarse boundaries.
    cells = ", ".join(
        f"coalesce(try_cast({axis} / {_Z_ORDER_RESOLUTION}D + {2**_Z_ORDER_BITS // 3} AS BIGINT), 0L)"
        for axis in axes
    )
    digit = (
        f"aggregate(array({cells}), 0L, (bits, cell) -> bits * 2 + getbit(cell, place))"
    )
    return expr(f"transform(sequence({_Z_ORDER_BITS - 1}, 0), place -> {digit})")
