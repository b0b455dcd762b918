"""A packed R-tree over points, which lets a search accept or prune whole bounding boxes.

Points are sorted along a space-filling curve. Consecutive points are grouped into leaves, and
consecutive boxes into parent boxes (Kamel and Faloutsos, "On packing R-trees", CIKM 1993). A
single sort therefore produces a balanced tree, however skewed the point distribution is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.functions.geometry import floor_div
from emberdesk.operators.keys import assign_ids
from emberdesk.operators.skew import broadcast_or_salted_join
from emberdesk.session import LEAF_POINTS
from emberdesk.storage import checkpoint_with_metrics

_BRANCHING_FACTOR = 16


@dataclass(frozen=True)
class TreeLevel:
    """The bounding boxes at one level of the tree.

    Each row has a ``box`` id, a ``parent`` box id, a ``points`` count, and ``low_*`` and ``high_*``
    bounds for each axis. ``id`` and the axis columns come from the point with the lowest id in the
    box, and ``high_id`` is the highest point id.
    """

    boxes: DataFrame
    size: int

    def join(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        return broadcast_or_salted_join(queries, self.boxes, self.size, keys)


@dataclass(frozen=True)
class BoxTree:
    """An R-tree with ``levels`` ordered top down and ``points`` tagged with their leaf ``box``."""

    levels: list[TreeLevel]
    points: DataFrame
    size: int

    def join_points(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        return broadcast_or_salted_join(queries, self.points, self.size, keys)

    @classmethod
    def build(
        cls,
        points: DataFrame,
        axes: Mapping[str, int],
        group_cols: Sequence[str] = (),
        max_group_size: int | None = None,
    ) -> BoxTree:
        """Bulk-load a tree from ``points``, which need a unique ``id`` and integer coordinates.

        ``axes`` maps each axis to the length after which the curve wraps around.
        Boxes never span groups defined by ``group_cols``. Each group has only a few top-level
        boxes. Without grouping, their ``parent`` is 0.
        """
        leaf_points = LEAF_POINTS.of(points.sparkSession)
        with_z_order = points.withColumnRenamed("id", "_id").withColumn(
            "_curve", _z_order(axes)
        )
        ranked, num_points = assign_ids(
            with_z_order, [*group_cols, "_curve", "_id"], after=-1
        )
        points = ranked.withColumns(
            {"box": floor_div(F.col("id"), leaf_points), "id": F.col("_id")}
        ).drop("_id", "_curve")

        bounds = {
            f"{side}_{axis}": F.col(axis) for axis in axes for side in ("low", "high")
        }
        children = points.withColumns(
            {**bounds, "high_id": F.col("id"), "points": F.lit(1)}
        )
        levels, capacity = [], leaf_points
        while not levels or capacity < (max_group_size or num_points):
            boxes, metrics = checkpoint_with_metrics(
                _aggregate_bounding_boxes(children, list(axes), group_cols)
            )
            levels.insert(0, TreeLevel(boxes, metrics["rows"]))
            children = boxes.withColumn("box", F.col("parent"))
            capacity = capacity * _BRANCHING_FACTOR
        return cls(levels, points, num_points)


def gap(axis: str, origin: Column) -> Column:
    """Return the minimum distance from ``origin`` to the box along ``axis``, or 0 if inside."""
    return F.greatest(
        F.col(f"low_{axis}") - origin, origin - F.col(f"high_{axis}"), F.lit(0)
    )


def span(axis: str, origin: Column) -> Column:
    """Return the distance from ``origin`` to the farthest side of the box along ``axis``."""
    return F.greatest(origin - F.col(f"low_{axis}"), F.col(f"high_{axis}") - origin)


def _z_order(axes: Mapping[str, int]) -> Column:
    """Compute the Z-order value by scaling the axes to a common range and interleaving bits."""
    bits_per_axis = 60 // len(axes)
    z_value = F.lit(0)
    for axis, length in axes.items():
        scaled = (F.pmod(axis, F.lit(length)) / length * 2**bits_per_axis).cast("long")
        # Parsing binary digits in a higher base inserts zero bits between them.
        z_value = z_value * 2 + F.conv(F.bin(scaled), 2 ** len(axes), 10).cast("long")
    return z_value


def _aggregate_bounding_boxes(
    children: DataFrame, axes: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    return (
        children.groupBy(*group_cols, "box")
        .agg(
            F.sum("points").alias("points"),
            F.min("id").alias("id"),
            F.max("high_id").alias("high_id"),
            *[F.min_by(axis, "id").alias(axis) for axis in axes],
            *[F.min(f"low_{axis}").alias(f"low_{axis}") for axis in axes],
            *[F.max(f"high_{axis}").alias(f"high_{axis}") for axis in axes],
        )
        .withColumn("parent", floor_div(F.col("box"), _BRANCHING_FACTOR))
    )
