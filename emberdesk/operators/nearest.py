"""Exact k-nearest-neighbour join from sites to points, with no distance limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberdesk.operators.boxes import BoxTree, gap, span
from emberdesk.session import shuffle_partition_count
from emberdesk.storage import checkpoint

_CURVE_LENGTH = 2**30

# Sentinel for squared distances that overflow a 64-bit integer.
_MAX_SQUARED_DISTANCE = 2**63 - 1


def _squared_norm(dx: Column, dy: Column) -> Column:
    return F.coalesce(
        F.try_add(F.try_multiply(dx, dx), F.try_multiply(dy, dy)),
        F.lit(_MAX_SQUARED_DISTANCE),
    )


def nearest_points(sites: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Join each site to its ``k`` nearest points, breaking ties by lowest id.

    ``sites`` must have ``site_x`` and ``site_y``; ``points`` must have ``x``, ``y`` and a unique
    ``id``. Preserves the other columns of both, and adds ``position`` (1-based) and ``distance``.

    Each site traverses an R-tree top down. At each level, boxes are sorted by maximum distance,
    and the first ones that together contain ``k`` points give an upper bound. Boxes whose minimum
    distance exceeds that bound are pruned.
    """
    tree = BoxTree.build(points, {"x": _CURVE_LENGTH, "y": _CURVE_LENGTH})
    x, y = F.col("site_x"), F.col("site_y")
    distance_bounds = {
        "near": _squared_norm(gap("x", x), gap("y", y)),
        "far": _squared_norm(span("x", x), span("y", y)),
    }
    site_window = Window.partitionBy("_site")
    max_distance_window = site_window.orderBy("far", "high_id")
    unbounded_window = max_distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_valid_bound = (F.sum("points").over(max_distance_window) >= k) & (
        F.col("far") < _MAX_SQUARED_DISTANCE
    )
    bound = F.min(F.when(is_valid_bound, F.array("far", "high_id"))).over(
        unbounded_window
    )
    is_within_bound = F.isnull("bound") | (F.array("near", "id") <= F.col("bound"))

    site_cols = [*sites.columns, "_site"]
    initial_cols = {
        "_site": F.monotonically_increasing_id(),
        "box": F.lit(0).cast("long"),
    }
    num_partitions = shuffle_partition_count(sites.sparkSession)
    candidates = checkpoint(sites.withColumns(initial_cols)).repartition(
        num_partitions, "_site"
    )
    for level in tree.levels:
        candidates = (
            level.join(candidates.withColumnRenamed("box", "parent"), ["parent"])
            .withColumns(distance_bounds)
            .withColumn("bound", bound)
            .where(is_within_bound)
            .select(*site_cols, "box")
        )

    dx, dy = F.col("x") - x, F.col("y") - y
    dx_decimal = dx.cast("decimal(18,0)")
    dy_decimal = dy.cast("decimal(18,0)")
    squared_distance = _squared_norm(dx, dy)
    overflow_fallback = F.when(
        squared_distance == _MAX_SQUARED_DISTANCE,
        dx_decimal * dx_decimal + dy_decimal * dy_decimal,
    )
    return (
        tree.join_points(checkpoint(candidates), ["box"])
        .withColumn(
            "position",
            F.row_number().over(
                site_window.orderBy(squared_distance, overflow_fallback, "id")
            ),
        )
        .where(F.col("position") <= k)
        .withColumn("distance", F.hypot(dx, dy))
        .drop("_site", "box")
    )
