"""Exact spatiotemporal neighbour search.

Points are bucketed into a space-time grid, and each search scans only the few cells that overlap
its range. Sparse cells use pairwise comparison. Dense cells, such as a large fire or a kiln, are
indexed with a bounding-box tree: boxes fully in range are accepted whole, boxes out of range are
pruned, and only partially overlapping boxes are expanded. This avoids a quadratic self-join on
dense cells.

Points have a unique ``id``, a ``label``, and integer coordinates ``x``, ``y`` and ``t``.
Query points are called probes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberdesk.functions.geometry import floor_div
from emberdesk.operators.boxes import BoxTree, gap, span
from emberdesk.operators.skew import salted_join, broadcast_or_salted_join
from emberdesk.session import MAX_CELL_POINTS, shuffle_partition_count
from emberdesk.storage import checkpoint_with_metrics, stage

_AXES = ("x", "y", "t")
_POINT_COLUMNS = ("id", "label", *_AXES)
_PROBE_COLUMNS = tuple(f"probe_{name}" for name in _POINT_COLUMNS)

# Cell width in search ranges. Wider cells need more comparisons but shuffle fewer probe copies.
_RANGES_PER_CELL = 3

# Favour spatial splits over temporal ones, since the nearest neighbour is by spatial distance.
_TIME_SCALE_FACTOR = 32

# One bounding-box tree is built per value of this key.
_CELL_LABEL_KEY = ("cell", "label")


def _squared_norm(dx: Column, dy: Column) -> Column:
    """Return the squared distance. Doubles avoid overflow and are exact up to a distance of 9e7."""
    dx, dy = dx.cast("double"), dy.cast("double")
    return dx * dx + dy * dy


def _squared_probe_distance() -> Column:
    return _squared_norm(F.col("x") - F.col("probe_x"), F.col("y") - F.col("probe_y"))


def _squared_box_distance(axis_distance: Callable[[str, Column], Column]) -> Column:
    return _squared_norm(
        axis_distance("x", F.col("probe_x")), axis_distance("y", F.col("probe_y"))
    )


@dataclass(frozen=True)
class SearchRange:
    """Inclusive bounds around a probe: ``radius`` and time offsets ``earliest`` to ``latest``."""

    radius: int
    earliest: int
    latest: int

    @property
    def cell_sides(self) -> dict[str, int]:
        width = _RANGES_PER_CELL * (2 * self.radius + 1)
        return {"x": width, "y": width, "t": self.latest - self.earliest + 1}

    def cell(self) -> Column:
        """Hash the point's grid cell. Collisions only cause cells to be searched together."""
        return F.xxhash64(
            *[floor_div(F.col(axis), side) for axis, side in self.cell_sides.items()]
        )

    def cells_touched(self) -> Column:
        """Return the cells the range overlaps. No cell is smaller than it, so corners suffice."""
        spatial_offsets = (-self.radius, self.radius)
        offsets = {
            "x": spatial_offsets,
            "y": spatial_offsets,
            "t": (self.earliest, self.latest),
        }
        cell_bounds = [
            [
                floor_div(F.col(f"probe_{axis}") + offset, side)
                for offset in offsets[axis]
            ]
            for axis, side in self.cell_sides.items()
        ]
        return F.array_distinct(
            F.array(*[F.xxhash64(*corner) for corner in product(*cell_bounds)])
        )

    def holds_point(self) -> Column:
        return self._holds(_squared_probe_distance(), "t", "t")

    def holds_box(self) -> Column:
        return self._holds(_squared_box_distance(span), "low_t", "high_t")

    def touches_box(self) -> Column:
        return self._holds(_squared_box_distance(gap), "high_t", "low_t")

    def _holds(
        self, squared_distance: Column, lower_check_col: str, upper_check_col: str
    ) -> Column:
        return (
            (F.col(lower_check_col) >= F.col("probe_t") + self.earliest)
            & (F.col(upper_check_col) <= F.col("probe_t") + self.latest)
            & (squared_distance <= self.radius**2)
        )


# Maps overlapping probe-box pairs to (matches at this level, pairs to expand further).
ExamineFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def find_linked_labels(
    probes: DataFrame, points: DataFrame, reach: SearchRange, allowed: Column
) -> DataFrame:
    """Return distinct (``probe_label``, ``label``) pairs that have a point in range of a probe.

    ``allowed`` is a predicate on those two columns. The search for a pair stops at its first match.
    """
    pair_cols = ["probe_label", "label"]

    def examine(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        linked = candidates.where(reach.holds_point()).select(*pair_cols).distinct()
        linked, metrics = checkpoint_with_metrics(linked)
        return linked, broadcast_or_salted_join(
            candidates, linked, metrics["rows"], pair_cols, "left_anti"
        )

    return (
        _search_neighbours(probes, points, reach, allowed, examine)
        .select(*pair_cols)
        .distinct()
    )


def count_neighbours(
    points: DataFrame, reach: SearchRange, allowed: Column
) -> DataFrame:
    """Return the neighbour count, distinct label count and nearest neighbour for each ``id``.

    ``allowed`` is a predicate on ``probe_label`` and ``label``. The output columns are
    ``neighbours``, ``labels`` and ``nearest_id``; points without neighbours are omitted. The
    nearest neighbour is chosen by spatial distance, with ties broken by lowest id.
    """

    def examine(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_contained = reach.holds_box()
        counted = candidates.where(is_contained & F.isnull("only_within"))
        # Expand an already counted box only if it could contain the nearest neighbour.
        neighbour = F.when(
            reach.holds_point(),
            F.struct(_squared_probe_distance().alias("distance"), "id"),
        )
        lower_bound = F.struct(_squared_box_distance(gap).alias("distance"), "id")
        to_expand = (
            candidates.withColumn(
                "best", F.min(neighbour).over(Window.partitionBy("probe_id"))
            )
            .where(~is_contained | (lower_bound <= F.col("best")))
            .withColumn("only_within", F.when(is_contained, F.col("best.distance")))
        )
        return counted.select("probe_id", "label", "points"), to_expand

    # Pack distance and id into one number, because a min over structs would sort all matches.
    id_range = F.lit(str(2**64)).cast("decimal(20,0)")
    sort_key = F.col("distance").cast("long").cast("decimal(16,0)") * id_range + F.col(
        "id"
    )
    return (
        _search_neighbours(points, points, reach, allowed, examine)
        .groupBy("probe_id")
        .agg(
            F.sum("points").alias("neighbours"),
            F.count_distinct("label").alias("labels"),
            F.min_by("id", sort_key).alias("nearest_id"),
        )
        .withColumnRenamed("probe_id", "id")
    )


def _search_neighbours(
    probes: DataFrame,
    points: DataFrame,
    reach: SearchRange,
    allowed: Column,
    examine: ExamineFn,
) -> DataFrame:
    """Return all matches: a probe, a ``label``, a ``points`` count and an optional ``distance``."""
    probes = probes.select(*_POINT_COLUMNS).toDF(*_PROBE_COLUMNS)
    probes = probes.withColumn("cell", F.explode(reach.cells_touched()))
    points = points.select(*_POINT_COLUMNS, reach.cell().alias("cell"))

    def match_pairs(pairs: DataFrame) -> DataFrame:
        match_cols = {"distance": _squared_probe_distance(), "points": F.lit(1)}
        return pairs.where(reach.holds_point() & allowed).withColumns(match_cols)

    is_dense = F.col("count") > MAX_CELL_POINTS.of(points.sparkSession)
    dense_cells, metrics = checkpoint_with_metrics(
        points.groupBy("cell").count().where(is_dense), largest=F.max("count")
    )
    if not metrics["rows"]:
        return match_pairs(probes.join(points, "cell"))

    def join_dense_cells(df: DataFrame, how: str) -> DataFrame:
        return broadcast_or_salted_join(df, dense_cells, metrics["rows"], ["cell"], how)

    # Salt the join: a sparse cell next to a dense cluster receives all of that cluster's probes.
    sparse_pairs = salted_join(
        join_dense_cells(probes, "left_anti"),
        join_dense_cells(points, "left_anti"),
        ["cell"],
    )
    dense_points = join_dense_cells(points, "left_semi")
    curve_extents = {
        **reach.cell_sides,
        "t": reach.cell_sides["t"] * _TIME_SCALE_FACTOR,
    }
    tree = BoxTree.build(
        dense_points, curve_extents, _CELL_LABEL_KEY, metrics["largest"]
    )
    matches = match_pairs(sparse_pairs)
    for level_matches in _traverse_tree(
        join_dense_cells(probes, "left_semi"), tree, reach, allowed, examine
    ):
        matches = matches.unionByName(level_matches, allowMissingColumns=True)
    return matches


def _traverse_tree(
    probes: DataFrame,
    tree: BoxTree,
    reach: SearchRange,
    allowed: Column,
    examine: ExamineFn,
) -> Iterator[DataFrame]:
    """Yield the matches at each tree level, then the matching points in the expanded leaves.

    A non-null ``only_within`` marks a box whose points are already counted. Only points within
    that squared distance remain nearest-neighbour candidates.
    """

    def is_within_bound(squared_distance: Column) -> Column:
        return F.isnull("only_within") | (squared_distance <= F.col("only_within"))

    def repartition_by_probe(df: DataFrame) -> DataFrame:
        """Co-locate each probe's rows. The shuffle is cheaper before the join fans them out."""
        return df.repartition(shuffle_partition_count(df.sparkSession), "probe_id")

    is_candidate = (
        allowed & reach.touches_box() & is_within_bound(_squared_box_distance(gap))
    )
    frontier = probes.withColumn("only_within", F.lit(None).cast("double"))
    join_keys = ["cell"]
    for level in tree.levels:
        matches, to_expand = examine(
            level.join(repartition_by_probe(frontier), join_keys).where(is_candidate)
        )
        yield matches
        to_expand = stage(
            to_expand.select(*_PROBE_COLUMNS, "only_within", *_CELL_LABEL_KEY, "box")
        )
        frontier = to_expand.withColumnRenamed("box", "parent")
        join_keys = [*_CELL_LABEL_KEY, "parent"]

    yield (
        tree.join_points(repartition_by_probe(to_expand), [*_CELL_LABEL_KEY, "box"])
        .where(reach.holds_point() & is_within_bound(_squared_probe_distance()))
        .withColumns(
            {
                "distance": _squared_probe_distance(),
                "points": F.isnull("only_within").cast("int"),
            }
        )
    )
