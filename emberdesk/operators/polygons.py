"""Point-in-polygon join using exact integer arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.functions.geometry import floor_div
from emberdesk.operators.skew import salted_join
from emberdesk.storage import checkpoint_with_metrics

_TILE_KEY = ("_side", "_column", "_row")

# The longer side of a polygon's bounding box is two to four tiles long, so overlaps at most five.
_TILES_ACROSS = 4


def points_in_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each point (``x``, ``y``) to every polygon that contains it, boundary included.

    ``corners`` is an array of (``x``, ``y``) vertices in either winding order. Polygons may be
    concave and may overlap. Each is indexed on square tiles with a power-of-two side scaled to
    the polygon, which keeps tile counts and false positives low for both states and farms.
    """
    tiles, metrics = checkpoint_with_metrics(
        _tile_polygons(polygons), sides=F.collect_set("_side")
    )
    x, y = F.col("x"), F.col("y")
    tiled_points = points.withColumn(
        "_side", F.explode(F.lit(list(metrics["sides"])).cast("array<bigint>"))
    ).withColumns(
        {"_column": floor_div(x, F.col("_side")), "_row": floor_div(y, F.col("_side"))}
    )
    in_extent = x.between(F.col("_west"), F.col("_east")) & y.between(
        F.col("_south"), F.col("_north")
    )
    return (
        salted_join(tiled_points, tiles, _TILE_KEY)
        .where(in_extent & _contains_point(F.col("_edges"), x, y))
        .select(*points.columns, *polygons.drop("corners").columns)
    )


def _tile_polygons(polygons: DataFrame) -> DataFrame:
    """Return one row per polygon and tile, with the edges an eastward ray from the tile can hit."""
    corners = F.col("corners")
    tile_size = F.col("_side")
    max_extent = F.greatest(
        F.col("_east") - F.col("_west"), F.col("_north") - F.col("_south")
    )
    exponent = F.ceil(F.log2(F.greatest(max_extent / _TILES_ACROSS, F.lit(1.0))))

    def explode_tile_range(low: str, high: str) -> Column:
        return F.explode(
            F.sequence(
                floor_div(F.col(low), tile_size), floor_div(F.col(high), tile_size)
            )
        )

    def build_edge(corner: Column, i: Column) -> Column:
        return F.struct(
            corner.alias("a"), F.get(corners, (i + 1) % F.size(corners)).alias("b")
        )

    def may_intersect_ray(edge: Column) -> Column:
        return (
            (F.greatest(edge.a.x, edge.b.x) >= F.col("_column") * tile_size)
            & (F.greatest(edge.a.y, edge.b.y) >= F.col("_row") * tile_size)
            & (F.least(edge.a.y, edge.b.y) < (F.col("_row") + 1) * tile_size)
        )

    return (
        polygons.withColumns(
            {
                "_west": F.array_min(corners.x),
                "_east": F.array_max(corners.x),
                "_south": F.array_min(corners.y),
                "_north": F.array_max(corners.y),
            }
        )
        .withColumn("_side", F.pow(2, exponent).cast("long"))
        .withColumn("_row", explode_tile_range("_south", "_north"))
        .withColumn("_column", explode_tile_range("_west", "_east"))
        .withColumn(
            "_edges", F.filter(F.transform(corners, build_edge), may_intersect_ray)
        )
        .drop("corners")
    )


def _contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Test whether the point is on an edge or its eastward ray crosses an odd number of edges."""

    def cross_product(edge: Column) -> Column:
        return (edge.b.x - edge.a.x) * (y - edge.a.y) - (edge.b.y - edge.a.y) * (
            x - edge.a.x
        )

    def is_on_edge(edge: Column) -> Column:
        return (
            (cross_product(edge) == 0)
            & x.between(F.least(edge.a.x, edge.b.x), F.greatest(edge.a.x, edge.b.x))
            & y.between(F.least(edge.a.y, edge.b.y), F.greatest(edge.a.y, edge.b.y))
        )

    def crosses_ray(edge: Column) -> Column:
        return ((edge.a.y > y) != (edge.b.y > y)) & (
            (cross_product(edge) > 0) == (edge.b.y > edge.a.y)
        )

    return (F.size(F.filter(edges, crosses_ray)) % 2 == 1) | F.exists(edges, is_on_edge)
