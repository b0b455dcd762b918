"""Grid-based fire analysis: heat maps, recurrent fires and dense zones."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.functions.geometry import CELL_COLUMNS, grid_cell
from emberdesk.operators.components import connected_components
from emberdesk.operators.skew import salted_join
from emberdesk.plans.fires.detections import read_hotspots
from emberdesk.storage import checkpoint, checkpoint_with_metrics

# The fire season begins in July.
_LAST_OFF_SEASON_MONTH = 6


def _explode_cell_offsets(offsets: Iterable[tuple[int, int]]) -> Column:
    """Generate one row per cell offset, with ``north`` and ``east`` columns."""
    structs = [
        F.struct(F.lit(n).alias("north"), F.lit(e).alias("east")) for n, e in offsets
    ]
    return F.inline(F.array(*structs))


def hotspot_density_grids(
    spark: SparkSession, source: str, *, cells_per_degree: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Build yearly heat maps at several resolutions, with cell and 3x3 neighbourhood counts."""
    resolution = F.col("cells_per_degree")
    is_centre = (F.col("north") == 0) & (F.col("east") == 0)
    return (
        read_hotspots(spark, source)
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .groupBy(resolution, "year", *grid_cell(resolution))
        .agg(
            F.count("*").alias("detections"), F.count_distinct("day").alias("fire_days")
        )
        # Replicate each cell's count to the nine neighbourhoods that contain it.
        .select("*", _explode_cell_offsets(product((-1, 0, 1), repeat=2)))
        .groupBy(
            resolution,
            "year",
            (F.col("cell_lat") + F.col("north")).alias("cell_lat"),
            (F.col("cell_lon") + F.col("east")).alias("cell_lon"),
        )
        .agg(
            F.max(F.when(is_centre, F.col("detections"))).alias("detections"),
            F.max(F.when(is_centre, F.col("fire_days"))).alias("fire_days"),
            F.sum("detections").alias("neighbourhood"),
        )
        .dropna(subset="detections")
    )


def recurrent_fire_cells(
    spark: SparkSession, source: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Find grid cells that burned in multiple years, with their mean fire return interval.

    A cell is flagged ``persistent`` (e.g. a kiln) if it burned in at least four years and at
    least a third of its fire days fall outside the fire season.
    """
    num_years = F.count_distinct("year")
    off_season_days = F.count_if(F.month("day") <= _LAST_OFF_SEASON_MONTH)
    month_bit = F.call_function("shiftleft", F.lit(1), F.month("day"))
    return (
        read_hotspots(spark, source)
        .groupBy(*grid_cell(cells_per_degree), "year", "day")
        .count()
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("count").alias("detections"),
            num_years.cast("int").alias("fire_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.try_divide(F.max("year") - F.min("year"), num_years - 1).alias(
                "mean_return_years"
            ),
            F.bit_count(F.bit_or(month_bit)).alias("months_of_year"),
            ((num_years >= 4) & (3 * off_season_days >= F.count("*"))).alias(
                "persistent"
            ),
        )
        .where(F.col("fire_years") >= 2)
    )


def dense_fire_zones(
    spark: SparkSession, source: str, *, cells_per_degree: int = 20, times_mean: int = 2
) -> DataFrame:
    """Group adjacent cells with at least ``times_mean`` times the mean count into zones."""

    def encode_node_id(lat: Column, lon: Column) -> Column:
        return lat.cast("long") * 2**32 + lon

    cells, metrics = checkpoint_with_metrics(
        read_hotspots(spark, source)
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("detections"))
        .withColumn("node", encode_node_id(*map(F.col, CELL_COLUMNS))),
        detections=F.zeroifnull(F.sum("detections")),
    )
    dense_cells = cells.where(
        F.col("detections").cast("decimal(19,0)") * metrics["rows"]
        >= times_mean * metrics["detections"]
    )
    # Adjacency is symmetric, so only four of the eight directions are needed.
    edges = (
        dense_cells.select(
            F.col("node").alias("start"),
            _explode_cell_offsets([(0, 1), (1, -1), (1, 0), (1, 1)]),
        )
        .select(
            "start",
            (F.col("start") + encode_node_id(F.col("north"), F.col("east"))).alias(
                "node"
            ),
        )
        .join(dense_cells, "node", "left_semi")
    )
    zone_members = checkpoint(
        dense_cells.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    zones = zone_members.groupBy("component").agg(
        F.min_by("cell_lat", "node").alias("zone_lat"),
        F.min_by("cell_lon", "node").alias("zone_lon"),
        F.count("*").alias("zone_cells"),
        F.sum("detections").alias("zone_detections"),
    )
    return salted_join(zone_members, zones, ["component"]).drop("component", "node")
