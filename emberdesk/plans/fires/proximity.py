"""Spatiotemporal proximity analysis of detections: confirmations, new ignitions and fire events.

Distances are Euclidean in the latitude/longitude plane. All thresholds are inclusive.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.functions.geometry import MICRODEGREES_PER_DEGREE, floor_div
from emberdesk.functions.times import HOUR, MICROSECOND, epoch_micros
from emberdesk.operators.components import connected_components
from emberdesk.operators.neighbours import (
    SearchRange,
    count_neighbours,
    find_linked_labels,
)
from emberdesk.operators.skew import salted_join, ensure_parallelism
from emberdesk.plans.fires.detections import plane_position, read_hotspots
from emberdesk.storage import checkpoint, stage


def _read_points(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    """Read detections as ``id``, integer coordinates ``x``, ``y``, ``t`` and any extra columns."""
    coordinates = *plane_position(F.col("lon"), F.col("lat")), epoch_micros(
        F.col("data")
    ).alias("t")
    return stage(
        ensure_parallelism(read_hotspots(spark, source), "id").select(
            "id", *coordinates, *extra_columns
        )
    )


def _convert_thresholds(degrees: float, hours: float) -> tuple[int, int]:
    return round(degrees * MICRODEGREES_PER_DEGREE), hours * HOUR // MICROSECOND


def _space_time_cell(radius: int, time_window: int) -> Column:
    """Build a grid cell key, sized so that any two points in a cell are within both thresholds."""
    side_length = math.isqrt(radius**2 // 2) + 1
    cell_sizes = {"x": side_length, "y": side_length, "t": time_window + 1}
    return F.concat_ws(
        " ", *[floor_div(F.col(axis), size) for axis, size in cell_sizes.items()]
    )


def cross_satellite_confirmation(
    spark: SparkSession, source: str, *, degrees: float = 0.01, hours: float = 3
) -> DataFrame:
    """For each detection, summarise other satellites' detections nearby in space and time."""
    radius, time_window = _convert_thresholds(degrees, hours)
    points = _read_points(spark, source, "satelite")
    confirmations = count_neighbours(
        points.dropna(subset="satelite").withColumnRenamed("satelite", "label"),
        SearchRange(radius, -time_window, time_window),
        allowed=F.col("label") != F.col("probe_label"),
    )
    return points.join(confirmations, "id", "left").select(
        "id",
        F.zeroifnull("neighbours").alias("confirmations"),
        F.zeroifnull("labels").alias("satellites"),
        "nearest_id",
    )


def new_ignitions(
    spark: SparkSession, source: str, *, degrees: float = 0.02, hours: float = 72
) -> DataFrame:
    """Return detections with no other detection within ``degrees`` in the preceding ``hours``.

    Only the earliest detections in each grid cell can qualify, so only those are used as probes
    in the neighbour search.
    """
    radius, time_window = _convert_thresholds(degrees, hours)
    points = _read_points(spark, source, "data", "municipio").withColumn(
        "patch", _space_time_cell(radius, time_window)
    )
    earliest_per_cell = points.groupBy("patch").agg(F.min("t").alias("t"))
    candidates = checkpoint(
        salted_join(points, earliest_per_cell, ["patch", "t"], "left_semi")
    )
    ids_with_prior_detection = find_linked_labels(
        probes=candidates.withColumn("label", F.col("id")),
        points=points.withColumn("label", F.lit(0)),
        reach=SearchRange(radius, -time_window, -1),
        allowed=F.lit(True),
    ).select(F.col("probe_label").alias("id"))
    return candidates.join(ids_with_prior_detection, "id", "left_anti").select(
        "id", "data", "municipio"
    )


def fire_events(
    spark: SparkSession, source: str, *, degrees: float = 0.01, hours: float = 24
) -> DataFrame:
    """Cluster detections into fire events by transitive proximity in space and time.

    Connected components are computed over grid cells rather than individual detections. Cells
    are small enough that all detections in one are connected. Each cell has a bounded number of
    neighbours, so the graph stays small even where detections are dense.
    """
    radius, time_window = _convert_thresholds(degrees, hours)
    points = _read_points(spark, source, "lat", "lon", "data", "satelite")
    points = points.withColumn("label", _space_time_cell(radius, time_window))
    # Edges are undirected, so searching backwards in time is enough to find them all.
    edges = find_linked_labels(
        points,
        points,
        SearchRange(radius, -time_window, 0),
        allowed=F.col("label") != F.col("probe_label"),
    )
    components = connected_components(edges).toDF("label", "fire")
    return (
        salted_join(points, components, ["label"], "left")
        .groupBy(F.coalesce("fire", "label").alias("fire"))
        .agg(
            F.min("id").alias("fire_id"),
            F.count("*").alias("detections"),
            F.min("data").alias("started_at"),
            F.max("data").alias("ended_at"),
            F.min("lat").alias("south"),
            F.max("lat").alias("north"),
            F.min("lon").alias("west"),
            F.max("lon").alias("east"),
            F.count_distinct("satelite").alias("satellites"),
        )
        .drop("fire")
    )
