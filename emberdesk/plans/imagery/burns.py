"""Match satellite scenes to fire events and map burn scars."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.functions.geometry import floor_div
from emberdesk.functions.times import DAY, epoch_day
from emberdesk.operators.components import connected_components
from emberdesk.operators.skew import broadcast_or_salted_join, repartition_by_row_count
from emberdesk.plans.fires.proximity import fire_events
from emberdesk.plans.imagery.catalogue import (
    SCENE_KEY,
    BBOX_COLUMNS,
    imagery_metadata_harvest,
    imagery_scene_download,
)
from emberdesk.plans.imagery.patch_tasks import (
    BLOCK,
    BLOCK_PIXELS,
    NEIGHBOUR_OFFSETS,
    find_drops,
    join_in_blocks,
    thousandths,
)
from emberdesk.plans.imagery.raster_tasks import PIXELS_PER_DEGREE
from emberdesk.plans.imagery.scenes import (
    PIXEL_KEY,
    ClearPixels,
    ProcessedScenes,
    map_arrow_batches,
)
from emberdesk.sinks.table import Table
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import stage_with_metrics, new_scratch_path, stage

# Grid cell size for the spatial join of fires and scenes. Coordinates are clamped to the limit.
_CELL_DEGREES, _DEGREE_LIMIT = 0.5, 180

_BURNED_PIXEL_SCHEMA = "seen_on date, x int, y int, drop int, previous_on date"
_BLOCK_PIXEL_SCHEMA = (
    f"{_BURNED_PIXEL_SCHEMA}, block_x bigint, block_y bigint, first_x int, first_y int"
)


def _cell_index(degrees: Column) -> Column:
    clamped = F.least(F.greatest(degrees, F.lit(-_DEGREE_LIMIT)), F.lit(_DEGREE_LIMIT))
    return F.floor(clamped / _CELL_DEGREES)


def _explode_grid_cells(rows: DataFrame, box: Column) -> DataFrame:
    """Explode each row into one row per grid cell that its bounding ``box`` intersects."""
    rows = rows.withColumn(
        "cell_x",
        F.explode(F.sequence(_cell_index(box["west"]), _cell_index(box["east"]))),
    )
    y_indices = F.sequence(_cell_index(box["south"]), _cell_index(box["north"]))
    return rows.withColumn("cell_y", F.explode(y_indices))


def _footprints(catalogue: DataFrame) -> DataFrame:
    """Return scene footprints, splitting any that cross the antimeridian into two open-ended boxes.

    On the second box, ``other_start`` is the western bound of the first; otherwise it is infinity.
    """
    bbox = F.struct(*BBOX_COLUMNS, F.lit(math.inf).alias("other_start"))
    split_bboxes = F.array(
        bbox.withField("east", F.lit(math.inf)),
        bbox.withField("west", F.lit(-math.inf)).withField(
            "other_start", F.col("west")
        ),
    )
    bboxes = F.when(F.col("west") > F.col("east"), split_bboxes).otherwise(
        F.array(bbox)
    )
    footprint = F.explode(bboxes).alias("footprint")
    return catalogue.select(SCENE_KEY, "acquired_at", "cloud_cover", footprint)


def select_scenes(fires: DataFrame, catalogue: DataFrame, days: int) -> DataFrame:
    """Select the least cloudy pre-fire and post-fire scene within ``days`` of each fire."""
    acquired_at = F.col("acquired_at")
    max_gap = F.lit(days * DAY)
    scene_bbox = F.col("footprint")
    fire_bbox = F.col("box")

    def time_bucket(timestamp: Column) -> Column:
        return floor_div(epoch_day(timestamp), days)

    scene_cells, metrics = stage_with_metrics(
        _explode_grid_cells(_footprints(catalogue), scene_bbox).withColumn(
            "period", time_bucket(acquired_at)
        )
    )
    bbox = F.struct(*[F.col(side).cast("double").alias(side) for side in BBOX_COLUMNS])
    time_bounds = [
        F.col("started_at") - max_gap,
        F.col("started_at"),
        F.col("ended_at"),
    ]
    buckets = F.array_distinct(
        F.array(*map(time_bucket, [*time_bounds, F.col("ended_at") + max_gap]))
    )
    fire_cells = _explode_grid_cells(
        fires.select("fire_id", "started_at", "ended_at", bbox.alias("box")), fire_bbox
    )
    fire_cells = stage(fire_cells.withColumn("period", F.explode(buckets)))

    west, south = (
        F.greatest(scene_bbox[side], fire_bbox[side]) for side in ("west", "south")
    )
    east, north = (
        F.least(scene_bbox[side], fire_bbox[side]) for side in ("east", "north")
    )
    intersects = (
        (west <= east)
        & (south <= north)
        & (fire_bbox["east"] < scene_bbox["other_start"])
    )
    # Deduplicate pairs by keeping only the cell containing the intersection's south-west corner.
    is_reference_cell = (_cell_index(west) == F.col("cell_x")) & (
        _cell_index(south) == F.col("cell_y")
    )
    is_before = acquired_at < F.col("started_at")
    gap = F.when(is_before, F.col("started_at") - acquired_at).otherwise(
        acquired_at - F.col("ended_at")
    )
    sort_key = F.struct(
        F.isnull("cloud_cover"), "cloud_cover", gap, F.bitwise_not(SCENE_KEY)
    )
    return (
        broadcast_or_salted_join(
            fire_cells, scene_cells, metrics["rows"], ["cell_x", "cell_y", "period"]
        )
        .where(
            intersects & is_reference_cell & (gap > F.lit(0 * DAY)) & (gap <= max_gap)
        )
        .groupBy(
            "fire_id", F.when(is_before, "before").otherwise("after").alias("phase")
        )
        .agg(
            F.min_by(F.struct(SCENE_KEY, "acquired_at", "cloud_cover"), sort_key).alias(
                "chosen"
            ),
            F.count("*").alias("candidates"),
        )
        .select("fire_id", "phase", "chosen.*", "candidates")
    )


def fetch_scenes_for_fires(
    spark: SparkSession,
    source: str,
    *,
    address: str,
    first_day: date = date.min,
    last_day: date = date.max,
    days: int = 60,
    target: str | None = None,
) -> DataFrame:
    """Download only the least cloudy pre-fire and post-fire scene for each fire.

    Items listed by the provider at ``address`` from ``first_day`` to ``last_day`` are first
    upserted into the catalogue under ``target``. The files and download log are written there too.
    """
    target = target or new_scratch_path(spark, "imagery")
    catalogue = imagery_metadata_harvest(
        spark,
        source,
        address=address,
        first_day=first_day,
        last_day=last_day,
        target=target,
    )
    fire_scenes, metrics = stage_with_metrics(
        select_scenes(fire_events(spark, source), catalogue, days)
    )
    to_download = catalogue.join(
        fire_scenes.select(SCENE_KEY).distinct(), SCENE_KEY, "left_semi"
    )
    downloads = imagery_scene_download(to_download, address=address, target=target)
    download_results = downloads.select(SCENE_KEY, "status", "size_bytes")
    return broadcast_or_salted_join(
        fire_scenes, download_results, metrics["rows"], [SCENE_KEY]
    ).select(*fire_scenes.columns, "status", "size_bytes")


def burned_pixels(pixels: ClearPixels, least_drop: int, most_days: int) -> DataFrame:
    """Return pixels whose burn ratio (NBR, in thousandths) fell since their previous observation."""
    nbr = pixels.patches(thousandths, "nir", "swir")
    dated_nbr = nbr.withColumn("seen_on", F.col("acquired_at").cast("date"))
    time_series = pixels.stack(dated_nbr.drop("acquired_at", "layer"), "seen_on")
    return map_arrow_batches(
        time_series,
        find_drops,
        _BURNED_PIXEL_SCHEMA,
        least_drop=least_drop,
        most_days=most_days,
    )


def _with_scar_labels(burned: DataFrame) -> DataFrame:
    """Assign a ``scar`` label to each connected component of burned pixels.

    Connected pixels within a block are first collapsed into a single graph node, so only pixels
    on block boundaries need to be joined.
    """
    burned, metrics = stage_with_metrics(burned)
    block_columns = {
        f"block_{axis}": floor_div(F.col(axis), BLOCK_PIXELS) for axis in PIXEL_KEY
    }
    partitioned = repartition_by_row_count(
        burned.withColumns(block_columns), metrics["rows"], *BLOCK
    )
    local_components = map_arrow_batches(
        partitioned.sortWithinPartitions(*BLOCK, "y", "x"),
        join_in_blocks,
        _BLOCK_PIXEL_SCHEMA,
    )
    node_id = F.concat_ws(" ", epoch_day(F.col("seen_on")), "first_x", "first_y")
    burned = stage(local_components.select(*burned.columns, node_id.alias("node")))

    on_x_boundary, on_y_boundary = (
        F.pmod(axis, BLOCK_PIXELS).isin(0, BLOCK_PIXELS - 1) for axis in PIXEL_KEY
    )
    boundary_pixels = burned.where(on_x_boundary | on_y_boundary)
    neighbour_coords = [
        F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y"))
        for dx, dy in NEIGHBOUR_OFFSETS
    ]
    neighbours = boundary_pixels.select(
        "seen_on", F.inline(F.array(*neighbour_coords)), F.col("node").alias("other")
    )
    components = connected_components(
        neighbours.join(boundary_pixels, ["seen_on", *PIXEL_KEY]).select(
            "node", "other"
        )
    )
    labelled = broadcast_or_salted_join(
        burned, components, components.count(), ["node"], "left"
    )
    return labelled.withColumn("scar", F.coalesce("component", "node")).drop(
        "node", "component"
    )


def map_burn_scars(
    spark: SparkSession,
    source: str,
    *,
    least_drop: int = 270,
    most_days: int = 90,
    downloads: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Map areas burned between two satellite passes and count the detections in each scar.

    ``target`` is the output folder of ``imagery_scene_processing``, which is refreshed first.
    The ``burned_pixels`` and ``scars`` tables are written there. A scar is keyed by its date and
    the westernmost of its southernmost pixels.
    """
    tables = SourceTables(spark, source)
    scenes = ProcessedScenes(spark, target)
    scenes.update(tables, downloads)
    labelled_pixels = stage(
        _with_scar_labels(burned_pixels(scenes.clear_pixels(), least_drop, most_days))
    )
    anchor_pixel = F.min(F.struct("y", "x"))
    scars, metrics = stage_with_metrics(
        labelled_pixels.groupBy("scar", "seen_on").agg(
            *[anchor_pixel[axis].alias(f"scar_{axis}") for axis in PIXEL_KEY],
            F.count("*").alias("pixels"),
            F.max("drop").alias("max_drop"),
            F.min("previous_on").alias("earliest_on"),
        )
    )
    scar_key = ["seen_on", "scar_x", "scar_y"]
    keyed_pixels = broadcast_or_salted_join(
        labelled_pixels, scars, metrics["rows"], ["scar", "seen_on"]
    )
    pixels = Table(spark, f"{scenes.folder}/burned_pixels").replace(
        keyed_pixels.select(*PIXEL_KEY, "drop", "previous_on", *scar_key, "earliest_on")
    )

    pixel_coords = [
        F.floor(F.col(coord_column) * PIXELS_PER_DEGREE).cast("int").alias(axis)
        for coord_column, axis in zip(("lon", "lat"), PIXEL_KEY)
    ]
    hotspot_counts = (
        tables["foco_calor"]
        .groupBy(*pixel_coords, F.col("data").cast("date").alias("day"))
        .count()
    )
    detections_per_scar = (
        pixels.join(hotspot_counts, list(PIXEL_KEY))
        .where(F.col("day").between(F.col("earliest_on"), F.col("seen_on")))
        .groupBy(*scar_key)
        .agg(F.sum("count").alias("detections"))
    )
    scars_with_counts = (
        scars.drop("scar")
        .join(detections_per_scar, scar_key, "left")
        .fillna(0, "detections")
    )
    renamed = scars_with_counts.withColumnsRenamed({"scar_x": "x", "scar_y": "y"})
    return Table(spark, f"{scenes.folder}/scars").replace(renamed)
