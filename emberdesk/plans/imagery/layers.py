"""Build the map server's layers: one cloud-free NDVI mosaic per quarter."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.plans.imagery.catalogue import SCENE_KEY
from emberdesk.plans.imagery.patch_tasks import blend_patches, contrast
from emberdesk.plans.imagery.raster_tasks import (
    PIXELS_PER_DEGREE,
    TILE_PIXELS,
    write_tile,
)
from emberdesk.plans.imagery.scenes import (
    ClearPixels,
    ProcessedScenes,
    map_arrow_batches,
)
from emberdesk.sinks.table import Table
from emberdesk.sources.landing import map_rows
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import Location

TILE_KEY = ("layer", "level", "tile_x", "tile_y")

_TILE_SCHEMA = """level int, tile_x int, tile_y int, pixels bigint,
    mean_ndvi double, min_ndvi double, max_ndvi double, path string, layer string"""
_TILE_FRAGMENT_SCHEMA = "layer string, level int, tile_x int, tile_y int, places array<int>, ndvi array<double>"


def build_mosaic(pixels: ClearPixels) -> DataFrame:
    """Build each layer's tile pyramid: per-pixel medians at level 0, averaged at higher levels.

    Observations are partitioned by patch (one pixel of the coarsest level). This limits skew:
    even a single location covered by many scenes is spread across many tasks.
    """
    observations = pixels.stack(
        pixels.patches(contrast, "nir", "red"), "acquired_at", "layer"
    )
    return (
        pixels.shuffle(
            map_arrow_batches(observations, blend_patches, _TILE_FRAGMENT_SCHEMA),
            *TILE_KEY,
        )
        .groupBy(*TILE_KEY)
        .agg(F.collect_list(F.struct("places", "ndvi")).alias("pieces"))
        .select(
            *TILE_KEY,
            *[F.flatten(f"pieces.{name}").alias(name) for name in ("places", "ndvi")],
        )
    )


def write_tiles(tiles: DataFrame, output_dir: str) -> DataFrame:
    """Write tiles to ``<layer>/<level>/<x>/<y>.tif`` and return their paths and statistics."""
    tiles_with_stats = tiles.withColumns(
        {
            "pixels": F.size("ndvi").cast("bigint"),
            "mean_ndvi": F.aggregate("ndvi", F.lit(0.0), lambda acc, x: acc + x)
            / F.size("ndvi"),
            "min_ndvi": F.array_min("ndvi"),
            "max_ndvi": F.array_max("ndvi"),
        }
    )
    path = F.format_string("%s/%s/%d/%d/%d.tif", F.lit(output_dir), *TILE_KEY)
    arguments = [path, *map(F.col, (*TILE_KEY[1:], "places", "ndvi"))]
    return map_rows(
        tiles_with_stats, write_tile, arguments, "path string", drop=["places", "ndvi"]
    )


def _build_layer_index(tiles: DataFrame) -> DataFrame:
    """Return each layer's date range, tile count and the bounding box of its level 0 tiles."""
    year, quarter = (
        F.substring_index("layer", "-Q", part).cast("int") for part in (1, -1)
    )
    starts_on = F.make_date(year, 3 * quarter - 2, F.lit(1))
    tile_degrees = TILE_PIXELS / PIXELS_PER_DEGREE
    x, y = (
        F.when(F.col("level") == 0, F.col(axis) * tile_degrees) for axis in TILE_KEY[2:]
    )
    return tiles.groupBy("layer").agg(
        starts_on.alias("starts_on"),
        F.last_day(F.add_months(starts_on, 2)).alias("ends_on"),
        F.min(x).alias("west"),
        F.min(y).alias("south"),
        (F.max(x) + tile_degrees).alias("east"),
        (F.max(y) + tile_degrees).alias("north"),
        F.count("*").alias("tiles"),
    )


def publish_imagery_layers(
    spark: SparkSession,
    source: str,
    *,
    rebuild: bool = False,
    downloads: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build layers with new scenes (all layers if ``rebuild`` is set) and return every tile.

    ``target`` is the output directory of ``imagery_scene_processing``, which is updated first.
    Rasters are written to a new directory under ``rasters`` before their paths are committed
    atomically to the ``tiles`` table, so readers never see a partially updated layer. The
    ``layers`` table holds the layer index.
    """
    scenes = ProcessedScenes(spark, target)
    scenes.update(SourceTables(spark, source), downloads)
    tile_table = Table(
        spark, f"{scenes.folder}/tiles", partition_by="layer", schema=_TILE_SCHEMA
    )

    # Safe to collect: one row per quarter.
    scene_counts_df = (
        scenes.windows()
        .where(F.isnull("error"))
        .groupBy("layer")
        .agg(F.count_distinct(SCENE_KEY))
    )
    counts = dict(scene_counts_df.collect())
    published_counts = tile_table.notes.get("scenes", {})
    if stale_layers := [
        layer
        for layer, count in counts.items()
        if rebuild or count != published_counts.get(layer)
    ]:
        output_dir = Location(spark, scenes.folder) / "rasters" / uuid4().hex
        written_tiles = write_tiles(
            build_mosaic(scenes.clear_pixels(stale_layers)), output_dir.uri
        )
        tile_table.replace_partitions(
            written_tiles.select(*tile_table.read().columns),
            stale_layers,
            scenes=counts,
        )
    Table(spark, f"{scenes.folder}/layers").replace(
        _build_layer_index(tile_table.read())
    )
    return tile_table.read().select(
        *TILE_KEY, "pixels", "mean_ndvi", "min_ndvi", "max_ndvi"
    )
