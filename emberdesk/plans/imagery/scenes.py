"""Decode satellite scene files into clear pixels on a common grid.

A pixel is clear if it is classified as vegetation, bare ground or water, and all three reflectances
are present and positive. Its ``x`` and ``y`` are in units of 1/512 degree east and north.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberdesk.operators.skew import (
    broadcast_or_salted_join,
    repartition_by_row_count,
    ensure_parallelism,
)
from emberdesk.plans.imagery.catalogue import SCENE_KEY, parse_items
from emberdesk.plans.imagery.patch_tasks import PATCH, SpectralIndex, cut_patches
from emberdesk.plans.imagery.raster_tasks import REFLECTANCE_BANDS, decode_scenes
from emberdesk.session import MAX_TASK_ROWS
from emberdesk.sinks.table import Table
from emberdesk.sources.file_tasks import CHECKSUM_MISMATCH
from emberdesk.sources.landing import share_out
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint_with_metrics, new_scratch_path

PIXEL_KEY = ("x", "y")

_ARRAY_COLUMNS = (*PIXEL_KEY, *REFLECTANCE_BANDS)
_WINDOW_SCHEMA = ", ".join(
    [
        "cena_id bigint, acquired_at timestamp_ntz, error string, pixels bigint",
        *[f"{name} array<bigint>" for name in _ARRAY_COLUMNS],
        "layer string",
    ]
)
_PATCH_SCHEMA = """patch_x bigint, patch_y bigint, places array<tinyint>, values array<double>,
    cena_id bigint, acquired_at timestamp_ntz, layer string"""

# This many array-packed pixels take roughly the same space as one narrow row.
_PIXELS_PER_ROW = 4


def _normalized_difference(high: str, low: str) -> Column:
    return (F.col(high) - F.col(low)) / (F.col(high) + F.col(low))


def _with_spectral_indices(pixels: DataFrame) -> DataFrame:
    """Add the vegetation index ``ndvi`` and the burn ratio ``nbr``."""
    return pixels.withColumns(
        {
            "ndvi": _normalized_difference("nir", "red"),
            "nbr": _normalized_difference("nir", "swir"),
        }
    )


def map_arrow_batches(
    df: DataFrame, func: Callable, schema_ddl: str, **arguments
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, passing the output schema as ``schema``."""
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(
        partial(func, schema=to_arrow_schema(schema), **arguments), schema
    )


def _repartition_by_size(
    scenes: DataFrame, file_size: Column, repartition_small: Callable
) -> DataFrame:
    """Repartition to limit the total file size per task, since tasks sort their pixels on write.

    Assumes one pixel per compressed byte. Falls back to ``repartition_small`` when the input
    needs no more partitions than the default parallelism.
    """
    spark = scenes.sparkSession
    task_fraction = F.least(
        F.zeroifnull(file_size) / (MAX_TASK_ROWS.of(spark) * _PIXELS_PER_ROW), F.lit(1)
    )
    (num_partitions,) = scenes.agg(F.ceil(F.zeroifnull(F.sum(task_fraction)))).first()
    is_small = num_partitions <= spark.sparkContext.defaultParallelism
    return repartition_small(scenes) if is_small else scenes.repartition(num_partitions)


class ClearPixels:
    """Clear pixels from a set of windows, shuffled as one row per patch rather than per pixel."""

    def __init__(self, windows: DataFrame):
        self._windows = windows
        (self._count,) = windows.agg(F.zeroifnull(F.sum("pixels"))).first()

    def patches(self, index: SpectralIndex, high: str, low: str) -> DataFrame:
        """Return one row per window and patch, with the ``index`` of two bands in ``values``."""
        bands = F.col(high).alias("high"), F.col(low).alias("low")
        windows = self._windows.select(
            SCENE_KEY, "acquired_at", "layer", "pixels", *PIXEL_KEY, *bands
        )
        return map_arrow_batches(
            windows.where(F.size("x") > 0), cut_patches, _PATCH_SCHEMA, index=index
        )

    def shuffle(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition rows of pixel arrays by ``keys``, sizing the shuffle by total pixel count."""
        return repartition_by_row_count(df, self._count // _PIXELS_PER_ROW, *keys)

    def stack(self, patches: DataFrame, time_col: str, *keys: str) -> DataFrame:
        """Repartition by patch and ``keys``, then sort each group by ``time_col`` and scene."""
        return self.shuffle(patches, *PATCH, *keys).sortWithinPartitions(
            *PATCH, *keys, time_col, SCENE_KEY
        )


class ProcessedScenes:
    """The ``pixels`` table in a directory: one row per scene window, with arrays of clear pixels.

    An unreadable scene has an ``error`` row instead. The table is partitioned by ``layer``, the
    quarter in which the scene was acquired.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self.folder = folder or new_scratch_path(spark, "imagery")
        self._table = Table(
            spark, f"{self.folder}/pixels", partition_by="layer", schema=_WINDOW_SCHEMA
        )

    def windows(self) -> DataFrame:
        return self._table.read()

    def clear_pixels(self, layers: Sequence[str] | None = None) -> ClearPixels:
        """Return the clear pixels of all scenes, optionally filtered to ``layers``."""
        windows = self.windows()
        return ClearPixels(
            windows if layers is None else windows.where(windows.layer.isin(layers))
        )

    def update(self, tables: SourceTables, downloads: DataFrame | None = None) -> None:
        """Decode unprocessed scenes and append them atomically.

        Uses the fetched scenes in ``downloads`` if given, otherwise the ``cena`` source table.
        """
        if downloads is None:
            digest = F.sha2("conteudo", 256)
            checksum_differs = digest != F.col("sha256")
            error = F.when(F.isnull("conteudo"), "no file").when(
                checksum_differs, CHECKSUM_MISMATCH
            )
            pending_df = self._unread(tables["cena"])
            file_size = F.octet_length("conteudo")
            parsed_df = parse_items(
                _repartition_by_size(
                    pending_df, file_size, lambda df: ensure_parallelism(df, SCENE_KEY)
                )
            )
            scenes = parsed_df.where(F.isnull("fault")).withColumns(
                {"error": error, "path": F.lit(None).cast("string")}
            )
        else:
            null_content = F.lit(None).cast("binary")
            repartitioned_df = _repartition_by_size(
                self._unread(downloads), F.col("size_bytes"), share_out
            )
            scenes = repartitioned_df.withColumn("conteudo", null_content)

        layer = F.format_string(
            "%d-Q%d", F.year("acquired_at"), F.quarter("acquired_at")
        )
        required_columns = [
            SCENE_KEY,
            "acquired_at",
            "bands",
            "dn_offset",
            "conteudo",
            "path",
            "error",
        ]
        files = scenes.select(*required_columns, layer.alias("layer"))
        self._table.append(map_arrow_batches(files, decode_scenes, _WINDOW_SCHEMA))

    def _unread(self, scenes: DataFrame) -> DataFrame:
        """Return the scenes that have not been decoded successfully yet.

        Anti-joins on IDs first to avoid shuffling every file when only a few scenes are new.
        """
        if not self._table.exists:
            return scenes
        processed_ids = (
            self.windows().where(F.isnull("error")).select(SCENE_KEY).distinct()
        )
        pending_ids, metrics = checkpoint_with_metrics(
            scenes.select(SCENE_KEY).join(processed_ids, SCENE_KEY, "left_anti")
        )
        return broadcast_or_salted_join(
            scenes, pending_ids, metrics["rows"], [SCENE_KEY], "left_semi"
        )


def imagery_scene_processing(
    spark: SparkSession,
    source: str,
    *,
    downloads: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Decode new scenes into the clear pixels used to build layers and detect burn scars.

    Files come from ``downloads`` (the output of ``imagery_scene_download``) if given, otherwise
    from the ``cena`` source table. Unreadable scenes are retried on the next run. Returns every
    scene processed so far, with either its ``error`` or its pixel counts and mean NDVI and NBR.
    """
    scenes = ProcessedScenes(spark, target)
    scenes.update(SourceTables(spark, source), downloads)
    exploded_pixel = F.posexplode_outer(F.arrays_zip(*REFLECTANCE_BANDS)).alias(
        "place", "pixel"
    )
    pixels = scenes.windows().select(
        SCENE_KEY, "acquired_at", "error", "pixels", exploded_pixel
    )
    window_pixel_count = F.when(F.zeroifnull("place") == 0, F.col("pixels"))
    return (
        _with_spectral_indices(pixels.select("*", "pixel.*"))
        .groupBy(SCENE_KEY, "acquired_at")
        .agg(
            F.when(F.bool_and(F.isnotnull("error")), F.max("error")).alias("error"),
            F.sum(window_pixel_count).alias("pixels"),
            F.count("place").alias("clear_pixels"),
            F.avg("ndvi").alias("mean_ndvi"),
            F.avg("nbr").alias("mean_nbr"),
        )
    )
