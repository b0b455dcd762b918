"""Executor-side functions that extract clear pixels from scenes and write raster tiles.

This module is pickled by value, so executors do not need the package installed.
"""

import sys
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from emberdesk.plans.imagery.geotiff import Raster, UnreadableRasterError, encode_tile
from emberdesk.sources.file_tasks import write_atomically, open_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIXELS_PER_DEGREE = 512
TILE_PIXELS = 256

# The red, near-infrared and short-wave infrared bands, and the scene classification band.
REFLECTANCE_BANDS = ("red", "nir", "swir")
CLASSIFICATION_BAND = "scl"

# Classes in which the surface is visible: vegetation, bare ground and water.
CLEAR_CLASSES = (4, 5, 6)

# Approximate maximum number of pixels per output row, and also per output batch.
WINDOW_PIXELS = 2**18


def _read_clear_pixels(scene: dict) -> Iterator[dict]:
    """Validate that the entire scene file is readable, then yield each window's clear pixels."""
    content, bands = scene["conteudo"], scene["bands"]
    with (
        open_file(scene["path"]) if content is None else pa.BufferReader(content)
    ) as file:
        raster = Raster(file)
        if raster.bands != len(bands):
            raise UnreadableRasterError(
                f"the file has {raster.bands} bands, its item {len(bands)}"
            )
        deque(raster.windows(WINDOW_PIXELS), maxlen=0)

        left, top = (
            round(degrees * PIXELS_PER_DEGREE)
            for degrees in (raster.west, raster.north)
        )
        for row_offset, values in raster.windows(WINDOW_PIXELS):
            digital_numbers = values[[bands.index(name) for name in REFLECTANCE_BANDS]]
            reflectances = digital_numbers.astype(np.int64) + scene["dn_offset"]
            has_data = ((digital_numbers != 0) & (reflectances > 0)).all(axis=0)
            is_clear = np.isin(values[bands.index(CLASSIFICATION_BAND)], CLEAR_CLASSES)
            rows, columns = np.nonzero(has_data & is_clear)
            yield {
                "pixels": has_data.size,
                "x": left + columns,
                "y": top - 1 - row_offset - rows,
                **dict(zip(REFLECTANCE_BANDS, reflectances[:, rows, columns])),
            }


def _windows(scene: dict) -> Iterator[dict]:
    try:
        yield from [{}] if scene["error"] else _read_clear_pixels(scene)
    except UnreadableRasterError as error:
        yield {"error": str(error)}


def decode_scenes(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode each scene into one row per window, or a single ``error`` row if it is unreadable."""
    rows, pixel_count = [], 0
    for batch in batches:
        for i in range(len(batch)):
            (scene,) = batch.slice(i, 1).to_pylist()
            metadata = {name: scene.get(name) for name in schema.names}
            for window in _windows(scene):
                rows.append(metadata | window)
                if (
                    pixel_count := pixel_count + window.get("pixels", 1)
                ) >= WINDOW_PIXELS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, pixel_count = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def write_tile(
    target: str,
    level: int,
    tile_x: int,
    tile_y: int,
    places: np.ndarray,
    values: np.ndarray,
) -> dict:
    """Write a tile atomically. ``places`` holds row-major pixel offsets from the upper left."""
    image = np.full(TILE_PIXELS**2, np.nan)
    image[places] = values
    pixel_degrees = 2**level / PIXELS_PER_DEGREE
    west = tile_x * TILE_PIXELS * pixel_degrees
    north = (tile_y + 1) * TILE_PIXELS * pixel_degrees
    return write_atomically(
        [encode_tile(image.reshape(TILE_PIXELS, -1), west, north, pixel_degrees)],
        target,
    )
