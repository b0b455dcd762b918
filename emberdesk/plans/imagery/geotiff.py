"""Strip-based GeoTIFF I/O: read 16-bit multiband scenes and encode single-band float tiles.

This module is pickled by value, so executors do not need the package installed.
"""

import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tag IDs, field types and tag values from the TIFF 6.0 and GeoTIFF specifications.
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
BANDS = 277
STRIP_ROWS = 278
STRIP_BYTES = 279
PLANAR = 284
PREDICTOR, SAMPLE_FORMAT = 317, 339
PIXEL_SCALE = 33550
TIEPOINT = 33922
GEO_KEYS = 34735
SHORT, LONG, DOUBLE = 3, 4, 12
UNCOMPRESSED, DEFLATE, OLD_DEFLATE = 1, 8, 32946
FLOATING_POINT, BAND_BY_BAND = 3, 2

_STRUCT_FORMATS = {SHORT: "H", LONG: "I", DOUBLE: "d"}
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}

# Geographic coordinates (EPSG:4326) with the PixelIsArea raster type.
_WGS84_GEO_KEYS = (1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326)


class UnreadableRasterError(Exception):
    """The file is corrupt or in an unsupported format. Storage failures raise ``OSError``."""


class Raster:
    """Reader for a file's first image, whose upper-left corner is ``west``, ``north`` (degrees)."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._order = _BYTE_ORDERS.get(self._read(0, 4))
        if self._order is None:
            raise UnreadableRasterError("no TIFF file")
        defaults = dict.fromkeys(
            (BANDS, COMPRESSION, PLANAR, PREDICTOR, SAMPLE_FORMAT), (1,)
        )
        tags = {**defaults, STRIP_ROWS: (2**32,), **self._directory()}
        try:
            self.width, self.height, self.bands = (
                tags[tag][0] for tag in (WIDTH, HEIGHT, BANDS)
            )
            self.west, self.north = tags[TIEPOINT][3:5]
            self._strips = list(
                zip(tags[STRIP_OFFSETS], tags[STRIP_BYTES], strict=True)
            )
            is_plain_uint16 = {*tags[BITS]} == {16} and {
                *tags[SAMPLE_FORMAT],
                *tags[PREDICTOR],
            } == {1}
        except (KeyError, ValueError) as error:
            raise UnreadableRasterError(
                "a required tag is missing or cut short"
            ) from error
        if not is_plain_uint16 or tags[COMPRESSION][0] not in (
            UNCOMPRESSED,
            DEFLATE,
            OLD_DEFLATE,
        ):
            raise UnreadableRasterError(
                "only unsigned 16-bit samples, plain or deflated, can be read"
            )
        self._is_deflated = tags[COMPRESSION][0] != UNCOMPRESSED
        self._planes = self.bands if tags[PLANAR][0] == BAND_BY_BAND else 1
        self._strip_rows = min(tags[STRIP_ROWS][0], self.height)
        has_valid_origin = abs(self.west) <= 360 and abs(self.north) <= 360
        if not (self.width and self.bands and self._strip_rows and has_valid_origin):
            raise UnreadableRasterError("the image has no extent or place")
        if len(self._strips) != self._planes * -(-self.height // self._strip_rows):
            raise UnreadableRasterError("the strips do not cover the image")

    def windows(self, window_pixels: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield windows of about ``window_pixels`` pixels.

        Each window is a row offset and an array of shape (bands, rows, columns).
        """
        strips_per_plane = len(self._strips) // self._planes
        window_rows = max(window_pixels // self.width, 1)
        step = max(window_rows // self._strip_rows, 1)
        for first_strip in range(0, strips_per_plane, step):
            strip_indices = range(
                first_strip, min(first_strip + step, strips_per_plane)
            )
            planes = [
                np.concatenate(
                    [
                        self._strip(plane * strips_per_plane + i, i)
                        for i in strip_indices
                    ]
                )
                for plane in range(self._planes)
            ]
            values = np.concatenate(planes, axis=2).transpose(2, 0, 1)
            for row in range(0, values.shape[1], window_rows):
                yield first_strip * self._strip_rows + row, values[
                    :, row : row + window_rows
                ]

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size > self._size:
            raise UnreadableRasterError("the file is cut short")
        return self._file.read_at(size, offset)

    def _unpack(self, fmt: str, offset: int) -> tuple:
        fmt = self._order + fmt
        return struct.unpack(fmt, self._read(offset, struct.calcsize(fmt)))

    def _directory(self) -> dict[int, tuple]:
        (ifd_offset,) = self._unpack("I", 4)
        (entry_count,) = self._unpack("H", ifd_offset)
        tags = {}
        for entry_offset in range(
            ifd_offset + 2, ifd_offset + 2 + 12 * entry_count, 12
        ):
            tag, field_type, count, value_offset = self._unpack("HHII", entry_offset)
            if count and field_type in (
                (DOUBLE,) if tag == TIEPOINT else (SHORT, LONG)
            ):
                fmt = f"{count}{_STRUCT_FORMATS[field_type]}"
                is_inline = struct.calcsize(fmt) <= 4
                tags[tag] = self._unpack(
                    fmt, entry_offset + 8 if is_inline else value_offset
                )
        return tags

    def _strip(self, index: int, index_in_plane: int) -> np.ndarray:
        row_count = min(
            self._strip_rows, self.height - index_in_plane * self._strip_rows
        )
        expected_bytes = 2 * row_count * self.width * (self.bands // self._planes)
        content = self._read(*self._strips[index])
        try:
            if self._is_deflated:
                content = zlib.decompressobj().decompress(content, expected_bytes + 1)
        except (zlib.error, OverflowError) as error:
            raise UnreadableRasterError(
                f"a strip cannot be inflated: {error}"
            ) from error
        if len(content) < expected_bytes:
            raise UnreadableRasterError("a strip is cut short")
        return np.frombuffer(content[:expected_bytes], f"{self._order}u2").reshape(
            row_count, self.width, -1
        )


def encode_tile(
    values: np.ndarray, west: float, north: float, pixel_degrees: float
) -> bytes:
    """Encode a single-band, north-up GeoTIFF in which NaN represents nodata."""
    strip = zlib.compress(values.astype("<f4").tobytes())
    tags = {
        WIDTH: (LONG, values.shape[1]),
        HEIGHT: (LONG, values.shape[0]),
        BITS: (SHORT, 32),
        COMPRESSION: (SHORT, DEFLATE),
        PHOTOMETRIC: (SHORT, 1),
        STRIP_OFFSETS: (LONG, 8),
        STRIP_ROWS: (LONG, values.shape[0]),
        STRIP_BYTES: (LONG, len(strip)),
        SAMPLE_FORMAT: (SHORT, FLOATING_POINT),
        PIXEL_SCALE: (DOUBLE, pixel_degrees, pixel_degrees, 0),
        TIEPOINT: (DOUBLE, 0, 0, 0, west, north, 0),
        GEO_KEYS: (SHORT, *_WGS84_GEO_KEYS),
    }
    data = strip + b"\0" * (len(strip) % 2)
    ifd = struct.pack("<H", len(tags))
    for tag, (field_type, *tag_values) in tags.items():
        packed = struct.pack(
            f"<{len(tag_values)}{_STRUCT_FORMATS[field_type]}", *tag_values
        )
        if len(packed) > 4:
            data, packed = data + packed, struct.pack("<I", 8 + len(data))
        ifd += struct.pack("<HHI4s", tag, field_type, len(tag_values), packed)
    return b"II*\0" + struct.pack("<I", 8 + len(data)) + data + ifd + bytes(4)
