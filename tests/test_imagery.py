"""Tests for scene cataloguing, download and processing. All items and files are synthetic."""

import hashlib
import json
import struct
import zlib
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from emberdesk.plans.imagery.burns import (
    select_scenes,
    fetch_scenes_for_fires,
    map_burn_scars,
)
from emberdesk.plans.imagery.catalogue import (
    imagery_metadata_harvest,
    imagery_scene_download,
)
from emberdesk.plans.imagery.geotiff import Raster, UnreadableRasterError
from emberdesk.plans.imagery.layers import publish_imagery_layers
from emberdesk.plans.imagery.scenes import imagery_scene_processing
from emberdesk.sources.tables import open_table
from tests.support import make_df, read_table_rows, values, write_tables

# Pixel values are (red, near infrared, short-wave infrared, scene class).
GREEN = (100, 300, 100, 4)
BURNT = (100, 100, 100, 5)
CLOUD = (100, 900, 100, 9)


def make_tiff(
    pixels, left=0, top=0, byte_order="<", planar=False, deflate=True, strip_rows=2
) -> bytes:
    """Encode a (rows, columns, bands) array as a GeoTIFF with its upper-left corner aligned to the grid."""
    image = np.array(pixels, f"{byte_order}u2")
    height, width, bands = image.shape
    planes = np.split(image, bands, axis=2) if planar else [image]
    start_rows = range(0, height, strip_rows)
    strips = [
        plane[row : row + strip_rows].tobytes()
        for plane in planes
        for row in start_rows
    ]
    strips = [zlib.compress(strip) if deflate else strip for strip in strips]
    sizes = [len(strip) for strip in strips]
    tags = {256: [width], 257: [height], 258: [16] * bands, 259: [8 if deflate else 1]}
    tags |= {
        273: [8 + sum(sizes[:n]) for n in range(len(sizes))],
        277: [bands],
        278: [strip_rows],
    }
    tags |= {279: sizes, 284: [1 + planar], 33922: [0, 0, 0, left / 512, top / 512, 0]}
    data = b"".join(strips)
    directory = struct.pack(f"{byte_order}H", len(tags))
    for tag, tag_values in tags.items():
        field_type, format_char = (12, "d") if tag == 33922 else (4, "I")
        value = struct.pack(f"{byte_order}{len(tag_values)}{format_char}", *tag_values)
        if len(value) > 4:
            data, value = data + value, struct.pack(f"{byte_order}I", 8 + len(data))
        directory += struct.pack(
            f"{byte_order}HHI4s", tag, field_type, len(tag_values), value
        )
    magic = b"II*\0" if byte_order == "<" else b"MM\0*"
    return magic + struct.pack(f"{byte_order}I", 8 + len(data)) + data + directory


def make_scene(
    cena_id, acquired_at, content=None, bbox=(0, 0, 1, 1), promised=None, **properties
) -> dict:
    asset = {
        "href": "a.tif",
        "eo:bands": [{"name": band} for band in ("red", "nir", "swir", "scl")],
    }
    if promised:
        asset["file:checksum"] = "1220" + hashlib.sha256(promised).hexdigest()
    item = {
        "bbox": bbox,
        "properties": {"datetime": acquired_at, **properties},
        "assets": {"data": asset},
    }
    published_at = datetime(2025, 1, cena_id)
    return dict(
        cena_id=cena_id,
        publicada_em=published_at,
        item=json.dumps(item),
        conteudo=content,
    )


def write_provider_folder(folder: Path, scenes: list[dict]) -> str:
    for scene in scenes:
        partition_dir = folder / f"items/day={scene['publicada_em']:%Y-%m-%d}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        line = json.dumps({**scene, "conteudo": None}, default=datetime.isoformat)
        (partition_dir / "items.json").write_text(line)
        if scene["conteudo"] is not None:
            (folder / f"scenes/{scene['cena_id']}").mkdir(parents=True, exist_ok=True)
            (folder / f"scenes/{scene['cena_id']}/a.tif").write_bytes(scene["conteudo"])
    return str(folder)


def decode_raster(content: bytes, window_pixels: int = 10) -> np.ndarray:
    windows = list(Raster(pa.BufferReader(content)).windows(window_pixels))
    assert [start for start, _ in windows[1:]] == [
        start + w.shape[1] for start, w in windows[:-1]
    ]
    return np.concatenate([window for _, window in windows], axis=1).transpose(1, 2, 0)


@pytest.mark.parametrize(
    "layout", [*product("<>", [False, True], [False, True], [1, 3, 99])]
)
def test_all_tiff_layouts_decode_to_same_image(layout):
    image = np.random.default_rng(0).integers(2**16, size=(7, 5, 4))
    assert (decode_raster(make_tiff(image, 0, 0, *layout)) == image).all()


def test_corrupt_tiff_raises_only_unreadable_raster_error():
    content = make_tiff([[GREEN, BURNT]] * 3)
    for offset in range(len(content)):
        with pytest.raises(UnreadableRasterError):
            decode_raster(content[:offset])
        for byte in (b"\0", b"\x0c", b"\xff"):
            try:
                decode_raster(content[:offset] + byte + content[offset + 1 :])
            except UnreadableRasterError:
                continue


def test_harvest_catalogues_valid_items_and_records_rejections(spark, tmp_path):
    time = "2024-03-01T22:30:00.5-03:00"
    scenes = [
        make_scene(1, time, bbox=[-10, 5, 0, 20, 6, 100]),
        make_scene(2, time, bbox=[179, 1, -179, 2]),
    ]
    scenes += [
        make_scene(3, "2024-02-30T00:00:00Z"),
        make_scene(4, "2024-03-01T00:00:00"),
    ]
    scenes += [
        make_scene(5, time, bbox=[1, 2, 3]),
        *[make_scene(n, time) for n in (6, 7, 8)],
    ]
    scenes[5]["item"], scenes[6]["item"] = scenes[5]["item"][:-1], None
    scenes[7]["item"] = scenes[7]["item"].replace("swir", "green")
    source = write_tables(tmp_path, cena=scenes)
    imagery_metadata_harvest(spark, source, last_day=date(2025, 1, 1), target=source)
    catalogue = imagery_metadata_harvest(
        spark, source, first_day=date(2025, 1, 2), target=source
    )
    assert values(
        catalogue.select("cena_id", "acquired_at", "west", "south", "east", "north")
    ) == [
        (1, datetime(2024, 3, 2, 1, 30, 0, 500_000), -10, 5, 20, 6),
        (2, datetime(2024, 3, 2, 1, 30, 0, 500_000), 179, 1, -179, 2),
    ]
    rejection_reasons = dict(
        values(open_table(spark, f"{source}/refused").select("cena_id", "fault"))
    )
    expected = [
        "no time",
        "no time",
        "no box",
        "no JSON",
        "no JSON",
        "a band is lacking",
    ]
    assert rejection_reasons == dict(enumerate(expected, 3))


def test_extracts_clear_pixels_from_downloaded_scenes(spark, tmp_path):
    row = [
        (1100, 1300, 1100, 6),
        (1100, 1300, 1100, 3),
        (0, 1300, 1100, 4),
        (900, 1300, 1100, 4),
    ]
    valid_tiff = make_tiff([row])
    time = "2024-03-01T00:00:00Z"
    scenes = [
        make_scene(1, time, valid_tiff, promised=valid_tiff, dn_offset=-1000),
        make_scene(2, time),
    ]
    scenes += [
        make_scene(3, time, valid_tiff, promised=b"another"),
        make_scene(4, time, b"<html>busy</html>"),
    ]
    address = write_provider_folder(tmp_path / "provider", scenes)
    target = str(tmp_path / "out")
    catalogue = imagery_metadata_harvest(
        spark, "unused", address=address, target=target
    )
    downloads = imagery_scene_download(catalogue, address=address, target=target)
    statuses = dict(values(downloads.select("cena_id", "status")))
    assert statuses == {1: "fetched", 2: "absent", 3: "mismatch", 4: "fetched"}

    processed = values(
        imagery_scene_processing(spark, target, downloads=downloads, target=target)
    )
    assert processed[0][2:] == (None, 4, 1, 0.5, 0.5)
    assert [(bool(row[2]), row[4]) for row in processed[1:]] == [(True, 0)] * 3


def test_sample_scene_with_checksum_is_readable_iff_checksum_matches(spark, medium):
    errors = dict(
        imagery_scene_processing(spark, medium).select("cena_id", "error").collect()
    )
    scenes = [
        scene for scene in read_table_rows(medium, "cena") if scene["cena_id"] in errors
    ]
    checksum_matches = {
        scene["cena_id"]: hashlib.sha256(scene["conteudo"] or b"").hexdigest()
        in scene["item"]
        for scene in scenes
        if "file:checksum" in scene["item"]
    }
    assert set(checksum_matches.values()) == {False, True}
    for cena_id, is_intact in checksum_matches.items():
        # Even with a valid checksum, a file's bands may differ from its item metadata.
        assert (errors[cena_id] is None or "bands" in errors[cena_id]) == is_intact


def test_publishes_median_composite_layers_incrementally(spark, tmp_path):
    def make_nir_scene(cena_id: int, day: str, *near_infrared: int) -> dict:
        row = [(100, value, 100, 4) if value else CLOUD for value in near_infrared]
        return make_scene(
            cena_id, f"2024-{day}T00:00:00Z", make_tiff([row], left=-2, top=0)
        )

    # NDVI is 0, 0.2, 0.5, 0.6 and 0.8 for NIR values of 100, 150, 300, 400 and 900.
    scenes = [
        make_nir_scene(1, "07-01", 900, 900, 0),
        make_nir_scene(2, "06-30", 300),
        make_nir_scene(3, "07-01", 100, 0, 0),
    ]
    scenes += [
        make_nir_scene(4, "08-01", 150, 400, 300),
        make_nir_scene(5, "09-30", 900, 0, 0),
    ]
    target = str(tmp_path / "out")
    publish_imagery_layers(
        spark, write_tables(tmp_path, cena=scenes[:2]), target=target
    )
    before = open_table(spark, f"{target}/tiles")
    tiles = publish_imagery_layers(
        spark, write_tables(tmp_path, cena=scenes), target=target
    )

    def make_pyramid(
        layer: str,
        tile_x: int,
        pixels: int,
        mean: float,
        minimum: float,
        maximum: float,
    ) -> list:
        overviews = [
            (layer, level, tile_x, -1, 1, mean, mean, mean) for level in (1, 2, 3)
        ]
        return [(layer, 0, tile_x, -1, pixels, mean, minimum, maximum), *overviews]

    expected = make_pyramid("2024-Q2", -1, 1, 0.5, 0.5, 0.5) + make_pyramid(
        "2024-Q3", 0, 1, 0.5, 0.5, 0.5
    )
    expected += make_pyramid("2024-Q3", -1, 2, 0.45, 0.2, 0.7)
    assert values(tiles) == [pytest.approx(row) for row in sorted(expected)]
    after = open_table(spark, f"{target}/tiles")
    assert values(before.intersect(after).select("layer").distinct()) == [("2024-Q2",)]
    assert values(open_table(spark, f"{target}/layers"))[1] == (
        *("2024-Q3", date(2024, 7, 1), date(2024, 9, 30)),
        *(-0.5, -0.5, 0.5, 0, 8),
    )

    raster = Path(urlparse(after.where("pixels = 2").first()["path"]).path).read_bytes()
    image = np.frombuffer(zlib.decompressobj().decompress(raster[8:]), "<f4").reshape(
        256, 256
    )
    assert (image[0, 254:].tolist(), np.isfinite(image).sum()) == (
        pytest.approx([0.2, 0.7]),
        2,
    )
    assert struct.pack("<6d", 0, 0, 0, -0.5, 0, 0) in raster


def test_burn_scars_merge_diagonally_and_across_scenes_with_inclusive_thresholds(
    spark, tmp_path
):
    # The scaled NBR is 500 for green, 0 for burnt, and 230 and 231 for these two pixels.
    barely_burnt = (100, 1230, 770, 4)
    barely_unburnt = (100, 1231, 769, 4)
    same_day_pixels = [[CLOUD] * 4 + [GREEN], [GREEN, BURNT] + [CLOUD] * 3]
    scenes = [
        make_scene(
            1, "2024-01-01T10:00:00Z", make_tiff([[GREEN] * 7] * 2, left=-1, top=1)
        ),
        make_scene(
            2,
            "2024-03-31T10:00:00Z",
            make_tiff([[BURNT, GREEN, barely_unburnt, barely_burnt, BURNT]], -1, 1),
        ),
        make_scene(3, "2024-03-31T09:00:00Z", make_tiff(same_day_pixels, -1, 1)),
        make_scene(4, "2024-04-01T10:00:00Z", make_tiff([[BURNT]], left=5, top=1)),
    ]
    times = [datetime(2024, 1, 1), datetime(2024, 3, 31, 23, 59), datetime(2024, 4, 1)]
    fires = [
        {"lon": Decimal("-0.000001"), "lat": Decimal(0), "data": time} for time in times
    ]
    source = write_tables(tmp_path, cena=scenes, foco_calor=fires)
    assert values(map_burn_scars(spark, source, target=source)) == [
        (date(2024, 3, 31), 0, -1, 2, 500, date(2024, 1, 1), 2),
        (date(2024, 3, 31), 2, 0, 1, 270, date(2024, 1, 1), 0),
    ]
    burned_pixels = open_table(spark, f"{source}/burned_pixels").select(
        "x", "y", "scar_x"
    )
    assert values(burned_pixels) == [(-1, 0, 0), (0, -1, 0), (2, 0, 2)]


def test_fetches_least_cloudy_scenes_before_and_after_fire(spark, tmp_path):
    def make_candidate(
        cena_id: int, time: str, cloud_cover: float | None, content=b"file", **options
    ) -> dict:
        return make_scene(
            cena_id,
            f"2024-{time}Z",
            content,
            **{"eo:cloud_cover": cloud_cover},
            **options,
        )

    scenes = [
        make_candidate(1, "01-01T00:00:00", 9),
        make_candidate(2, "02-29T00:00:00", None),
    ]
    scenes += [
        make_candidate(3, "03-01T00:00:00", 0),
        make_candidate(4, "03-02T00:00:00", 5),
    ]
    scenes += [
        make_candidate(5, "03-02T00:00:00", 5, None),
        make_candidate(6, "04-30T00:00:00", 5),
    ]
    scenes += [
        make_candidate(7, "04-30T00:00:01", 0),
        make_candidate(8, "03-02T00:00:00", 0, bbox=[0, 0, 0.999, 1]),
    ]
    fire = {"id": 7, "lat": Decimal(1), "lon": Decimal(1), "data": datetime(2024, 3, 1)}
    source = write_tables(tmp_path, foco_calor=[fire])
    address = write_provider_folder(tmp_path / "provider", scenes)
    fetched = fetch_scenes_for_fires(
        spark, source, address=address, target=f"{source}/out"
    )
    assert values(fetched.drop("acquired_at")) == [
        (7, "after", 5, 5, 3, "absent", None),
        (7, "before", 1, 9, 2, "fetched", 4),
    ]
    assert [file.parent.name for file in (tmp_path / "out/scenes").rglob("*.tif")] == [
        "1"
    ]


def test_deduplicates_candidate_scenes_across_grid_cells_and_antimeridian(
    spark, as_if_huge
):
    bbox_schema = "west double, south double, east double, north double"
    noon = datetime(2024, 1, 1, 12)
    lon_ranges = {1: (-1.0, 3.0), 2: (0.5, 1.5), 3: (-179.0, -178.0), 4: (2.0, 2.0)}
    fires = [
        (fire_id, west, 0.0, east, 2.0, noon, noon)
        for fire_id, (west, east) in lon_ranges.items()
    ]
    antimeridian_scene = (9, 2.0, 0.0, 0.0, 2.0, datetime(2024, 1, 1), None)
    time_schema = "started_at timestamp_ntz, ended_at timestamp_ntz"
    selected = select_scenes(
        make_df(spark, fires, f"fire_id long, {bbox_schema}, {time_schema}"),
        make_df(
            spark,
            [antimeridian_scene],
            f"cena_id long, {bbox_schema}, acquired_at timestamp_ntz, cloud_cover int",
        ),
        days=60,
    )
    assert values(selected.select("fire_id", "candidates")) == [(1, 1), (3, 1), (4, 1)]
