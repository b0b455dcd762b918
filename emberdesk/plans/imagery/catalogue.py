"""Ingest a provider's satellite scene catalogue and download its scenes.

Metadata follows the STAC specification. A provider's ``address`` is a folder or bucket containing::

    items/day=<yyyy-MM-dd>/*      JSON Lines with cena_id, publicada_em and the raw item
    scenes/<cena_id>/<href>       the GeoTIFF asset referenced by the item
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.functions.hints import prevent_filter_pushdown
from emberdesk.functions.times import parse_utc
from emberdesk.plans.imagery.raster_tasks import CLASSIFICATION_BAND, REFLECTANCE_BANDS
from emberdesk.sinks.keyed_table import KeyedTable
from emberdesk.sinks.table import Table
from emberdesk.sources.file_tasks import CHECKSUM_MISMATCH
from emberdesk.sources.landing import fetch_files, sanitize_filename
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint, new_scratch_path

SCENE_KEY = "cena_id"
BBOX_COLUMNS = ("west", "south", "east", "north")

DOWNLOAD_TIMEOUT_S = 3_600

_ITEM_SCHEMA = """
    bbox array<double>,
    properties struct<
        datetime: string, dn_offset: int, `eo:cloud_cover`: double, `grid:code`: string,
        platform: string
    >,
    assets struct<
        data: struct<href: string, `eo:bands`: array<struct<name: string>>, `file:checksum`: string>
    >"""

_RFC_3339 = r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)\z"


def parse_items(items: DataFrame) -> DataFrame:
    """Parse the STAC JSON in ``item`` into scene columns, with any validation error in ``fault``."""
    item = F.col("parsed")
    bbox = item["bbox"]
    properties = item["properties"]
    asset = item["assets"]["data"]
    # A bbox is either 2D or 3D, so its second corner starts halfway through the array.
    num_dims = F.shiftright(F.array_size(bbox), 1)
    datetime_str = F.when(
        properties["datetime"].rlike(_RFC_3339), F.upper(properties["datetime"])
    )
    # Checksums are multihash-encoded; the 1220 prefix identifies SHA-256.
    sha256 = F.regexp_replace(F.lower(asset["file:checksum"]), r"\A1220", "")
    metadata_columns = {
        "acquired_at": parse_utc(datetime_str),
        **{
            side: F.get(bbox, index)
            for side, index in zip(BBOX_COLUMNS, (0, 1, num_dims, num_dims + 1))
        },
        "cloud_cover": properties["eo:cloud_cover"],
        "platform": properties["platform"],
        "grid_code": properties["grid:code"],
        "bands": asset["eo:bands"]["name"],
        "dn_offset": F.zeroifnull(properties["dn_offset"]),
        "file_name": sanitize_filename(F.coalesce(asset["href"], F.lit("scene.tif"))),
        "sha256": sha256,
    }
    has_valid_bbox = F.array_size(bbox).isin(4, 6) & F.forall(bbox, F.isnotnull)
    missing_bands = F.array_except(
        F.lit([*REFLECTANCE_BANDS, CLASSIFICATION_BAND]), "bands"
    )
    validation_error = (
        F.when(F.try_parse_json("item").isNull(), "no JSON")
        .when(~has_valid_bbox.eqNullSafe(True), "no box")
        .when(F.isnull("acquired_at"), "no time")
        .when(~F.array_size(missing_bands).eqNullSafe(0), "a band is lacking")
    )
    return (
        items.withColumn(
            "parsed", prevent_filter_pushdown(F.from_json("item", _ITEM_SCHEMA))
        )
        .withColumns(metadata_columns)
        .withColumn("fault", validation_error)
        .drop("parsed")
    )


def imagery_metadata_harvest(
    spark: SparkSession,
    source: str,
    *,
    address: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
    target: str | None = None,
) -> DataFrame:
    """Upsert the items listed in a date range into the scene catalogue and return the catalogue.

    Items are read from the provider's ``address`` if given, or else the ``cena`` source table.
    Under ``target``, valid items go to ``catalogue`` and invalid items are quarantined in
    ``refused`` with their validation error. A bbox with west > east crosses the antimeridian.
    """
    target = target or new_scratch_path(spark, "imagery")
    if address:
        schema = "cena_id bigint, publicada_em timestamp_ntz, item string, day date"
        raw_items = spark.read.schema(schema).json(f"{address}/items")
    else:
        raw_items = SourceTables(spark, source)["cena"].withColumn(
            "day", F.col("publicada_em").cast("date")
        )
    items = raw_items.where(
        F.col("day").between(first_day.isoformat(), last_day.isoformat())
    )
    parsed_items = checkpoint(
        parse_items(items.select(SCENE_KEY, "publicada_em", "item"))
    )

    invalid_items = parsed_items.dropna(subset="fault").select(
        SCENE_KEY, "publicada_em", "item", "fault"
    )
    KeyedTable(spark, f"{target}/refused", [SCENE_KEY]).upsert(
        invalid_items, cleared=parsed_items
    )
    catalogue = KeyedTable(spark, f"{target}/catalogue", [SCENE_KEY])
    catalogue.upsert(
        parsed_items.where(F.isnull("fault")).drop("item", "fault"),
        cleared=invalid_items,
    )
    return catalogue.read()


def _download_status() -> Column:
    return (
        F.when(F.isnotnull("path"), "fetched")
        .when(F.col("error") == CHECKSUM_MISMATCH, "mismatch")
        .otherwise("absent")
    )


def imagery_scene_download(
    catalogue: DataFrame,
    *,
    address: str,
    target: str,
    max_cloud_cover: float | None = None,
    timeout_s: float = DOWNLOAD_TIMEOUT_S,
) -> DataFrame:
    """Download catalogue scenes, optionally filtered by cloud cover, and verify their checksums.

    Returns each scene with its ``status`` (fetched, absent or mismatch) and either a file ``path``
    or an ``error``. The result is also written to the ``downloads`` table under ``target``. Reruns
    download only missing files and re-verify existing ones.
    """
    if max_cloud_cover is not None:
        catalogue = catalogue.where(F.zeroifnull("cloud_cover") <= max_cloud_cover)
    url = F.format_string("%s/scenes/%d/%s", F.lit(address), SCENE_KEY, "file_name")
    manifest = catalogue.withColumns(
        {"arquivo_id": F.col(SCENE_KEY), "nome": F.col("file_name"), "url": url}
    )
    download_results = fetch_files(manifest, f"{target}/scenes", timeout_s).drop(
        "arquivo_id", "nome"
    )
    downloads_table = Table(catalogue.sparkSession, f"{target}/downloads")
    return downloads_table.replace(
        download_results.withColumn("status", _download_status())
    )
