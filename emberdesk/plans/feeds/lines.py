"""Jobs for feed lines already split into columns. An invalid line does not fail the batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import STATE
from emberdesk.operators.skew import ensure_parallelism
from emberdesk.plans.feeds.cleaning import OK, OTHER_STATE, filter_state, validate_lines
from emberdesk.sinks.hotspot_table import KEY, LABEL_MAX_LENGTHS, HotspotTable
from emberdesk.sinks.table import Table
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint, new_scratch_path


def validate_hotspot_lines(
    spark: SparkSession, source: str, *, state: str = STATE, target: str | None = None
) -> DataFrame:
    """Validate every feed line and parse it into typed values.

    Writes two tables under ``target``: ``valid`` holds the parsed valid lines, and ``quarantine``
    holds the state's invalid lines with their raw values and ``verdict``.
    """
    target = target or new_scratch_path(spark, "validation")
    lines = ensure_parallelism(
        SourceTables(spark, source)["foco_linha"], "linha_id"
    ).distinct()
    validated = checkpoint(validate_lines(lines, state))
    verdict = F.col("verdict")
    valid = validated.where(verdict == OK).select(
        "linha_id", "feed", "periodo", "detection.*"
    )
    Table(spark, f"{target}/valid").replace(valid)
    quarantined = validated.where(~verdict.isin(OK, OTHER_STATE)).drop("detection")
    Table(spark, f"{target}/quarantine").replace(quarantined)
    return validated.select(
        "linha_id", "verdict", *[f"detection.{name}" for name in KEY]
    )


def append_new_hotspots(
    spark: SparkSession, source: str, *, state: str = STATE, target: str | None = None
) -> DataFrame:
    """Insert valid feed lines with new keys into the hotspot table and return the inserted rows.

    Duplicate keys keep the line with the lowest ``linha_id``. If ``target`` has no hotspot table
    yet, it is initialized from the source's hotspots.
    """
    table = HotspotTable(spark, target or new_scratch_path(spark, "fires"))
    table.inherit(source)
    lines = ensure_parallelism(
        filter_state(SourceTables(spark, source)["foco_linha"], state)
    )
    valid = validate_lines(lines, state).where(F.col("verdict") == OK)
    last_stored_id = table.last_id
    table.insert_ignore(
        valid.select("linha_id", "feed", "detection.*"),
        ["linha_id"],
        number_by="linha_id",
    )
    inserted = table.read().where(F.col("id") > last_stored_id)
    return inserted.select(
        "id", "linha_id", *KEY, *LABEL_MAX_LENGTHS, "geom.x", "geom.y"
    )
