"""Views of each routing report component across all cases, plus an enriched movement history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import SKIPPED_ACRONYMS, STATE_CODE, UNIT_AREAS
from emberdesk.plans.cases import lookups, milestones
from emberdesk.plans.cases.moves import CASE_KEY, filter_active_moves, read_moves
from emberdesk.sources.tables import SourceTables


def case_entry_and_exit(
    spark: SparkSession, source: str, *, areas: Sequence[str] = UNIT_AREAS
) -> DataFrame:
    """Return each case's first unit entry (time, area and recipient) and first exit time."""
    return milestones.first_entry(read_moves(spark, source), areas)


def case_area_milestones(
    spark: SparkSession, source: str, *, areas: Sequence[str] = UNIT_AREAS
) -> DataFrame:
    """Return the first arrival and the first exit from the unit, per case and unit area."""
    return milestones.area_milestones(read_moves(spark, source), areas)


def case_current_status(spark: SparkSession, source: str) -> DataFrame:
    """Return the moves flagged as current, with their origin and destination users and areas."""
    current_moves = filter_active_moves(read_moves(spark, source), current_only=True)
    enriched = milestones.describe_current(current_moves, SourceTables(spark, source))
    return enriched.select("move_id", CASE_KEY, *milestones.CURRENT_STATUS.values())


def case_previous_status(
    spark: SparkSession,
    source: str,
    *,
    skipped_acronyms: Sequence[str] = SKIPPED_ACRONYMS
) -> DataFrame:
    """Return each case's last non-skipped status before its latest move, with its recency."""
    ranked = milestones.rank_by_recency(read_moves(spark, source)).rows
    return milestones.previous_status(
        ranked, SourceTables(spark, source), skipped_acronyms
    )


def case_primary_client(spark: SparkSession, source: str) -> DataFrame:
    """Return each case's primary client, located by postal code, and its client link count."""
    tables = SourceTables(spark, source)
    enriched = lookups.with_client_location(
        milestones.primary_client(tables["processo_cliente"]), tables
    )
    return enriched.select(
        CASE_KEY,
        "cliente_id",
        "link_count",
        "action_flag",
        "client_municipality",
        "client_state",
    )


def case_catalog(
    spark: SparkSession, source: str, *, state_code: str = STATE_CODE
) -> DataFrame:
    """Return all cases enriched with family, group, type and municipality names."""
    return lookups.enrich_cases(SourceTables(spark, source), state_code)


def case_movement_history(spark: SparkSession, source: str) -> DataFrame:
    """Return all non-deleted moves with readable labels, ranked per case from newest to oldest."""
    moves = read_moves(spark, source)
    tables = SourceTables(spark, source)
    case_numbers = tables["processo"].select(
        CASE_KEY, F.col("numero").alias("case_number")
    )
    ranked = milestones.rank_by_recency(moves).look_up(case_numbers).rows
    return lookups.enrich_moves(ranked, tables).select(
        "move_id",
        CASE_KEY,
        "case_number",
        "recency",
        "moved_at",
        "from_area",
        "from_user",
        "to_area",
        "to_user",
        "status",
    )
