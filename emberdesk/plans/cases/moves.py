"""Movement log reader, standardized column names and filters shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.functions.text import is_non_empty
from emberdesk.operators.timeline import Timeline
from emberdesk.sources.tables import SourceTables

CASE_KEY = "processo_id"

# Sort key for a case's moves. The ID reflects insertion order and breaks ties.
MOVE_ORDER = ("moved_at", "move_id")

_COLUMN_RENAMES = {
    "data_hora": "moved_at",
    "area_usuario_inicio_id": "from_area_id",
    "area_usuario_destino_id": "to_area_id",
    "usuario_inicio_id": "from_user_id",
    "usuario_destino_id": "to_user_id",
}


def conform_moves(raw_moves: DataFrame) -> DataFrame:
    """Standardize the column names of a batch or streaming ``movimento_processo`` DataFrame."""
    return raw_moves.withColumnsRenamed(_COLUMN_RENAMES)


def read_moves(spark: SparkSession, source: str) -> DataFrame:
    """Read the full movement log."""
    return conform_moves(SourceTables(spark, source)["movimento_processo"])


def is_undeleted() -> Column:
    """Check that a move is not soft-deleted. As a filter, this also excludes null flags."""
    return F.col("excluido") != 1


def enters_areas(areas: Sequence[str]) -> Column:
    """Check whether a move's destination is in ``areas``; null if the destination is null."""
    return F.col("to_area_id").isin(*areas)


def leaves_areas(areas: Sequence[str]) -> Column:
    """Check whether a move goes from one of ``areas`` to a non-null destination outside them."""
    return F.col("from_area_id").isin(*areas) & ~enters_areas(areas)


def moves_into_areas(moves: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Return moves into ``areas`` that have a case ID, including soft-deleted moves."""
    return moves.where(is_non_empty(CASE_KEY) & enters_areas(areas))


def filter_active_moves(moves: DataFrame, current_only: bool = False) -> DataFrame:
    """Return non-deleted moves that have a case ID, optionally only those flagged as current."""
    active_moves = moves.where(is_non_empty(CASE_KEY) & is_undeleted())
    return (
        active_moves.where(F.col("fim_da_fila") == 1) if current_only else active_moves
    )


def filter_timed_moves(moves: DataFrame) -> DataFrame:
    """Return active moves that have a timestamp and can therefore be ordered within a case."""
    return filter_active_moves(moves).where(F.col("moved_at").isNotNull())


def filter_routed_moves(moves: DataFrame) -> DataFrame:
    """Return active moves that have both a timestamp and a destination."""
    return filter_timed_moves(moves).where(F.col("to_area_id").isNotNull())


def case_timeline(moves: DataFrame) -> Timeline:
    """Build an ordered timeline of moves per case. Hot keys are split into slices."""
    return Timeline.of(moves, [CASE_KEY], MOVE_ORDER)


def cases_reaching(moves: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Return distinct cases with any move into ``areas``, flagged as ``reached_unit``."""
    cases = moves_into_areas(moves, areas).select(CASE_KEY).distinct()
    return cases.withColumn("reached_unit", F.lit(True))
