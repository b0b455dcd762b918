"""Streaming jobs that track case positions and overdue cases from the movement log."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberdesk.defaults import AS_OF, UNIT_AREAS
from emberdesk.functions.geometry import floor_div
from emberdesk.functions.times import epoch_day, timestamp_literal
from emberdesk.plans.cases.moves import (
    CASE_KEY,
    MOVE_ORDER,
    conform_moves,
    enters_areas,
    filter_timed_moves,
)
from emberdesk.sinks.keyed_table import KeyedTable
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import new_scratch_path
from emberdesk.streaming.journal import Journal
from emberdesk.streaming.runs import (
    BATCH_BYTES,
    PROGRESS_FOLDER,
    run_available_now,
    foreach_batch_writer,
    read_table_stream,
    merge_batch,
)

DEADLINE_DAYS = 30


def position_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``keep_case_positions``."""
    return KeyedTable(spark, f"{target}/positions", [CASE_KEY])


def keep_case_positions(
    log_df: DataFrame,
    target: str,
    areas: Sequence[str] = UNIT_AREAS,
    progress: str = PROGRESS_FOLDER,
) -> DataStreamWriter:
    """Build a writer that maintains the ``positions`` table under ``target``.

    The table holds each case's latest move and the time it first entered the unit.
    State is one small row per case, and moves are partially aggregated before the shuffle.
    Spark rolls back the state before replaying a batch, so moves are not double-counted.
    """
    last_move = F.max(
        F.struct(*MOVE_ORDER, "to_area_id", "to_user_id", "status_processo_id")
    )
    positions_df = (
        filter_timed_moves(conform_moves(log_df))
        .groupBy(CASE_KEY)
        .agg(
            F.count("*").alias("moves"),
            last_move["move_id"].alias("last_move_id"),
            last_move["moved_at"].alias("last_at"),
            last_move["to_area_id"].alias("area_id"),
            last_move["to_user_id"].alias("user_id"),
            last_move["status_processo_id"].alias("status_processo_id"),
            F.min(F.when(enters_areas(areas), F.col("moved_at"))).alias(
                "first_unit_at"
            ),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(position_table(log_df.sparkSession, target), batch_df, batch_id)

    return foreach_batch_writer(
        positions_df, f"{target}/{progress}", upsert_batch, mode="update"
    )


def stream_case_positions(
    spark: SparkSession,
    source: str,
    *,
    areas: Sequence[str] = UNIT_AREAS,
    batch_bytes: int = BATCH_BYTES,
    target: str | None = None,
) -> DataFrame:
    """Stream the movement log into a table of each case's current position."""
    target = target or new_scratch_path(spark, "positions")
    log_df, progress = read_table_stream(
        SourceTables(spark, source), "movimento_processo", target, batch_bytes, *areas
    )
    run_available_now(keep_case_positions(log_df, target, areas, progress))
    return position_table(spark, target).read()


def _first_and_last_moves_by_bucket(df: DataFrame) -> DataFrame:
    """Return the first move's timestamp and the last move for each case and time bucket."""
    return df.groupBy(CASE_KEY, "span").agg(
        F.min("first_at").alias("first_at"), F.max("last").alias("last")
    )


def find_deadlines(buckets_df: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Return moves into ``areas`` whose next move is still pending or came after the deadline."""
    next_move_at = F.lead("first_at").over(Window.partitionBy(CASE_KEY).orderBy("span"))
    return (
        _first_and_last_moves_by_bucket(buckets_df)
        .select(CASE_KEY, "last.*", next_move_at.alias("resolved_at"))
        .withColumn("due_at", F.col("moved_at") + F.lit(timedelta(days=DEADLINE_DAYS)))
        .where(
            enters_areas(areas)
            & (F.isnull("resolved_at") | (F.col("resolved_at") > F.col("due_at")))
        )
        .select(
            "move_id",
            CASE_KEY,
            F.col("to_area_id").alias("area_id"),
            "due_at",
            "resolved_at",
        )
    )


def deadline_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``keep_unit_deadlines``."""
    return KeyedTable(spark, f"{target}/deadlines", [CASE_KEY])


def keep_unit_deadlines(
    log_df: DataFrame,
    target: str,
    areas: Sequence[str] = UNIT_AREAS,
    progress: str = PROGRESS_FOLDER,
) -> DataStreamWriter:
    """Build a writer that maintains ``deadlines`` under ``target`` for ``find_overdue_moves``.

    Moves are grouped into time buckets as long as the deadline. Only a bucket's last move can
    become overdue, and only the first move of a later bucket can resolve it. State is therefore
    limited to these two moves per case and bucket, however often the case moves.
    """
    spark = log_df.sparkSession
    moves_df = filter_timed_moves(conform_moves(log_df)).select(
        CASE_KEY,
        floor_div(epoch_day(F.col("moved_at")), DEADLINE_DAYS).alias("span"),
        F.col("moved_at").alias("first_at"),
        F.struct(*MOVE_ORDER, "to_area_id").alias("last"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cluster by ID prefix: IDs are sequential, and cases of similar age tend to move together.
        case_id_prefix = F.left(F.col(CASE_KEY), F.length(CASE_KEY) - 3)
        journal = Journal(
            spark, f"{target}/{progress}/spans", [CASE_KEY], case_id_prefix
        )
        affected_cases_df, buckets_df = journal.add(
            _first_and_last_moves_by_bucket(batch_df), batch_id
        )
        merge_batch(
            deadline_table(spark, target),
            find_deadlines(buckets_df, areas),
            batch_id,
            affected_cases_df,
        )

    return foreach_batch_writer(moves_df, f"{target}/{progress}", upsert_batch)


def find_overdue_moves(
    spark: SparkSession, target: str, as_of: date | datetime
) -> DataFrame:
    """Return moves that, at ``as_of``, had been resolved late or were still open and past due.

    Open deadlines are stored immediately, so a case can become overdue without another move.
    The table also holds moves at or after ``as_of``, but these are excluded from the result.
    """
    overdue_df = (
        deadline_table(spark, target)
        .read()
        .where(F.col("due_at") < timestamp_literal(as_of))
    )
    resolved_as_of = F.when(
        F.col("resolved_at") < timestamp_literal(as_of), F.col("resolved_at")
    )
    return overdue_df.withColumn("resolved_at", resolved_as_of)


def stream_unit_deadlines(
    spark: SparkSession,
    source: str,
    *,
    areas: Sequence[str] = UNIT_AREAS,
    as_of: date = AS_OF,
    batch_bytes: int = BATCH_BYTES,
    target: str | None = None,
) -> DataFrame:
    """Stream moves and return alerts at ``as_of`` for cases idle in the unit for over 30 days."""
    target = target or new_scratch_path(spark, "deadlines")
    log_df, progress = read_table_stream(
        SourceTables(spark, source), "movimento_processo", target, batch_bytes, *areas
    )
    run_available_now(keep_unit_deadlines(log_df, target, areas, progress))
    return find_overdue_moves(spark, target, as_of)
