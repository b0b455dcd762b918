"""Case status history and snapshot comparisons."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import AS_OF
from emberdesk.functions.times import timestamp_literal
from emberdesk.operators.timeline import following
from emberdesk.plans.cases.moves import (
    CASE_KEY,
    MOVE_ORDER,
    case_timeline,
    read_moves,
    filter_timed_moves,
)
from emberdesk.sinks.table import Table
from emberdesk.storage import new_scratch_path


def case_status_intervals(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write case status history as an SCD Type 2 table for point-in-time lookups."""
    runs = case_timeline(filter_timed_moves(read_moves(spark, source))).runs(
        F.col("status_processo_id"), valid_to=following("moved_at")
    )
    intervals = runs.select(
        CASE_KEY,
        F.col("run_no").alias("version"),
        "status_processo_id",
        F.col("moved_at").alias("valid_from"),
        "valid_to",
        F.col("run_length").alias("moves"),
        F.isnull("valid_to").alias("is_current"),
    )
    return Table(spark, target or new_scratch_path(spark, "status_history")).replace(
        intervals
    )


def case_changes_between_dates(
    spark: SparkSession,
    source: str,
    *,
    since: date = date(2025, 1, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Return cases that are new, or whose area, assignee or status differs, between two dates."""
    if since > as_of:
        raise ValueError(f"{since} is after {as_of}")
    tracked_columns = {
        "area_id": "to_area_id",
        "user_id": "to_user_id",
        "status_id": "status_processo_id",
    }

    def get_state_before(cutoff: date) -> Column:
        sort_key = F.when(
            F.col("moved_at") < timestamp_literal(cutoff), F.struct(*MOVE_ORDER)
        )
        return F.max_by(F.struct(*tracked_columns.values()), sort_key)

    return (
        filter_timed_moves(read_moves(spark, source))
        .where(F.col("moved_at") < timestamp_literal(as_of))
        .groupBy(CASE_KEY)
        .agg(get_state_before(since).alias("old"), get_state_before(as_of).alias("new"))
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            CASE_KEY,
            F.when(F.isnull("old"), "new").otherwise("changed").alias("change"),
            *[
                F.col(state)[column].alias(f"{state}_{name}")
                for name, column in tracked_columns.items()
                for state in ("old", "new")
            ],
        )
    )
