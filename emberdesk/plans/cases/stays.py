"""Case dwell time metrics by area, by status and for the unit."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.defaults import AS_OF, UNIT_AREAS
from emberdesk.functions.times import DAY, HOUR, elapsed, timestamp_literal
from emberdesk.operators.quantiles import histogram, mean, quantile
from emberdesk.operators.timeline import following, running_min
from emberdesk.plans.cases.lookups import area_acronyms, catalog_names, with_names
from emberdesk.plans.cases.moves import (
    CASE_KEY,
    MOVE_ORDER,
    case_timeline,
    enters_areas,
    read_moves,
    filter_routed_moves,
    filter_timed_moves,
)
from emberdesk.sources.tables import SourceTables

TARGET_DAYS = 30


def compute_wait_times(moves: DataFrame) -> DataFrame:
    """Return timestamped moves with ``hours`` until the case's next move (null for the last)."""
    timeline = case_timeline(filter_timed_moves(moves)).annotate(
        next_at=following("moved_at")
    )
    return timeline.rows.withColumn(
        "hours", elapsed(F.col("moved_at"), F.col("next_at"), HOUR)
    )


def first_unit_stays(moves: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Return each case's first timestamped move into ``areas`` and its next exit, ``left_at``."""
    exit_time = F.when(~enters_areas(areas), F.col("moved_at"))
    entry = F.struct(
        *MOVE_ORDER, "from_area_id", "to_area_id", "status_processo_id", "left_at"
    )
    return (
        case_timeline(filter_routed_moves(moves))
        .annotate(left_at=running_min(exit_time, backwards=True))
        .rows.where(enters_areas(areas))
        .groupBy(CASE_KEY)
        .agg(F.min(entry).alias("entry"))
        .select(CASE_KEY, "entry.*")
        .withColumnRenamed("moved_at", "entered_at")
    )


def area_dwell_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarize dwell time in hours after each handover, by area and year, to find bottlenecks."""
    stays = compute_wait_times(read_moves(spark, source)).select(
        F.col("to_area_id").alias("area_id"), F.year("moved_at").alias("year"), "hours"
    )
    keys = ["area_id", "year"]
    dwell_stats = (
        histogram(
            stays.dropna(subset="area_id"),
            keys,
            "hours",
            open=F.count_if(F.isnull("hours")),
        )
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("closed_stays"),
            F.sum("open").alias("open_stays"),
            mean("hours").alias("mean_hours"),
            quantile("hours", 50).alias("median_hours"),
            quantile("hours", 90).alias("p90_hours"),
        )
    )
    enriched = with_names(
        dwell_stats, area_acronyms(SourceTables(spark, source)), sigla="area_id"
    )
    return enriched.select(*keys, "sigla", *dwell_stats.columns[len(keys) :])


def approx_status_wait_quantiles(
    spark: SparkSession, source: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 wait times by status, using a small quantile sketch per task."""
    percentiles = F.percentile_approx("hours", [0.5, 0.9, 0.99], int(1 / rank_error))
    return (
        compute_wait_times(read_moves(spark, source))
        .dropna(subset="hours")
        .groupBy("status_processo_id")
        .agg(
            F.count("*").alias("waits"),
            percentiles[0].alias("p50_hours"),
            percentiles[1].alias("p90_hours"),
            percentiles[2].alias("p99_hours"),
        )
    )


def unit_visits(
    spark: SparkSession, source: str, *, areas: Sequence[str] = UNIT_AREAS
) -> DataFrame:
    """Return one row per case visit to the unit, including re-entries that the report omits."""
    runs = case_timeline(filter_routed_moves(read_moves(spark, source))).runs(
        enters_areas(areas),
        left_at=following("moved_at"),
        next_area_id=following("to_area_id"),
    )
    return runs.where(enters_areas(areas)).select(
        CASE_KEY,
        # Runs inside and outside the unit alternate.
        F.ceil(F.col("run_no") / 2).alias("visit_no"),
        F.col("moved_at").alias("entered_at"),
        F.col("to_area_id").alias("entry_area_id"),
        F.col("run_length").alias("moves"),
        "left_at",
        "next_area_id",
    )


def unit_turnaround_by_type(
    spark: SparkSession, source: str, *, areas: Sequence[str] = UNIT_AREAS
) -> DataFrame:
    """Summarize unit turnaround time by case type and entry year against a 30-day target."""
    tables = SourceTables(spark, source)
    stays = (
        first_unit_stays(read_moves(spark, source), areas)
        .join(tables["processo"], CASE_KEY, "left")
        .select(
            "tipo_processo_id",
            F.year("entered_at").alias("year"),
            elapsed(F.col("entered_at"), F.col("left_at"), DAY).alias("days"),
        )
    )
    keys = ["tipo_processo_id", "year"]
    on_target_count = F.when(
        F.col("days") <= TARGET_DAYS, F.col("frequency")
    ).otherwise(0)
    turnaround = (
        histogram(stays, keys, "days", entered=F.count("*"))
        .groupBy(*keys)
        .agg(
            F.sum("entered").alias("cases"),
            F.sum("frequency").alias("finished"),
            F.sum(on_target_count).alias("within_30_days"),
            mean("days").alias("mean_days"),
            quantile("days", 50).alias("median_days"),
        )
    )
    case_types = catalog_names(tables, "tipo_processo")
    enriched = with_names(turnaround, case_types, case_type="tipo_processo_id")
    return enriched.select(*keys, "case_type", *turnaround.columns[len(keys) :])


def unit_stay_survival(
    spark: SparkSession,
    source: str,
    *,
    areas: Sequence[str] = UNIT_AREAS,
    as_of: date = AS_OF
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days spent in the unit for each case family.

    Open cases are right-censored at ``as_of`` to avoid biasing the result toward short stays.
    """
    moves = read_moves(spark, source).where(
        F.col("moved_at") < timestamp_literal(as_of)
    )
    end_date = F.coalesce(F.col("left_at").cast("date"), F.lit(as_of))
    days = F.datediff(end_date, F.col("entered_at").cast("date"))
    # Window partitions contain one row per distinct duration, regardless of a family's case count.
    family_window = Window.partitionBy("familia_processo_id")
    conditional_survival = 1 - F.col("exits") / F.col("at_risk")
    return (
        first_unit_stays(moves, areas)
        .join(SourceTables(spark, source)["processo"], CASE_KEY, "left")
        .groupBy("familia_processo_id", days.alias("days"))
        .agg(F.count("*").alias("cases"), F.count("left_at").alias("exits"))
        .withColumn(
            "at_risk", F.sum("cases").over(family_window.orderBy(F.desc("days")))
        )
        .where(F.col("exits") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(family_window.orderBy("days")),
        )
        .select("familia_processo_id", "days", "at_risk", "exits", "survival")
    )


def open_case_aging(
    spark: SparkSession,
    source: str,
    *,
    areas: Sequence[str] = UNIT_AREAS,
    as_of: date = AS_OF
) -> DataFrame:
    """Count the unit's open cases per area and assignee, bucketed by days since the last move."""
    age_days = F.datediff(F.lit(as_of), F.col("moved_at").cast("date"))
    keys = ["area_id", "user_id"]
    aging = (
        filter_timed_moves(read_moves(spark, source))
        .where(F.col("moved_at") < timestamp_literal(as_of))
        .groupBy(CASE_KEY)
        .agg(F.max(F.struct(*MOVE_ORDER, "to_area_id", "to_user_id")).alias("last"))
        .select(CASE_KEY, "last.*")
        .where(enters_areas(areas))
        .groupBy(
            F.col("to_area_id").alias("area_id"), F.col("to_user_id").alias("user_id")
        )
        .agg(
            F.count("*").alias("open_cases"),
            F.count_if(age_days <= 30).alias("up_to_30"),
            F.count_if(age_days.between(31, 365)).alias("from_31_to_365"),
            F.count_if(age_days > 365).alias("over_365"),
            F.min_by(CASE_KEY, F.struct(*MOVE_ORDER)).alias("oldest_case"),
        )
    )
    users = catalog_names(SourceTables(spark, source), "usuario")
    enriched = with_names(aging, users, user_name="user_id")
    return enriched.select(*keys, "user_name", *aging.columns[len(keys) :])
