"""Monthly workload metrics for areas and users."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.defaults import AS_OF
from emberdesk.functions.times import month_number, month_start
from emberdesk.operators.timeline import previous
from emberdesk.plans.cases.lookups import catalog_names, with_names
from emberdesk.plans.cases.moves import (
    CASE_KEY,
    case_timeline,
    read_moves,
    filter_routed_moves,
    filter_timed_moves,
)
from emberdesk.sources.tables import SourceTables

# 2**14 registers give a standard error of 0.8% in at most 8 KiB.
_SKETCH_BITS = 14


def _explode_parties(sender_col: str, recipient_col: str, output_col: str) -> Column:
    """Explode each move into sender and recipient rows; ``is_taker`` flags the recipient."""
    parties = [
        F.struct(
            F.col(party_col).alias(output_col),
            F.lit(party_col == recipient_col).alias("is_taker"),
        )
        for party_col in (sender_col, recipient_col)
    ]
    return F.inline(F.array(*parties))


def area_monthly_backlog(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each area's arrivals, departures and backlog for every month through ``as_of``'s."""
    last_month = F.lit(as_of.replace(day=1))
    month = month_start(F.col("moved_at"))
    # Window partitions contain only one row per month.
    area_window = Window.partitionBy("area_id").orderBy("busy_month")
    active_months = (
        case_timeline(
            filter_routed_moves(read_moves(spark, source)).where(month <= last_month)
        )
        .annotate(held_by=previous("to_area_id"))
        .rows.where(~F.col("to_area_id").eqNullSafe(F.col("held_by")))
        .select(
            month.alias("busy_month"),
            _explode_parties("held_by", "to_area_id", "area_id"),
        )
        .dropna(subset="area_id")
        .groupBy("area_id", "busy_month")
        .agg(
            F.count_if("is_taker").alias("arrivals"),
            F.count_if(~F.col("is_taker")).alias("departures"),
        )
        .withColumns(
            {
                "backlog": F.sum(F.col("arrivals") - F.col("departures")).over(
                    area_window
                ),
                "quiet_until": F.add_months(F.lead("busy_month").over(area_window), -1),
            }
        )
    )
    months = F.sequence(
        "busy_month", F.coalesce("quiet_until", last_month), F.expr("interval 1 month")
    )
    is_active_month = F.col("month") == F.col("busy_month")
    return active_months.withColumn("month", F.explode(months)).select(
        "area_id",
        "month",
        F.when(is_active_month, F.col("arrivals")).otherwise(0).alias("arrivals"),
        F.when(is_active_month, F.col("departures")).otherwise(0).alias("departures"),
        "backlog",
    )


def user_monthly_workload(spark: SparkSession, source: str) -> DataFrame:
    """Count handovers sent, handovers received and distinct cases per user and month."""
    workload = (
        filter_timed_moves(read_moves(spark, source))
        .select(
            CASE_KEY,
            month_start(F.col("moved_at")).alias("month"),
            _explode_parties("from_user_id", "to_user_id", "user_id"),
        )
        .dropna(subset="user_id")
        .groupBy("user_id", "month")
        .agg(
            F.count_if(~F.col("is_taker")).alias("sent"),
            F.count_if("is_taker").alias("received"),
            F.count_distinct(CASE_KEY).alias("cases"),
        )
    )
    users = catalog_names(SourceTables(spark, source), "usuario")
    enriched = with_names(workload, users, user_name="user_id")
    return enriched.select("user_id", "month", "user_name", "sent", "received", "cases")


def approx_cases_per_area(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct cases received by each area, per month and over a rolling 12 months.

    A single scan of the log builds monthly HyperLogLog sketches, which the rolling window merges.
    """
    rolling_year_window = (
        Window.partitionBy("area_id")
        .orderBy(month_number(F.col("month")))
        .rangeBetween(-11, 0)
    )
    return (
        filter_routed_moves(read_moves(spark, source))
        .groupBy(
            F.col("to_area_id").alias("area_id"),
            month_start(F.col("moved_at")).alias("month"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.hll_sketch_agg(CASE_KEY, _SKETCH_BITS).alias("sketch"),
        )
        .select(
            "area_id",
            "month",
            "moves",
            F.hll_sketch_estimate("sketch").alias("cases"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(rolling_year_window)
            ).alias("cases_12_months"),
        )
    )
