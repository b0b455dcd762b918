"""Client case portfolios and groups of cases linked by shared clients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.defaults import UNIT_AREAS
from emberdesk.functions.geometry import floor_div
from emberdesk.functions.text import is_non_empty
from emberdesk.functions.times import epoch_day
from emberdesk.operators.components import connected_components
from emberdesk.operators.skew import salted_join
from emberdesk.plans.cases.moves import CASE_KEY, cases_reaching, read_moves
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint

CLIENT_KEY = "cliente_id"


def _get_valid_client_links(tables: SourceTables) -> DataFrame:
    return tables["processo_cliente"].where(
        is_non_empty(CASE_KEY) & is_non_empty(CLIENT_KEY)
    )


def client_case_portfolio(
    spark: SparkSession,
    source: str,
    *,
    areas: Sequence[str] = UNIT_AREAS,
    repeat_within_days: int = 365,
) -> DataFrame:
    """Count each client's cases and those that reached the unit, and flag repeat offenders.

    A repeat offender has two unit cases opened at most ``repeat_within_days`` apart. Dates are
    bucketed so that any two in the same bucket meet that threshold; across buckets, only the last
    and first dates need comparing. This reduces even a client with very many cases to a few rows.
    """
    tables = SourceTables(spark, source)
    opened_day = epoch_day(F.col("data_formacao"))
    unit_day = F.when(F.col("reached_unit"), opened_day)
    links = _get_valid_client_links(tables)
    client_cases = links.groupBy(CLIENT_KEY, CASE_KEY).agg(
        F.bool_or(F.col("gerador_acao") == "1").alias("is_caused")
    )
    unit_cases = cases_reaching(read_moves(spark, source), areas)
    cases = (
        tables["processo"]
        .select(CASE_KEY, "data_formacao")
        .join(unit_cases, CASE_KEY, "full")
    )
    bucket_stats = (
        salted_join(client_cases, cases, [CASE_KEY], "left", skewed_like=links)
        .groupBy(
            CLIENT_KEY, floor_div(opened_day, repeat_within_days + 1).alias("span")
        )
        .agg(
            F.count("*").alias("cases"),
            F.count_if("is_caused").alias("caused_cases"),
            F.count("reached_unit").alias("unit_cases"),
            F.min("data_formacao").alias("first_opened_at"),
            F.max("data_formacao").alias("last_opened_at"),
            F.count(unit_day).alias("unit_days"),
            F.min(unit_day).alias("first_unit_day"),
            F.max(unit_day).alias("last_unit_day"),
        )
    )
    prev_unit_day = F.lag("last_unit_day").over(
        Window.partitionBy(CLIENT_KEY).orderBy("span")
    )
    is_repeat = (F.col("unit_days") > 1) | (F.col("pause") <= repeat_within_days)
    return (
        bucket_stats.withColumn("pause", F.col("first_unit_day") - prev_unit_day)
        .groupBy(CLIENT_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("cases", "caused_cases", "unit_cases")
            ],
            F.min("first_opened_at").alias("first_opened_at"),
            F.max("last_opened_at").alias("last_opened_at"),
            (F.count_if(is_repeat) > 0).alias("is_repeat"),
        )
    )


def related_case_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group cases that share clients, directly or transitively.

    Each client's cases are linked to its lowest case id (the anchor) rather than pairwise, which
    keeps the graph no larger than the link table.
    """
    links = _get_valid_client_links(SourceTables(spark, source)).select(
        CASE_KEY, CLIENT_KEY
    )
    client_cases = checkpoint(links.distinct())
    anchors = client_cases.groupBy(CLIENT_KEY).agg(F.min(CASE_KEY).alias("anchor"))
    edges = checkpoint(
        salted_join(client_cases, anchors, [CLIENT_KEY]).select(CASE_KEY, "anchor")
    )
    components = connected_components(edges).toDF(CASE_KEY, "component")
    # Count each client only once, on its anchor case.
    cases = checkpoint(
        edges.groupBy(CASE_KEY)
        .agg(F.count_if(F.col(CASE_KEY) == F.col("anchor")).alias("clients"))
        .join(components, CASE_KEY, "left")
        .withColumn("component", F.coalesce("component", CASE_KEY))
    )
    groups = cases.groupBy("component").agg(
        F.min(CASE_KEY).alias("group_id"),
        F.count("*").alias("group_cases"),
        F.sum("clients").alias("group_clients"),
    )
    members = salted_join(cases, groups, ["component"])
    return members.select(CASE_KEY, "group_id", "group_cases", "group_clients")
