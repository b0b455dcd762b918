"""Match detections to registered municipalities in order to link them to the office's cases."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import STATE_CODE, UNIT_AREAS
from emberdesk.functions.text import fold_name
from emberdesk.operators.fuzzy import edit_distance_join
from emberdesk.operators.keys import dedupe_first
from emberdesk.operators.timeline import Timeline, running_max, running_sum
from emberdesk.plans.cases.lookups import state_municipalities
from emberdesk.plans.cases.moves import CASE_KEY, cases_reaching, read_moves
from emberdesk.plans.fires.detections import read_hotspots
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint, checkpoint_with_metrics

# Sort order for equal timestamps: interval start, detections, interval end (inclusive bounds).
_SPAN_OPENS, _DETECTED, _SPAN_CLOSES = -1, 0, 1


def with_municipality_id(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Replace ``municipio`` with the lowest id for its normalized name; drop unmatched rows."""
    normalized_name = fold_name(F.col("municipio")).alias("municipio")
    ids = municipalities.groupBy(normalized_name).agg(
        F.min("municipio_id").alias("municipio_id")
    )
    return (
        df.withColumn("municipio", normalized_name)
        .join(ids, "municipio")
        .drop("municipio")
    )


def match_hotspot_municipalities(
    spark: SparkSession,
    source: str,
    *,
    state_code: str = STATE_CODE,
    max_edits: int = 2,
) -> DataFrame:
    """Fuzzy-match each name to a registered municipality, tolerating accents, case and typos."""
    name_counts = checkpoint(
        read_hotspots(spark, source)
        .dropna(subset="municipio")
        .groupBy("municipio")
        .agg(F.count("*").alias("detections"))
        .withColumn("folded", fold_name(F.col("municipio")))
    )
    municipalities = (
        state_municipalities(
            SourceTables(spark, source).lookup("municipio"), state_code
        )
        .withColumnRenamed("municipio", "register_name")
        .withColumn("folded_name", fold_name(F.col("register_name")))
    )
    candidates = edit_distance_join(
        name_counts.select("folded"), "folded", municipalities, "folded_name", max_edits
    )
    best_matches = dedupe_first(candidates, ["folded"], ["distance", "municipio_id"])
    return name_counts.join(best_matches, "folded", "left").select(
        "municipio", "detections", "municipio_id", "register_name", "distance"
    )


def fires_and_cases_by_municipality(
    spark: SparkSession,
    source: str,
    *,
    state_code: str = STATE_CODE,
    areas: Sequence[str] = UNIT_AREAS,
) -> DataFrame:
    """Compare detections with cases opened per municipality and year to show enforcement gaps."""
    tables = SourceTables(spark, source)
    municipalities = state_municipalities(tables.lookup("municipio"), state_code)
    detection_counts = with_municipality_id(
        read_hotspots(spark, source).groupBy("municipio", "year").count(),
        municipalities,
    )
    cases = (
        tables["processo"]
        .dropna(subset="data_formacao")
        .join(cases_reaching(read_moves(spark, source), areas), CASE_KEY, "left")
        .select(
            "municipio_id",
            F.year("data_formacao").alias("year"),
            CASE_KEY,
            "reached_unit",
        )
    )
    return (
        detection_counts.unionByName(cases, allowMissingColumns=True)
        .groupBy("municipio_id", "year")
        .agg(
            F.zeroifnull(F.sum("count")).alias("detections"),
            F.count(CASE_KEY).alias("cases"),
            F.count("reached_unit").alias("unit_cases"),
        )
        .join(municipalities, "municipio_id")
        .select(
            "municipio_id", "year", "municipio", "detections", "cases", "unit_cases"
        )
        .withColumn("detections_per_case", F.try_divide("detections", "cases"))
    )


def hotspots_before_case_opening(
    spark: SparkSession, source: str, *, state_code: str = STATE_CODE
) -> DataFrame:
    """Return the municipality's 30-day count and latest detection as of each case's opening.

    To avoid a range join, the start and end of each case's lookback interval are added as events
    to the municipality's timeline. The count is the difference between their running totals.
    """
    tables = SourceTables(spark, source)
    municipalities = state_municipalities(tables.lookup("municipio"), state_code)
    detections = with_municipality_id(
        read_hotspots(spark, source)
        .groupBy("municipio", "data")
        .agg(F.count("*").alias("detections"), F.max("id").alias("id")),
        municipalities,
    ).withColumn("kind", F.lit(_DETECTED))
    opened_at = F.col("data_formacao")
    kind = F.col("kind")
    boundaries = (
        tables["processo"]
        .dropna(subset=["data_formacao", "municipio_id"])
        .withColumn("kind", F.explode(F.lit([_SPAN_OPENS, _SPAN_CLOSES])))
        .withColumn(
            "data",
            F.when(
                kind == _SPAN_OPENS, opened_at - F.lit(timedelta(days=30))
            ).otherwise(opened_at),
        )
        .select(CASE_KEY, "municipio_id", "kind", "data")
    )
    events, metrics = checkpoint_with_metrics(
        detections.unionByName(boundaries, allowMissingColumns=True)
    )
    latest_detection = F.when(kind == _SPAN_CLOSES, F.col("latest"))
    return (
        Timeline.of(
            events, ["municipio_id"], ["data", "kind", "id", CASE_KEY], metrics["rows"]
        )
        .annotate(
            so_far=running_sum(F.zeroifnull("detections")),
            latest=running_max(F.when(kind == _DETECTED, F.struct("data", "id"))),
        )
        .rows.where(kind != _DETECTED)
        .groupBy(CASE_KEY, "municipio_id")
        .agg(
            F.sum(kind * F.col("so_far")).alias("detections_30_days"),
            F.max(latest_detection["id"]).alias("last_id"),
            F.max(latest_detection["data"]).alias("last_at"),
        )
    )
