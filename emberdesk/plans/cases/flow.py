"""Graph and route analysis of case transitions between office areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.defaults import UNIT_AREAS
from emberdesk.functions.times import DAY, elapsed
from emberdesk.operators.fixed_point import fixed_point
from emberdesk.operators.routes import find_best_routes
from emberdesk.operators.skew import repartition_by_row_count, estimate_key_skew
from emberdesk.operators.timeline import following
from emberdesk.plans.cases.lookups import area_acronyms, with_names
from emberdesk.plans.cases.moves import (
    CASE_KEY,
    MOVE_ORDER,
    case_timeline,
    is_undeleted,
    filter_active_moves,
    read_moves,
    filter_routed_moves,
    filter_timed_moves,
)
from emberdesk.session import MIN_HOT_KEY_ROWS, defaults_applied
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint, checkpoint_with_metrics, stage

LINK_KEY = ("from_area_id", "to_area_id")

# Pre-aggregation needs no slicing or cross-slice state, so it pays off on much smaller cases
# than splitting does.
_MIN_MOVES_TO_PREAGGREGATE = 1_000


def count_links(moves: DataFrame) -> DataFrame:
    """Count ``moves`` per origin-destination pair and total ``moves_out`` per origin."""
    return (
        moves.dropna(subset=list(LINK_KEY))
        .groupBy(*LINK_KEY)
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "moves_out", F.sum("moves").over(Window.partitionBy("from_area_id"))
        )
    )


def _links_between_areas(spark: SparkSession, source: str) -> DataFrame:
    """Count non-deleted moves between different areas, with each link's ``share`` of its origin."""
    changes_area = F.col("from_area_id") != F.col("to_area_id")
    links = count_links(read_moves(spark, source).where(is_undeleted() & changes_area))
    return links.withColumn("share", F.col("moves") / F.col("moves_out"))


def area_handover_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the area transition matrix, including counts of immediately reversed moves."""
    origin, destination = map(F.col, LINK_KEY)
    is_sent_back = (
        (origin != destination)
        & (F.col("next_from") == destination)
        & (F.col("next_to") == origin)
    )
    matrix = (
        case_timeline(filter_timed_moves(read_moves(spark, source)))
        .annotate(next_from=following(origin), next_to=following(destination))
        .rows.dropna(subset=list(LINK_KEY))
        .groupBy(*LINK_KEY)
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(CASE_KEY).alias("cases"),
            F.count_if(is_sent_back).alias("sent_back"),
        )
        .withColumn(
            "share", F.col("moves") / F.sum("moves").over(Window.partitionBy(origin))
        )
    )
    acronyms = area_acronyms(SourceTables(spark, source))
    enriched = with_names(
        matrix, acronyms, from_sigla="from_area_id", to_sigla="to_area_id"
    )
    return enriched.select(
        *LINK_KEY, "from_sigla", "to_sigla", "moves", "cases", "share", "sent_back"
    )


def area_routing_rank(
    spark: SparkSession, source: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each area's PageRank centrality, weighted by move count.

    Teleportation is uniform, including from dangling nodes. The ranks are therefore proportional
    to the solution of rank = 1 + damping * inflow, which needs no dangling-node term.
    """
    links = checkpoint(_links_between_areas(spark, source))
    areas = (
        links.select(
            F.col("to_area_id").alias("node"), F.col("moves").alias("received")
        )
        .unionByName(
            links.select(
                F.col("from_area_id").alias("node"), F.col("moves").alias("sent")
            ),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(
            F.zeroifnull(F.sum("received")).alias("moves_in"),
            F.zeroifnull(F.sum("sent")).alias("moves_out"),
        )
    )
    ranks = fixed_point(
        constants=areas.select("node", F.lit(1.0).alias("value")),
        terms=links.select(
            F.col("to_area_id").alias("node"),
            F.col("from_area_id").alias("other"),
            (F.col("share") * damping).alias("weight"),
        ),
    )
    return ranks.join(areas, "node").select(
        F.col("node").alias("area_id"),
        (F.col("value") / ranks.select(F.sum("value")).scalar()).alias("score"),
        "moves_in",
        "moves_out",
    )


def area_usual_routes(
    spark: SparkSession, source: str, *, one_in: int = 20
) -> DataFrame:
    """Find area pairs reachable over frequent links, with minimum hops and best path probability.

    A link is frequent if it accounts for at least ``1 / one_in`` of its origin's moves.
    """
    links = _links_between_areas(spark, source)
    frequent_links = links.where(F.col("moves") * one_in >= F.col("moves_out")).select(
        *LINK_KEY, "share"
    )
    return find_best_routes(frequent_links.toDF("start", "end", "chance")).toDF(
        *LINK_KEY, "hops", "best_probability"
    )


def unit_reach_probability(
    spark: SparkSession, source: str, *, areas: Sequence[str] = UNIT_AREAS
) -> DataFrame:
    """Compute the probability that a case arriving in each area eventually reaches the unit.

    Routing is modelled as an absorbing Markov chain, using each area's observed transition and
    termination frequencies.
    """
    transitions = checkpoint(
        case_timeline(filter_routed_moves(read_moves(spark, source)))
        .annotate(other=following("to_area_id"))
        .rows.groupBy(F.col("to_area_id").alias("node"), "other")
        .count()
        .withColumn("arrivals", F.sum("count").over(Window.partitionBy("node")))
    )
    in_unit = F.col("node").isin(*areas)
    arrivals = transitions.select("node", "arrivals").distinct()
    probabilities = fixed_point(
        constants=arrivals.select("node", in_unit.cast("double").alias("value")),
        terms=transitions.where(~in_unit & F.isnotnull("other")).select(
            "node", "other", (F.col("count") / F.col("arrivals")).alias("weight")
        ),
    )
    return arrivals.join(probabilities, "node").select(
        F.col("node").alias("area_id"),
        "arrivals",
        F.least("value", F.lit(1.0)).alias("probability"),
    )


def _route_moves_by_case(move_log: DataFrame) -> DataFrame:
    """Return the moves needed for each case's route and duration, repartitioned by case.

    Most cases rarely revisit an area, so pre-aggregating them is not worth the extra shuffle.
    Only hot keys, which would skew a task, are reduced to their first and last move per area.
    """
    with defaults_applied(
        move_log.sparkSession,
        {MIN_HOT_KEY_ROWS.setting: str(_MIN_MOVES_TO_PREAGGREGATE)},
    ):
        # Sampling the active moves reads only two narrow columns.
        hot_keys, row_count = estimate_key_skew(
            filter_active_moves(move_log), [CASE_KEY], order=(), count=None
        )
    moves = filter_routed_moves(move_log).select(CASE_KEY, "to_area_id", *MOVE_ORDER)
    if hot_keys is not None:
        is_hot_key = F.col(CASE_KEY).isin(
            [case_id for (case_id,) in hot_keys.select(CASE_KEY).collect()]
        )
        sort_key = F.struct(*MOVE_ORDER)
        boundary_moves = (
            moves.where(is_hot_key)
            .groupBy(CASE_KEY, "to_area_id")
            .agg(F.array(F.min(sort_key), F.max(sort_key)).alias("ends"))
            .select(CASE_KEY, "to_area_id", F.inline("ends"))
        )
        moves = moves.where(~is_hot_key).unionByName(boundary_moves)
    return repartition_by_row_count(moves, row_count, CASE_KEY)


def case_route_variants(spark: SparkSession, source: str) -> DataFrame:
    """Compute the frequency and mean duration of each route (areas ordered by first arrival)."""
    # One entry per area, so the collected list is bounded by the route length.
    first_arrivals = F.sort_array(F.collect_list(F.struct("first", "to_area_id")))
    routes, metrics = checkpoint_with_metrics(
        _route_moves_by_case(read_moves(spark, source))
        .groupBy(CASE_KEY, "to_area_id")
        .agg(
            F.min(F.struct(*MOVE_ORDER)).alias("first"),
            F.max("moved_at").alias("last_at"),
        )
        .groupBy(CASE_KEY)
        .agg(
            F.array_join(first_arrivals["to_area_id"], ">").alias("route"),
            elapsed(F.min("first.moved_at"), F.max("last_at"), DAY).alias("days"),
        )
        .groupBy("route")
        .agg(
            F.count("*").alias("cases"),
            F.avg("days").alias("mean_days"),
            F.min(CASE_KEY).alias("example_case"),
        ),
        cases=F.sum("cases"),
    )
    share = F.col("cases") / F.lit(metrics["cases"])
    return routes.select(
        "route", "cases", share.alias("share"), "mean_days", "example_case"
    )


def unusual_case_routes(spark: SparkSession, source: str) -> DataFrame:
    """Compute anomaly scores for each case's transitions to identify audit candidates.

    A move's surprisal is the negative log of the smoothed probability of its destination given
    its origin. Probabilities are leave-one-case-out, so a large case cannot bias its own score.
    """
    moves = filter_timed_moves(read_moves(spark, source)).dropna(subset=list(LINK_KEY))
    links = stage(count_links(moves))
    num_destinations = links.select(F.count_distinct("to_area_id")).scalar()
    case_link_moves = F.col("own")
    other_link_moves = F.col("moves") - case_link_moves
    other_origin_moves = F.col("moves_out") - F.col("own_out")
    return (
        moves.groupBy(CASE_KEY, *LINK_KEY)
        .agg(F.count("*").alias("own"))
        # Each case now has one row per link, and all downstream steps reuse this shuffle.
        .repartition(CASE_KEY)
        .withColumn(
            "own_out",
            F.sum(case_link_moves).over(Window.partitionBy(CASE_KEY, "from_area_id")),
        )
        .join(links, list(LINK_KEY))
        .withColumn(
            "surprise",
            F.log((other_origin_moves + num_destinations) / (other_link_moves + 1)),
        )
        .groupBy(CASE_KEY)
        .agg(
            F.sum(case_link_moves).alias("moves"),
            (F.sum(case_link_moves * F.col("surprise")) / F.sum(case_link_moves)).alias(
                "mean_surprise"
            ),
            F.max("surprise").alias("max_surprise"),
            F.sum(F.when(other_link_moves == 0, case_link_moves).otherwise(0)).alias(
                "unseen_moves"
            ),
        )
    )
