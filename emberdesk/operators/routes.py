"""All-pairs shortest and most probable routes in a directed graph."""

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberdesk.operators.graph_tasks import find_routes_from
from emberdesk.operators.skew import salted_join
from emberdesk.session import MAX_TASK_EDGES
from emberdesk.storage import checkpoint_with_metrics, stage


def find_best_routes(edges: DataFrame) -> DataFrame:
    """Return ``start``, ``end``, ``hops`` and ``chance`` for each reachable pair of distinct nodes.

    ``edges`` has one row (``start``, ``end``, ``chance``) per edge. Probabilities must be at most
    1, and every node is assumed to have a low out-degree. ``hops`` is the shortest route length.
    ``chance`` is the maximum product of edge probabilities, which may come from a longer route.
    """
    edges, metrics = checkpoint_with_metrics(
        edges.where(F.col("start") != F.col("end"))
    )
    direct_routes = edges.select("start", "end", F.lit(1).alias("hops"), "chance")
    if metrics["rows"] <= MAX_TASK_EDGES.of(edges.sparkSession):
        return _search_from_each_start(direct_routes)
    return _extend_by_joins(direct_routes)


def _search_from_each_start(direct_routes: DataFrame) -> DataFrame:
    """Broadcast a small graph's adjacency list and distribute the start nodes across tasks."""
    sc = direct_routes.sparkSession.sparkContext
    adjacency = defaultdict(list)
    for edge in direct_routes.collect():
        adjacency[edge["start"]].append((edge["end"], edge["chance"]))
    adjacency_bc = sc.broadcast(dict(adjacency))
    columns = direct_routes.columns

    def search_partition(batches):
        for batch in batches:
            for start in batch["start"]:
                yield pd.DataFrame(
                    find_routes_from(start, adjacency_bc.value), columns=columns
                )

    start_nodes = (
        direct_routes.select("start")
        .repartition(sc.defaultParallelism, "start")
        .distinct()
    )
    return start_nodes.mapInPandas(search_partition, direct_routes.schema)


def _extend_by_joins(direct_routes: DataFrame) -> DataFrame:
    """Extend the routes improved in the previous iteration by one edge, until convergence."""
    edges = direct_routes.select(
        F.col("start").alias("via"), "end", F.col("chance").alias("onward")
    )
    routes = frontier = direct_routes
    while not frontier.isEmpty():
        extended = (
            salted_join(frontier.withColumnRenamed("end", "via"), edges, ["via"])
            .where(F.col("start") != F.col("end"))
            .select(
                "start",
                "end",
                (F.col("hops") + 1).alias("hops"),
                (F.col("chance") * F.col("onward")).alias("chance"),
            )
        )
        existing = routes.withColumns(
            {"old_hops": F.col("hops"), "old_chance": F.col("chance")}
        )
        is_unchanged = (F.min("hops") == F.min("old_hops")) & (
            F.max("chance") == F.max("old_chance")
        )
        merged = stage(
            existing.unionByName(extended, allowMissingColumns=True)
            .groupBy("start", "end")
            .agg(
                F.min("hops").alias("hops"),
                F.max("chance").alias("chance"),
                is_unchanged.eqNullSafe(True).alias("is_same"),
            )
        )
        routes = merged.drop("is_same")
        frontier = merged.where(~F.col("is_same")).drop("is_same")
    return routes
