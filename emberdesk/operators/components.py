"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the minimum hash. The graph never grows, and
the number of iterations is logarithmic regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberdesk.operators.graph_tasks import label_components
from emberdesk.operators.skew import salted_join
from emberdesk.session import MAX_TASK_EDGES
from emberdesk.storage import checkpoint, checkpoint_with_metrics, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of ``edges`` (two non-null string or integer columns).

    Returns ``node`` and ``component``, a representative node of the component. Nodes with only
    self-loops are omitted. Contraction stops once the remaining edges fit in one task.
    """
    max_task_edges = MAX_TASK_EDGES.of(edges.sparkSession)
    edges, metrics = checkpoint_with_metrics(_simplify_edges(edges.toDF("a", "b")))
    num_edges, merge_maps = metrics["rows"], []
    while num_edges > max_task_edges:
        merge_maps.append(stage(_choose_merges(edges, seed=len(merge_maps))))
        edges = stage(_contract_edges(edges, merge_maps[-1]))
        num_edges = edges.count()

    schema = edges.toDF("node", "component").schema
    labels = checkpoint(edges.coalesce(1).mapInPandas(label_components, schema))
    for merge_map in reversed(merge_maps):
        joined = salted_join(
            merge_map, labels.toDF("into", "component"), ["into"], "left"
        )
        labels = stage(
            joined.select("node", F.coalesce("component", "into").alias("component"))
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target ``into``: itself or a neighbour, by minimum hash."""
    hash_a = F.xxhash64(F.lit(seed), "a")
    hash_b = F.xxhash64(F.lit(seed), "b")
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("into"),
            F.least(hash_a, hash_b).alias("hash"),
        )
        .groupBy("node")
        .agg(F.min_by("into", "hash").alias("into"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Remap edges to the merged nodes, salting the joins because high-degree nodes cause skew."""
    a_mapped = salted_join(edges, merge_map.toDF("a", "new_a"), ["a"])
    both_mapped = salted_join(
        a_mapped, merge_map.toDF("b", "new_b"), ["b"], skewed_like=edges
    )
    return _simplify_edges(
        both_mapped.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )
