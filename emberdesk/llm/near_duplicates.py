"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Two documents are connected by an edge if they share an LSH bucket and their full shingle sets meet
the similarity threshold. A bucket may hold a third of the corpus, so its pairs are never
materialized:

1. Collapse documents with identical shingle sets into one node.
2. Verify each node against a single pivot: the most central node in its median-sized bucket.
3. Skip buckets whose nodes are now connected. In the remaining buckets, prune nodes that share too
   few shingles with all other components combined to match any of them.
4. Compare the remaining nodes in bounded-size tiles, each of which returns a spanning forest.

Every step is exact: the groups match those from verifying all pairs in all buckets, or are larger
if a tile finds an edge that banding missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.llm.columns import map_blocks, unique_column_name, with_struct_fields
from emberdesk.llm.groups import GroupStats
from emberdesk.llm.minhash import (
    CirculantMinHash,
    is_similar,
    link_tile,
    sets_to_arrow,
    shingle_sets,
)
from emberdesk.operators.components import connected_components
from emberdesk.storage import stage_with_metrics, stage


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    ``percent`` is the minimum Jaccard similarity, and ``words`` is the shingle width. The number of
    bands, each with ``band_rows`` rows, is chosen so that the false negative rate at the threshold
    is ``miss_rate``. Each side of a tile holds about ``tile_rows`` sets or ``tile_shingles``
    shingles.
    """

    percent: int = 80
    words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    tile_rows: int = 256
    tile_shingles: int = 500_000
    seed: int = 0


@dataclass(frozen=True)
class DuplicateGroups:
    """Result of ``find_near_duplicates``."""

    _docs: DataFrame
    _signed: DataFrame
    _grouped_sets: GroupStats

    def _labelled(self) -> DataFrame:
        return self._grouped_sets.attach(
            self._signed, F.col("digest"), "set", F.col("row"), "left"
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the group's smallest id, and is null only if all its ids are null.
        """
        component_id = F.coalesce("set.first", "row")["doc_id"]
        return self._labelled().select(
            "row.doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("row.doc_id")).alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to one full row per group, even if that row is repeated in the input.

        Documents with no words belong to no group and are always retained.
        """
        row_stats = GroupStats.of(
            self._labelled()
            .where(F.isnotnull("set"))
            .groupBy(
                F.col("row").alias("key"),
                (F.col("row") == F.col("set.first")).alias("stays"),
            )
            .agg(F.count("*").alias("n_rows")),
            repeated=F.count_if(F.col("stays") & (F.col("n_rows") > 1)),
        )
        stats_col = unique_column_name(self._docs, "grouped")
        docs = row_stats.attach(self._docs, _row(), stats_col, F.col("doc_id"), "left")
        stats = F.col(stats_col)
        deduped = docs.where(stats.isNull() | (stats["stays"] & (stats["n_rows"] == 1)))
        if row_stats.measures["repeated"]:
            deduped = deduped.union(
                docs.where(stats["stays"] & (stats["n_rows"] > 1)).dropDuplicates(
                    [stats_col]
                )
            )
        return deduped.drop(stats_col)


def _row() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids; null ids sort last."""
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def find_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DuplicateGroups:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near duplicates.

    Shingles are built from the full text with ASCII letters lowercased, and compared as 64-bit
    hashes. A text shorter than the shingle width becomes a single shingle. Null texts and texts
    with no words never match. Repeated rows are treated as ordinary duplicates. Empty input
    produces empty output.
    """
    signatures = stage(_compute_signatures(docs, config))
    nodes = stage(
        signatures.where(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row").alias("first"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = stage(_find_candidates(nodes))
    node_shingles = stage(_shingle_candidates(docs, candidates, config.words))

    pivot_edges = stage(_find_pivot_edges(candidates, node_shingles, config.percent))
    components = connected_components(pivot_edges)
    unresolved, metrics = stage_with_metrics(
        _find_unresolved_nodes(candidates, components)
    )
    if metrics["rows"]:
        tile_edges = _find_edges_in_tiles(unresolved, node_shingles, config)
        components = connected_components(components.union(tile_edges))
    return DuplicateGroups(docs, signatures, _grouped_sets(nodes, components))


def _compute_signatures(docs: DataFrame, config: Similarity) -> DataFrame:
    width = config.words
    hasher = CirculantMinHash.tuned(
        config.percent / 100, config.band_rows, config.miss_rate, config.seed
    )

    def hash_batch(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, width)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "buckets": hasher.buckets(sets),
        }

    signature = map_blocks(
        "text", hash_batch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    return with_struct_fields(docs.select(_row().alias("row"), "text"), signature).drop(
        "text"
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _aggregate_buckets(members: DataFrame, *aggregates: Column) -> DataFrame:
    return members.groupBy(F.col("bucket").alias("key")).agg(
        F.count("*").alias("n_rows"), *aggregates
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Find nodes with shared ``buckets`` (sorted by size); ``company`` sums those bucket sizes."""
    members = _explode_buckets(nodes.select("node", "buckets"))
    buckets_by_size = F.sort_array(F.collect_list(F.struct("shared.n_rows", "bucket")))
    return (
        GroupStats.of(_aggregate_buckets(members).where(F.col("n_rows") > 1))
        .attach(members, F.col("bucket"), "shared", F.col("node"))
        .groupBy("node")
        .agg(
            buckets_by_size["bucket"].alias("buckets"),
            F.sum("shared.n_rows").alias("company"),
        )
        .join(nodes.select("node", "first", "n_shingles"), "node")
    )


def _shingle_candidates(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute the candidates' shingles, which is cheaper than storing them for all documents."""
    candidate_lookup = GroupStats.of(
        candidates.select(F.col("first").alias("key"), F.lit(1).alias("n_rows"), "node")
    )
    texts = candidate_lookup.attach(
        docs.select("doc_id", "text"), _row(), "wanted", F.col("doc_id")
    )
    shingles = map_blocks(
        "text",
        lambda batch: {"shingles": sets_to_arrow(shingle_sets(batch, width))},
        "shingles array<bigint>",
    )
    return with_struct_fields(
        texts.select("wanted.node", "text").distinct(), shingles
    ).drop("text")


def _find_pivot_edges(
    candidates: DataFrame, node_shingles: DataFrame, percent: int
) -> DataFrame:
    """Verify each node against the node with the highest ``company`` in its median-sized bucket.

    The largest bucket may be caused by boilerplate, and the smallest by an incidental edit.
    """
    pivot = F.max(F.struct("company", "node"))["node"].alias("pivot")
    median_bucket = F.get("buckets", F.shiftright(F.size("buckets"), 1))
    pairs = stage(
        GroupStats.of(_aggregate_buckets(_explode_buckets(candidates), pivot))
        .attach(candidates, median_bucket, "typical", F.col("node"))
        .select("node", "typical.pivot")
        .where(F.col("node") != F.col("pivot"))
    )
    pair_counts = pairs.groupBy(F.col("pivot").alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    pivots = GroupStats.of(
        pair_counts.join(node_shingles.withColumnRenamed("node", "key"), "key")
    )
    node_set = F.col("shingles")
    pivot_set = F.col("other.shingles")
    intersection = F.array_intersect(node_set, pivot_set)
    sizes = [
        F.size(shingles).cast("long")
        for shingles in (intersection, node_set, pivot_set)
    ]
    return (
        pivots.attach(
            pairs.join(node_shingles, "node"), F.col("pivot"), "other", F.col("node")
        )
        .where(is_similar(*sizes, percent))
        .select("node", "pivot")
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_unresolved_nodes(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Find nodes that share buckets with other components.

    ``smallest`` is the minimum set size across those buckets; ``anchors`` holds a node from each.
    """
    members = _explode_buckets(
        _with_components(candidates.drop("first", "company"), components)
    )
    buckets = _aggregate_buckets(
        members,
        (F.min("component") < F.max("component")).alias("is_divided"),
        F.min("n_shingles").alias("smallest"),
        F.min("node").alias("anchor"),
    )
    return (
        GroupStats.of(buckets.where("is_divided"))
        .attach(members, F.col("bucket"), "divided", F.col("node"))
        .groupBy("node", "component", "n_shingles")
        .agg(
            F.collect_set("divided.anchor").alias("anchors"),
            F.min("divided.smallest").alias("smallest"),
        )
    )


def _count_exclusive_shingles(
    unresolved: DataFrame, node_shingles: DataFrame
) -> DataFrame:
    """Count shingles exclusive to each ``component``, by ``node`` (null if several have them)."""
    owner_cols = ("node", "component")
    unique_owners = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in owner_cols
    ]
    return (
        unresolved.join(node_shingles, "node")
        .select(*owner_cols, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(*unique_owners)
        .dropna(subset="component")
        .groupBy(*owner_cols)
        .count()
    )


def _count_shared_shingles(
    unresolved: DataFrame, node_shingles: DataFrame, exclusive_counts: DataFrame
) -> GroupStats:
    """Count the ``shingles`` that each multi-node component shares with other components."""
    sizes = unresolved.groupBy(F.col("component").alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    multi_node_components = GroupStats.of(sizes.where(F.col("n_rows") > 1))
    shared_count = F.col("held") - F.zeroifnull("alone")
    return GroupStats.of(
        multi_node_components.attach(
            unresolved, F.col("component"), "several", F.col("node")
        )
        .join(node_shingles, "node")
        .select("component", "several.n_rows", F.explode("shingles").alias("shingle"))
        .groupBy("component", "n_rows")
        .agg(F.count_distinct("shingle").alias("held"))
        .join(
            exclusive_counts.groupBy("component").agg(F.sum("count").alias("alone")),
            "component",
            "left",
        )
        .select(
            F.col("component").alias("key"), "n_rows", shared_count.alias("shingles")
        )
    )


def _filter_linkable_nodes(
    unresolved: DataFrame, node_shingles: DataFrame, percent: int
) -> DataFrame:
    """Keep nodes that share enough shingles with other components for a match to be possible.

    A node's overlap is bounded by its own non-exclusive shingle count and by that of its
    component. Both bounds come from aggregations, so any number of documents that only have a
    passage in common are pruned in linear time.
    """
    exclusive_counts = stage(_count_exclusive_shingles(unresolved, node_shingles))
    node_counts = exclusive_counts.dropna(subset="node").select(
        "node", F.col("count").alias("node_alone")
    )
    shared_counts = _count_shared_shingles(unresolved, node_shingles, exclusive_counts)
    max_overlap = F.least(
        F.col("n_shingles") - F.zeroifnull("node_alone"), "exposed.shingles"
    )
    best_match_size = F.greatest("smallest", max_overlap)
    joined = unresolved.join(node_counts, "node", "left")
    return (
        shared_counts.attach(
            joined, F.col("component"), "exposed", F.col("node"), "left"
        )
        .where(is_similar(max_overlap, F.col("n_shingles"), best_match_size, percent))
        .select(*unresolved.columns)
    )


def _find_edges_in_tiles(
    unresolved: DataFrame, node_shingles: DataFrame, config: Similarity
) -> DataFrame:
    """Find the remaining edges between components in each neighbourhood of connected buckets."""
    percent = config.percent
    linkable = stage(_filter_linkable_nodes(unresolved, node_shingles, percent))
    neighbourhoods = connected_components(linkable.select("node", F.explode("anchors")))
    members = linkable.join(neighbourhoods.toDF("node", "neighbourhood"), "node")
    return (
        _assign_to_tiles(members, node_shingles, config)
        .groupBy("neighbourhood", "left", "right")
        .applyInArrow(lambda tile: link_tile(tile, percent), "a bigint, b bigint")
    )


def _assign_to_tiles(
    members: DataFrame, node_shingles: DataFrame, config: Similarity
) -> DataFrame:
    """Hash-partition each neighbourhood into blocks and replicate each block to its tiles.

    The largest component's blocks are numbered last and need not be compared with each other.
    """
    min_load = F.lit(1 / config.tile_rows)
    load = F.greatest(F.col("n_shingles") / config.tile_shingles, min_load)
    layouts = GroupStats.of(
        members.groupBy(F.col("neighbourhood").alias("key"), "component")
        .agg(F.count("*").alias("n_rows"), F.sum(load).alias("load"))
        .groupBy("key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max_by("component", "load").alias("largest"),
            F.ceil(F.max("load")).alias("largest_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
        )
        .where(F.col("other_blocks") > 0)
    )
    n_other = F.col("layout.other_blocks")
    n_largest = F.col("layout.largest_blocks")
    in_largest = F.col("component") == F.col("layout.largest")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, n_other + F.pmod(node_hash, n_largest)).otherwise(
        F.pmod(node_hash, n_other)
    )
    n_tiles = F.when(in_largest, n_other).otherwise(n_other + n_largest)
    return (
        layouts.attach(
            members.join(node_shingles, "node"),
            F.col("neighbourhood"),
            "layout",
            F.col("node"),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            "neighbourhood",
            F.least(block, "partner").alias("left"),
            F.greatest(block, "partner").alias("right"),
            (block <= F.col("partner")).alias("is_left"),
            (block >= F.col("partner")).alias("is_right"),
            "component",
            "shingles",
        )
    )


def _grouped_sets(nodes: DataFrame, components: DataFrame) -> GroupStats:
    """Map each shingle set in a multi-document group to that group's ``first`` document."""
    labelled_nodes = stage(
        _with_components(nodes.drop("buckets", "n_shingles"), components)
    )
    groups = GroupStats.of(
        labelled_nodes.groupBy(F.col("component").alias("key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("n_rows").alias("documents"),
            F.min("first").alias("first"),
        )
        .where(F.col("documents") > 1)
    )
    members = groups.attach(labelled_nodes, F.col("component"), "group", F.col("node"))
    return GroupStats.of(
        members.select(F.col("digest").alias("key"), "n_rows", "group.first")
    )
