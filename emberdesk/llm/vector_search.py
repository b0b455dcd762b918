"""Approximate nearest neighbour search using an inverted file (IVF) index with early pruning.

After a random rotation, the leading dimensions of two vectors give an estimate of their distance.
A candidate is pruned as soon as that estimate rejects the hypothesis that it is among the nearest
(Gao and Long, "High-dimensional approximate nearest neighbor search", SIGMOD 2023). Each inverted
list is stored in column blocks, so the remaining blocks of a pruned candidate can be skipped.

Lists are split into parts of bounded size, and each query is shuffled to the parts of the lists
it probes. Neither side is ever broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberdesk.llm.columns import (
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    with_struct_fields,
)
from emberdesk.session import shuffle_partition_count
from emberdesk.storage import stage

_BLOCK_DIMENSIONS = 16
_SAMPLE_ROWS_PER_LIST = 16
_K_MEANS_STEPS = 10
_CALIBRATION_QUERIES = 200

# The default part size is the row count divided by _PARTS, clamped to the _PART_ROWS range.
_PARTS, _PART_ROWS = 256, (256, 16_384)

# Maximum number of matrix elements that a task processes at a time.
_MAX_MATRIX_CELLS = 2**19

# Above this fraction of active pairs, a dense matrix product is faster than gathering the pairs.
_DENSE_SHARE = 0.05

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _batch_slices(num_rows: int, width: int) -> Iterator[slice]:
    batch_size = max(_MAX_MATRIX_CELLS // max(width, 1), 1)
    return (
        slice(start, start + batch_size)
        for start in range(0, max(num_rows, 1), batch_size)
    )


def _nearest_indices(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest ``candidates`` for each query, nearest first."""
    blocks = (
        _squared_distances(queries[batch], candidates)
        for batch in _batch_slices(len(queries), len(candidates))
    )
    if k == 1:
        return np.concatenate([block.argmin(axis=1) for block in blocks])[:, None]
    return np.concatenate(
        [block.argsort(kind="stable")[:, :k].copy() for block in blocks]
    )


def _paired_distances(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the squared distance between each pair ``left[rows[i]]`` and ``right[columns[i]]``."""
    slices = _batch_slices(len(rows), left.shape[1])
    return np.concatenate(
        [((left[rows[s]] - right[columns[s]]) ** 2).sum(axis=1) for s in slices]
    )


class ColumnBlocks:
    """The vectors in one part of an inverted list, rotated and split into blocks of dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._rotation = rotation
        self._centre = vectors.mean(axis=0)
        self._blocks = self._rotated(vectors)
        self._spread = ((vectors - self._centre) ** 2).sum(axis=1).max()
        self.dimensions_read = 0

    def _rotated(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = (vectors - self._centre) @ self._rotation
        split_points = range(_BLOCK_DIMENSIONS, rotated.shape[1], _BLOCK_DIMENSIONS)
        return [
            np.ascontiguousarray(block)
            for block in np.split(rotated, split_points, axis=1)
        ]

    def search(
        self, queries: pa.RecordBatch, k: int, epsilon: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` in this part within its ``bound``, with exact distances."""
        for batch in _batch_slices(len(queries), len(self._ids)):
            ids = queries["id"][batch].to_numpy()
            vectors = _to_matrix(queries["vector"][batch])
            bounds = queries["bound"][batch].to_numpy()
            rows, columns = self._survivors(ids, vectors, bounds**2, k, epsilon)
            scores = np.sqrt(_paired_distances(vectors, self._vectors, rows, columns))
            order = np.lexsort((self._ids[columns], scores, rows))
            rows = rows[order]
            columns = columns[order]
            scores = scores[order]
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            results = {
                "query_id": ids[rows],
                "vec_id": self._ids[columns],
                "score": scores,
            }
            yield pa.record_batch(results).filter(
                (ranks < k) & (scores <= bounds[rows])
            )

    def _survivors(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        squared_bounds: np.ndarray,
        k: int,
        epsilon: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs that remain after pruning."""
        is_active = ids[:, None] != self._ids
        is_seed = np.zeros_like(is_active)
        partial_distances = np.zeros(is_active.shape)
        rounding_tolerance = 1e-12 * (
            ((vectors - self._centre) ** 2).sum(axis=1) + self._spread
        )
        scanned_dims, num_dims = 0, vectors.shape[1]
        for query_block, block in zip(self._rotated(vectors), self._blocks):
            self.dimensions_read += is_active.sum() * block.shape[1]
            if is_active.mean() > _DENSE_SHARE:
                partial_distances += _squared_distances(query_block, block)
            else:
                partial_distances[is_active] += _paired_distances(
                    query_block, block, *np.nonzero(is_active)
                )
            if not scanned_dims and len(self._ids) > k:
                is_seed, seed_bounds = self._seeds(
                    vectors, np.where(is_active, partial_distances, np.inf), k
                )
                squared_bounds = np.minimum(squared_bounds, seed_bounds)
            scanned_dims += block.shape[1]
            margin = (1 + epsilon / math.sqrt(scanned_dims)) ** 2
            thresholds = (
                squared_bounds * min(margin * scanned_dims / num_dims, 1)
                + rounding_tolerance
            )
            is_active &= partial_distances <= thresholds[:, None]
        return np.nonzero(is_active | is_seed)

    def _seeds(
        self, vectors: np.ndarray, partial_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Select the top ``k`` candidates for each query by partial distance.

        Returns a mask of those candidates and their maximum exact squared distance per query.
        """
        columns = partial_distances.argpartition(k - 1, axis=1)[:, :k].ravel()
        rows = np.repeat(np.arange(len(vectors)), k)
        is_seed = np.zeros(partial_distances.shape, bool)
        is_seed[rows, columns] = True
        distances = _paired_distances(vectors, self._vectors, rows, columns)
        return is_seed, distances.reshape(-1, k).max(axis=1)


def _scan_parts(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray, k: int, epsilon: float
) -> Iterator[pa.RecordBatch]:
    """Buffer one part at a time and stream its queries. A null ``bound`` marks an indexed row."""
    current_part = None
    member_batches = []
    blocks = None
    for batch in batches:
        part_ids = batch["part"].to_numpy()
        is_query = batch["bound"].is_valid().to_numpy(zero_copy_only=False)
        run_starts = np.flatnonzero(np.diff(2 * part_ids + is_query, prepend=-1))
        for start, stop in pairwise([*run_starts, len(batch)]):
            if part_ids[start] != current_part:
                current_part = part_ids[start]
                member_batches = []
                blocks = None
            if not is_query[start]:
                member_batches.append(batch[start:stop])
            elif member_batches:
                if blocks is None:
                    members = pa.concat_batches(member_batches)
                    blocks = ColumnBlocks(
                        members["id"].to_numpy(),
                        _to_matrix(members["vector"]),
                        rotation,
                    )
                yield from blocks.search(batch[start:stop], k, epsilon)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors and deduplicate by ``id``, taking the minimum ``vector``."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return (
        df.where(F.isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: all vectors with their assigned ``part``, plus the small trained model.

    ``layout`` holds each inverted list's ``first`` part and its number of ``parts``.
    ``recalls[n]`` is the recall measured on the training sample with n + 1 probes.
    """

    members: DataFrame
    layout: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    list_rows: np.ndarray
    recalls: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        sample_rows: int = 32_768,
        part_rows: int | None = None,
        seed: int = 0,
    ) -> VectorIndex:
        """Index (``vec_id``, ``embedding``) rows, training centroids on at most ``sample_rows``.

        A row is skipped if its id is null, or if its vector is null, zero, contains a null or
        non-finite value, or does not have the most common length. For duplicate ids, the minimum
        vector is kept. Empty input produces an index that returns no results.
        """
        valid_vectors = stage(_filter_valid_vectors(df))
        length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
        num_dims, num_vectors = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.where(F.size("vector") == num_dims)

        rng = np.random.default_rng(seed)
        sample = (
            _sample_vectors(valid_vectors, num_vectors, sample_rows, seed)
            if num_vectors
            else np.zeros((1, 1))
        )
        num_lists = max(
            min(math.isqrt(num_vectors) // 2, len(sample) // _SAMPLE_ROWS_PER_LIST), 1
        )
        centroids = _fit_k_means(sample, num_lists, rng)
        nearest_list = map_blocks(
            "vector",
            lambda vectors: {
                "list": _nearest_indices(_to_matrix(vectors), centroids, 1)[:, 0]
            },
            "list bigint",
        )
        assigned_vectors = stage(with_struct_fields(valid_vectors, nearest_list))

        list_rows = np.zeros(num_lists, np.int64)
        for list_id, size in assigned_vectors.groupBy("list").count().collect():
            list_rows[list_id] = size
        part_rows = part_rows or min(
            max(num_vectors // _PARTS, _PART_ROWS[0]), _PART_ROWS[1]
        )
        part_counts = -(-list_rows // part_rows)
        layout = pa.table(
            {
                "list": range(num_lists),
                "first": lengths_to_offsets(part_counts)[:-1],
                "parts": part_counts,
            }
        )
        # Safe to broadcast: the number of lists is bounded by the sample size.
        layout = F.broadcast(
            df.sparkSession.createDataFrame(layout).where(F.col("parts") > 0)
        )
        members = assigned_vectors.join(layout, "list").select(
            (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).alias("part"),
            "id",
            "vector",
        )
        rotation, _ = np.linalg.qr(rng.standard_normal((num_dims, num_dims)))
        return cls(
            members,
            layout,
            rotation,
            centroids,
            list_rows,
            _compute_recall_curve(sample, centroids),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        recall: float = 0.98,
        epsilon: float = 2.1,
    ) -> DataFrame:
        """Find the top ``k`` neighbours of each query (``vec_id``, ``embedding``).

        A query never matches its own id. It probes as many lists as were needed to reach
        ``recall`` on the sample. The nearest lists are scanned first, and their results give a
        distance bound for the rest. A larger ``epsilon`` prunes later and drops fewer true
        neighbours.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact Euclidean
        distance), with ties broken by lowest id. A query returns fewer than ``k`` rows only if the
        index has too few vectors, and no rows if it would not be valid for indexing.
        """
        valid_queries = _filter_valid_vectors(queries).where(
            F.size("vector") == len(self.rotation)
        )
        num_probes = min(np.searchsorted(self.recalls, recall) + 1, len(self.centroids))
        routed = stage(with_struct_fields(valid_queries, self._routes(k, num_probes)))

        unbounded = routed.withColumn("bound", F.lit(math.inf))
        near_results = stage(
            _select_top_k(self._scan(unbounded, "near_lists", k, epsilon), k)
        )
        bounds = near_results.where(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").alias("bound")
        )
        far_results = self._scan(routed.join(bounds, "id"), "far_lists", k, epsilon)
        return _select_top_k(near_results.drop("rank").union(far_results), k)

    def _routes(self, k: int, num_probes: int) -> Column:
        """Select each query's nearest lists (over ``k`` rows in total) and its remaining probes."""
        centroids = self.centroids
        list_rows = self.list_rows

        def route_queries(vectors: pa.Array) -> dict:
            routes = {"near_lists": [], "far_lists": []}
            for batch in _batch_slices(len(vectors), len(centroids)):
                list_ids = _nearest_indices(
                    _to_matrix(vectors[batch]), centroids, len(centroids)
                ).astype(np.int32)
                is_near = list_rows[list_ids].cumsum(axis=1) - list_rows[list_ids] <= k
                is_far = ~is_near & (np.arange(len(centroids)) < num_probes)
                for chunks, mask in zip(routes.values(), (is_near, is_far)):
                    chunks.append(to_list_array(list_ids[mask], mask.sum(axis=1)))
            return {name: pa.concat_arrays(chunks) for name, chunks in routes.items()}

        return map_blocks(
            "vector", route_queries, "near_lists array<int>, far_lists array<int>"
        )

    def _scan(
        self, queries: DataFrame, lists_col: str, k: int, epsilon: float
    ) -> DataFrame:
        rotation = self.rotation
        part_ids = F.sequence("first", F.col("first") + F.col("parts") - 1)
        probes = (
            queries.withColumn("list", F.explode(lists_col))
            .join(self.layout, "list")
            .select(F.explode(part_ids).alias("part"), "id", "vector", "bound")
        )
        return (
            self.members.unionByName(probes, allowMissingColumns=True)
            .repartition(shuffle_partition_count(queries.sparkSession), "part")
            .sortWithinPartitions("part", F.isnotnull("bound"))
            .mapInArrow(
                lambda batches: _scan_parts(batches, rotation, k, epsilon),
                _RESULT_SCHEMA,
            )
        )


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_rows: int, seed: int
) -> np.ndarray:
    """Sample up to ``sample_rows`` vectors in random order, independent of partitioning."""
    id_hash = F.xxhash64(F.lit(seed), "id")
    candidates = vectors.where(F.pmod(id_hash, num_vectors) < 2 * sample_rows + 32)
    return _to_matrix(
        candidates.orderBy(id_hash)
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )


def _fit_k_means(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = sample[rng.choice(len(sample), num_clusters, replace=False)]
    for _ in range(_K_MEANS_STEPS):
        labels = _nearest_indices(sample, centroids, 1)[:, 0]
        sizes = np.bincount(labels, minlength=num_clusters)[:, None]
        sums = np.stack(
            [np.bincount(labels, column, num_clusters) for column in sample.T], axis=1
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _compute_recall_curve(
    sample: np.ndarray, centroids: np.ndarray, num_neighbours: int = 10
) -> np.ndarray:
    queries = sample[:_CALIBRATION_QUERIES]
    labels = _nearest_indices(sample, centroids, 1)[:, 0]
    ground_truth = _nearest_indices(queries, sample, num_neighbours + 1)[:, 1:]
    probe_ranks = _nearest_indices(queries, centroids, len(centroids)).argsort(axis=1)
    hit_ranks = np.take_along_axis(probe_ranks, labels[ground_truth], axis=1)
    return np.bincount(hit_ranks.ravel(), minlength=len(centroids)).cumsum() / max(
        hit_ranks.size, 1
    )
