"""Executor-side helpers for word shingling, MinHash signatures and exact Jaccard comparison."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from emberdesk.llm.columns import to_list_array, lengths_to_offsets, splitmix64_finalize

# Shingle hashes are reduced modulo this size before being permuted.
_UNIVERSE_SIZE = 2**20

_SIGNATURE_BATCH_SIZE = 2_048
_COMPARISON_BATCH_SIZE = 4_096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. Texts shorter than ``width`` yield a single shingle, or
    none if they have no words.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = split.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    is_word = pc.binary_length(vocabulary).to_numpy().astype(bool)[word_ids]
    words = hashes[word_ids[is_word]]

    factors = splitmix64_finalize(np.arange(1, width + 1, dtype=np.uint64)) | 1
    padded = np.pad(words, (0, width))
    window_hashes = splitmix64_finalize(
        sum(padded[i : i + len(words)] * factors[i] for i in range(width))
    )

    def build_shingle_set(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            text_hash = (words[start:stop] * factors[: stop - start]).sum(keepdims=True)
            return splitmix64_finalize(text_hash)[: stop - start].view(np.int64)
        shingles = np.sort(window_hashes[start : stop - width + 1].view(np.int64))
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    offsets = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
    return [
        build_shingle_set(start, stop) for start, stop in pairwise(offsets.tolist())
    ]


def sets_to_arrow(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(sets), [len(shingles) for shingles in sets])


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives the entire signature from two permutations.

    The first permutation removes any structure in the set. Coordinate k is then the set's minimum
    under the second permutation, circularly shifted by k.
    """

    first: np.ndarray
    second: np.ndarray
    bands: int
    band_rows: int

    @classmethod
    def tuned(
        cls, threshold: float, band_rows: int, miss_rate: float, seed: int
    ) -> CirculantMinHash:
        """Create a hasher with enough LSH bands to meet ``miss_rate`` for pairs at ``threshold``."""
        collision_prob = min(threshold**band_rows, 1 - miss_rate)
        bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        rng = np.random.default_rng(seed)
        first, second = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )
        wrapped = np.concatenate([second, second[: bands * band_rows - 1]])
        return cls(first, wrapped, bands, band_rows)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        # All shifts of a position are contiguous, so each shingle needs only one slice.
        shifts = sliding_window_view(self.second, self.bands * self.band_rows)
        signatures = np.full((len(sets), shifts.shape[1]), _UNIVERSE_SIZE, np.uint32)
        for signature, shingles in zip(signatures, sets):
            positions = self.first[shingles & (_UNIVERSE_SIZE - 1)]
            for start in range(0, len(positions), _SIGNATURE_BATCH_SIZE):
                batch_min = shifts[
                    positions[start : start + _SIGNATURE_BATCH_SIZE]
                ].min(axis=0)
                np.minimum(signature, batch_min, out=signature)
        return signatures

    def buckets(self, sets: list[np.ndarray]) -> pa.ListArray:
        """Return each set's LSH bucket keys, one hash per signature band."""
        coordinates = np.arange(self.bands * self.band_rows, dtype=np.uint64) << 32
        hashes = splitmix64_finalize(self.signatures(sets) + coordinates)
        keys = hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return to_list_array(keys, np.full(len(sets), self.bands))


def is_similar(intersection_size, left_size, right_size, percent: int):
    """Check whether Jaccard similarity is at least ``percent``, for scalars, arrays or Columns."""
    return 100 * intersection_size >= percent * (
        left_size + right_size - intersection_size
    )


def link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compare all ``is_left`` and ``is_right`` sets and connect the components of similar pairs.

    Returns only the edges (``a``, ``b``) of a spanning forest, so there are fewer edges than rows.
    """
    sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    intersections = _intersection_sizes(sets, left, right)
    is_match = is_similar(intersections, sizes[left, None], sizes[right], percent)

    roots = tile["component"].to_numpy().copy()
    edges = []
    for row in np.flatnonzero(is_match.any(axis=1)):
        left_root = roots[left[row]]
        for right_root in np.setdiff1d(roots[right[is_match[row]]], left_root):
            edges.append((left_root, right_root))
            roots[roots == right_root] = left_root
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as incidence matrix products over shared shingles."""
    shingles = sets.flatten().to_numpy()
    set_ids = pc.list_parent_indices(sets).to_numpy()
    order = np.argsort(shingles)
    _, doc_freqs = np.unique(shingles[order], return_counts=True)
    set_ids = set_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)

    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(doc_freqs), _COMPARISON_BATCH_SIZE):
        counts = doc_freqs[start : start + _COMPARISON_BATCH_SIZE]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[set_ids[offsets[start] : offsets[start] + len(columns)], columns] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections
