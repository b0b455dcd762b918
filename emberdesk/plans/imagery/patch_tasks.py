"""Executor-side functions that build grid patches and process them after Spark's shuffle and sort.

This module is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from emberdesk.operators.graph_tasks import component_roots
from emberdesk.plans.imagery.raster_tasks import TILE_PIXELS, WINDOW_PIXELS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
SpectralIndex = Callable[[np.ndarray, np.ndarray], np.ndarray]

# A patch is one pixel of the coarsest level. Its `places` column holds row-major pixel offsets
# from the south-west corner.
LEVELS = 4
PATCH = ("patch_x", "patch_y")
PATCH_PIXELS = 2 ** (LEVELS - 1)


def contrast(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high - low) / (high + low)


def _run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))


def _to_list_array(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def cut_patches(batches: Batches, schema: pa.Schema, index: SpectralIndex) -> Batches:
    """Split each window into one row per patch, with its clear pixels' offsets and index values."""
    for batch in batches:
        chunk_ids = np.cumsum(batch["pixels"].to_numpy()) // WINDOW_PIXELS
        chunk_starts = np.flatnonzero(_run_start_mask(chunk_ids))
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            windows = batch[start:end]
            x, y, high, low = (
                windows[n].flatten().to_numpy() for n in ("x", "y", "high", "low")
            )
            window_idx = np.repeat(
                np.arange(len(windows)), windows["x"].value_lengths()
            )
            keys = np.array([x // PATCH_PIXELS, y // PATCH_PIXELS, window_idx])
            order = np.lexsort(keys)
            patch_starts = np.flatnonzero(_run_start_mask(*keys[:, order]))
            patch_x, patch_y, window_idx = keys[:, order[patch_starts]]
            offsets = (y % PATCH_PIXELS * PATCH_PIXELS + x % PATCH_PIXELS).astype(
                np.int8
            )
            list_columns = [
                _to_list_array(patch_starts, values[order])
                for values in (offsets, index(high, low))
            ]
            passthrough_columns = [
                windows[name].take(window_idx) for name in schema.names[4:]
            ]
            yield pa.record_batch(
                [patch_x, patch_y, *list_columns, *passthrough_columns], schema
            )


def _rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[tuple]:
    """Rebatch sorted rows on group boundaries, yielding each batch with its per-row group IDs."""
    carryover = []
    for batch in batches:
        (rows,) = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()
        )
        group_ids = (
            np.cumsum(_run_start_mask(*[np.asarray(rows[key]) for key in keys])) - 1
        )
        if last_group_start := np.searchsorted(group_ids, group_ids[-1]):
            yield rows[:last_group_start], group_ids[:last_group_start]
        carryover = [rows[last_group_start:]]
    for rows in carryover:
        yield rows, np.zeros(len(rows), int)


def _latest_observations(
    batch: pa.RecordBatch, group_ids: np.ndarray, time_col: str
) -> tuple[np.ndarray, ...]:
    """Deduplicate observations by pixel and time, keeping the last.

    Returns row indices, pixel IDs and values, sorted by pixel and then time.
    """
    row_idx = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
    pixel_ids = (
        group_ids[row_idx] * PATCH_PIXELS**2 + batch["places"].flatten().to_numpy()
    )
    order = np.argsort(pixel_ids, kind="stable")
    last_idx = order[
        np.roll(
            _run_start_mask(
                pixel_ids[order], np.asarray(batch[time_col])[row_idx[order]]
            ),
            -1,
        )
    ]
    return (
        row_idx[last_idx],
        pixel_ids[last_idx],
        batch["values"].flatten().to_numpy()[last_idx],
    )


def blend_patches(batches: Batches, schema: pa.Schema) -> Batches:
    """Build a median composite per layer and patch, and yield its tile fragment at every level."""
    for batch, group_ids in _rebatch_by_group(batches, ["layer", *PATCH]):
        _, pixel_ids, values = _latest_observations(batch, group_ids, "acquired_at")
        values = values[np.lexsort([values, pixel_ids])]
        starts = np.flatnonzero(_run_start_mask(pixel_ids))
        counts = np.diff(starts, append=len(pixel_ids))
        patches = batch.filter(_run_start_mask(group_ids))
        medians = np.full(len(patches) * PATCH_PIXELS**2, np.nan)
        middle_values = values[starts + (counts - 1) // 2], values[starts + counts // 2]
        medians[pixel_ids[starts]] = np.mean(middle_values, axis=0)

        for level in range(LEVELS):
            patch_size = PATCH_PIXELS >> level
            blocks = medians.reshape(-1, patch_size, 2**level, patch_size, 2**level)
            valid_counts = np.isfinite(blocks).sum(axis=(2, 4))
            patch_idx, dy, dx = valid_idx = np.nonzero(valid_counts)
            means = np.nansum(blocks, axis=(2, 4))[valid_idx] / valid_counts[valid_idx]
            tile_x, x = np.divmod(
                patches["patch_x"].to_numpy()[patch_idx] * patch_size + dx, TILE_PIXELS
            )
            tile_y, y = np.divmod(
                patches["patch_y"].to_numpy()[patch_idx] * patch_size + dy, TILE_PIXELS
            )
            offsets = ((TILE_PIXELS - 1 - y) * TILE_PIXELS + x).astype(np.int32)
            starts = np.flatnonzero(_run_start_mask(patch_idx))
            tile_key = [
                patches["layer"],
                np.full(len(starts), level),
                tile_x[starts],
                tile_y[starts],
            ]
            yield pa.record_batch(
                [
                    *tile_key,
                    _to_list_array(starts, offsets),
                    _to_list_array(starts, means),
                ],
                schema,
            )


# Connected components of burned pixels are first labelled within square blocks of this width.
BLOCK = ("seen_on", "block_x", "block_y")
BLOCK_PIXELS = 256

# Adjacency is symmetric, so 8-connectivity needs only four of the neighbour offsets.
NEIGHBOUR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def thousandths(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return the floor of 1000 times the normalized difference, using exact integer arithmetic."""
    return (1000 * (high - low) // (high + low)).astype(float)


def find_drops(
    batches: Batches, schema: pa.Schema, least_drop: int, most_days: int
) -> Batches:
    """Yield pixels whose value fell by at least ``least_drop`` since their previous observation.

    The two observations must be at most ``most_days`` days apart.
    """
    for batch, group_ids in _rebatch_by_group(batches, PATCH):
        row_idx, pixel_ids, values = _latest_observations(batch, group_ids, "seen_on")
        dates = np.asarray(batch["seen_on"])[row_idx]
        drops = -np.diff(values).astype(np.int32)
        within_max_gap = np.diff(dates).astype(int) <= most_days
        prev_idx = np.flatnonzero(
            (np.diff(pixel_ids) == 0) & within_max_gap & (drops >= least_drop)
        )
        dy, dx = np.divmod(pixel_ids[prev_idx] % PATCH_PIXELS**2, PATCH_PIXELS)
        left, bottom = (
            batch[axis].to_numpy()[row_idx[prev_idx]] * PATCH_PIXELS for axis in PATCH
        )
        columns = [
            dates[prev_idx + 1],
            left + dx,
            bottom + dy,
            drops[prev_idx],
            dates[prev_idx],
        ]
        yield pa.record_batch(columns, schema)


def join_in_blocks(batches: Batches, schema: pa.Schema) -> Batches:
    """Label each pixel with the first pixel of its connected component within the block.

    Each block's rows must be sorted by ``y`` and ``x``.
    """
    # Pad with one row and column so that neighbour lookups do not wrap around block edges.
    stride = BLOCK_PIXELS + 1
    for batch, group_ids in _rebatch_by_group(batches, BLOCK):
        x = batch["x"].to_numpy()
        y = batch["y"].to_numpy()
        pixel_ids = (group_ids * stride + y % BLOCK_PIXELS) * stride + x % BLOCK_PIXELS
        neighbour_ids = pixel_ids[:, None] + [
            dy * stride + dx for dx, dy in NEIGHBOUR_OFFSETS
        ]
        candidate_idx = np.searchsorted(pixel_ids, neighbour_ids) % len(pixel_ids)
        is_adjacent = pixel_ids[candidate_idx] == neighbour_ids
        roots = component_roots(
            len(pixel_ids), np.nonzero(is_adjacent)[0], candidate_idx[is_adjacent]
        )
        yield pa.record_batch([*batch.columns, x[roots], y[roots]], schema)
