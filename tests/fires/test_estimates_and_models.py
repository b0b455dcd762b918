"""Test that estimates meet their error bounds and models beat baselines on the held-out year."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import fmean, median

import numpy as np
import pytest

from emberdesk.plans.fires import estimates, models
from tests.support import as_rows, assert_same_rows, read_table_rows, write_tables


@pytest.fixture(scope="module")
def hotspots(large) -> list[dict]:
    return read_table_rows(large, "foco_calor")


def cell(row: dict, cells_per_degree: int) -> tuple[int, int]:
    return math.floor(row["lat"] * cells_per_degree), math.floor(
        row["lon"] * cells_per_degree
    )


@pytest.mark.parametrize("tables", ["large", "odd"])
def test_burned_cell_estimates_are_within_tolerance_at_each_grouping_level(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    cells_by_group = defaultdict(list)
    for row in read_table_rows(source, "foco_calor"):
        year, biome = row["data"].year, row["bioma"]
        groups = (
            ("year_biome", year, biome),
            ("year", year, None),
            ("biome", None, biome),
        )
        for group in (*groups, ("total", None, None)):
            cells_by_group[group].append(cell(row, 100))
    rows = estimates.approx_burned_cells(spark, source).collect()
    assert {row[:3]: row.detections for row in rows} == {
        k: len(v) for k, v in cells_by_group.items()
    }
    for row in rows:
        assert row.cells == pytest.approx(
            len(set(cells_by_group[row[:3]])), rel=0.05, abs=3
        )


@pytest.mark.parametrize("tables", ["large", "odd"])
def test_hottest_cells_include_all_heavy_hitters(spark, request, tables):
    source = request.getfixturevalue(tables)
    counts = Counter(cell(row, 10) for row in read_table_rows(source, "foco_calor"))
    total = counts.total()
    heavy_hitters = {key for key, count in counts.items() if count >= total / 400}
    rows = estimates.approx_hottest_cells(spark, source).collect()
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in rows}
    for row in rows:
        assert row.total_rows == total and counts[row[:2]] >= total / 800
        assert row.detections == pytest.approx(counts[row[:2]], abs=total / 1000)


def test_stratified_sample_is_uniform_and_independent_of_row_order(
    spark, large, hotspots, tmp_path
):
    strata = defaultdict(set)
    for row in hotspots:
        strata[row["data"].year, row["bioma"]].add(row["id"])
    rows = estimates.hotspot_inspection_sample(spark, large).collect()
    assert Counter(row[1:3] for row in rows) == {
        k: min(len(v), 20) for k, v in strata.items()
    }
    assert all(row.id in strata[row[1:3]] for row in rows)
    assert sum(row.weight for row in rows) == pytest.approx(len(hotspots))
    assert 0.45 < fmean(row.id < median(strata[row[1:3]]) for row in rows) < 0.55
    reversed_source = write_tables(tmp_path, foco_calor=hotspots[::-1])
    assert set(
        estimates.hotspot_inspection_sample(spark, reversed_source).collect()
    ) == set(rows)


def test_biome_is_predicted_from_location(spark, medium):
    detections = read_table_rows(medium, "foco_calor")
    held_out_ids = [
        row["id"]
        for row in detections
        if row["bioma"] is None or row["data"].year >= 2024
    ]
    rows = models.fill_missing_biome(spark, medium).collect()
    assert sorted(row.id for row in rows) == sorted(held_out_ids)
    assert fmean(row.bioma == row.predicted_bioma for row in rows if row.bioma) > 0.85


def test_forecast_beats_historical_mean_baseline(spark, large, hotspots):
    with_municipality = [row for row in hotspots if row["municipio"] is not None]
    train_counts = Counter(
        row["municipio"] for row in with_municipality if row["data"].year < 2024
    )
    actual_counts = Counter(
        (row["municipio"], row["data"].date().replace(day=1))
        for row in with_municipality
    )
    rows = models.forecast_monthly_hotspots(spark, large).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 12 * len(train_counts)
    assert all(
        row.actual == actual_counts[row[:2]] and row.forecast >= 0 for row in rows
    )
    baseline_sse = sum(
        (row.actual - train_counts[row.municipio] / 252) ** 2 for row in rows
    )
    assert sum((row.actual - row.forecast) ** 2 for row in rows) < 0.8 * baseline_sse


def test_fire_risk_meets_auc_threshold_and_is_calibrated(spark, large, hotspots):
    burned_keys = {
        (*cell(row, 10), row["data"].date().replace(day=1)) for row in hotspots
    }
    rows = models.cell_fire_risk(spark, large).collect()
    assert len(rows) == 12 * len({key[:2] for key in burned_keys if key[2].year < 2024})
    assert all(
        row.burned == (row[:3] in burned_keys) and 0 <= row.risk <= 1 for row in rows
    )
    negative_scores = sorted(row.risk for row in rows if not row.burned)
    rank_sums = [
        bisect_left(negative_scores, r.risk) + bisect_right(negative_scores, r.risk)
        for r in rows
        if r.burned
    ]
    assert fmean(rank_sums) / 2 / len(negative_scores) > 0.83
    assert 0.5 < fmean(row.risk for row in rows) / fmean(row.burned for row in rows) < 2


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (models.fill_missing_biome, "bioma"),
        (models.forecast_monthly_hotspots, "actual"),
        (models.cell_fire_risk, "burned"),
    ],
)
def test_held_out_rows_do_not_affect_predictions(
    spark, odd, as_if_huge, tmp_path, job, outcome
):
    overrides = {"bioma": "other", "municipio": "X", "data": datetime(2024, 6, 6)}
    rows = read_table_rows(odd, "foco_calor")
    modified_rows = [
        row | overrides if row["data"].year >= 2024 else row for row in rows
    ]
    predictions = as_rows(job(spark, odd).drop(outcome))
    assert predictions and all(None not in row.values() for row in predictions)
    new_predictions_df = job(
        spark, write_tables(tmp_path, foco_calor=modified_rows)
    ).drop(outcome)
    assert_same_rows(new_predictions_df, predictions)


def test_brigade_base_clusters_are_compact_and_converged(spark, large, hotspots):
    in_bounds = [
        row for row in hotspots if -19 <= row["lat"] <= -8 and -47 <= row["lon"] <= -37
    ]
    coords = np.array([(row["lat"], row["lon"]) for row in in_bounds], dtype=float)
    rows = sorted(models.brigade_base_clusters(spark, large).collect())
    squared_distances = (
        (coords[:, None] - np.array([row[1:3] for row in rows])) ** 2
    ).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert [row.base_id for row in rows] == list(range(1, 21))
    assert [row.detections for row in rows] == np.bincount(assignments).tolist()

    def compute_sse(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    total_sse = sum(row.squared_distance for row in rows)
    assert total_sse == pytest.approx(squared_distances.min(axis=1).sum())
    assert total_sse < 0.06 * compute_sse(coords)
    assert (
        sum(compute_sse(coords[assignments == cluster]) for cluster in range(20))
        > 0.99 * total_sse
    )


@pytest.mark.parametrize(("places", "bases"), [(0, 0), (3, 3), (6, 5)])
def test_empty_clusters_are_reseeded(spark, tmp_path, monkeypatch, places, bases):
    monkeypatch.setattr(
        models, "_fit_bases", lambda *_: [(-12.0, -40.0), (0.0, 0.0)][:places]
    )
    lats = [Decimal(-12) + Decimal("0.000001") * step for step in range(places)] * 2
    source = write_tables(
        tmp_path, foco_calor=[{"lat": lat, "lon": Decimal(-40)} for lat in lats]
    )
    rows = models.brigade_base_clusters(spark, source, count=5).collect()
    assert sorted(row.base_id for row in rows) == list(range(1, bases + 1))
    assert sum(row.detections for row in rows) == len(lats)
