"""Test that estimates meet their error bounds and models beat baselines on held-out cases."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import fmean

import pytest

from emberdesk.defaults import UNIT_AREAS
from emberdesk.plans.cases import models, stays, workload
from emberdesk.plans.cases.models import FAMILY_KEY
from tests.cases.by_hand import DESTINATION, ORIGIN, case_histories
from tests.support import as_rows, read_table_rows, write_tables


def test_approx_distinct_cases_per_month_and_rolling_year(spark, medium):
    cases_by_area_month = defaultdict(list)
    for move in (move for moves in case_histories(medium) for move in moves):
        month = move["data_hora"].year * 12 + move["data_hora"].month
        if move[DESTINATION] is not None:
            cases_by_area_month[move[DESTINATION], month].append(move["processo_id"])
    rows = as_rows(workload.approx_cases_per_area(spark, medium))
    assert len(rows) == len(cases_by_area_month)
    for row in rows:
        month = row["month"].year * 12 + row["month"].month
        monthly_cases = [
            cases_by_area_month[row["area_id"], month - lag] for lag in range(12)
        ]
        assert row["moves"] == len(monthly_cases[0])
        for column, cases in (
            ("cases", set(monthly_cases[0])),
            ("cases_12_months", set().union(*monthly_cases)),
        ):
            assert abs(row[column] - len(cases)) <= max(0.05 * len(cases), 2)


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, large):
    waits = defaultdict(list)
    for move, next_move in (
        pair for moves in case_histories(large) for pair in pairwise(moves)
    ):
        wait_time = next_move["data_hora"] - move["data_hora"]
        waits[move["status_processo_id"]].append(wait_time.total_seconds() / 3600)
    rows = as_rows(stays.approx_status_wait_quantiles(spark, large))
    assert len(rows) == len(waits)
    for row in rows:
        hours = sorted(waits[row["status_processo_id"]])
        count = row["waits"]
        assert count == len(hours)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * count), 1)
            max_rank = min(math.ceil((percentile + 0.5) / 100 * count) + 1, count)
            assert (
                hours[min_rank - 1]
                <= row[f"p{percentile}_hours"]
                <= hours[max_rank - 1]
            )


def test_turnaround_model_beats_training_mean_baseline(spark, medium):
    train_labels = []
    holdout_days = {}
    split_date = datetime(2023, 1, 1)
    for moves in case_histories(medium):
        move_iter = (move for move in moves if move[DESTINATION] is not None)
        entry_move = next(
            (move for move in move_iter if move[DESTINATION] in UNIT_AREAS), None
        )
        exit_move = next(
            (move for move in move_iter if move[DESTINATION] not in UNIT_AREAS), None
        )
        days = exit_move and (
            exit_move["data_hora"] - entry_move["data_hora"]
        ) / timedelta(days=1)
        if exit_move and exit_move["data_hora"] < split_date:
            train_labels.append(math.log1p(days))
        if entry_move and entry_move["data_hora"] >= split_date:
            holdout_days[entry_move["processo_id"]] = days

    rows = as_rows(models.predict_unit_turnaround(spark, medium))
    assert {row["processo_id"]: row["actual_days"] for row in rows} == holdout_days
    assert all(0 <= row["predicted_days"] < math.inf for row in rows)
    eval_pairs = [
        (math.log1p(row["actual_days"]), math.log1p(row["predicted_days"]))
        for row in rows
        if row["actual_days"] is not None
    ]
    baseline_mae = fmean(abs(actual - fmean(train_labels)) for actual, _ in eval_pairs)
    assert (
        fmean(abs(actual - predicted) for actual, predicted in eval_pairs)
        < 0.75 * baseline_mae
    )


def test_family_classifier_accuracy_on_holdout_cases(spark, medium):
    catalog = read_table_rows(medium, "catalogo")
    families = {row["codigo"] for row in catalog if row["tabela"] == "familia_processo"}
    holdout_ids = [
        case["processo_id"]
        for case in read_table_rows(medium, "processo")
        if case[FAMILY_KEY] not in families
        or (case["data_formacao"] or datetime.max).year >= 2023
    ]
    rows = as_rows(models.classify_case_family(spark, medium))
    assert sorted(row["processo_id"] for row in rows) == sorted(holdout_ids)
    labelled = [row for row in rows if row[FAMILY_KEY] in families]
    assert (
        fmean(row[FAMILY_KEY] == row["predicted_family_id"] for row in labelled) > 0.8
    )


def test_family_classifier_uses_full_text_ignoring_case_and_whitespace(spark, tmp_path):
    # Synthetic descriptions.
    training = [("poço", "water"), ("poço", "water"), ("queimada ilegal", "fire")]
    unlabelled = [
        "\t QUEIMADA\n",
        "poço " * 20_000 + "queimada ilegal",
        "Poço",
        "",
        None,
    ]
    cases = [
        {"descricao": text, FAMILY_KEY: family, "data_formacao": datetime(2020, 1, 1)}
        for text, family in [(text, "unknown") for text in unlabelled] + training
    ]
    source = write_tables(
        tmp_path,
        processo=[
            {"processo_id": str(case_id), **case} for case_id, case in enumerate(cases)
        ],
        catalogo=[
            {"tabela": "familia_processo", "codigo": c}
            for c in ("water", "fire", "unused")
        ],
    )
    rows = as_rows(models.classify_case_family(spark, source).orderBy("processo_id"))
    assert [row["predicted_family_id"] for row in rows] == ["fire"] * 2 + ["water"] * 3


@pytest.mark.parametrize("families", ["a", "baa"])
def test_empty_vocabulary_falls_back_to_majority_family(spark, tmp_path, families):
    training = [
        {FAMILY_KEY: family, "data_formacao": datetime(2020, 1, 1)}
        for family in families
    ]
    cases = [
        {"processo_id": str(n), **case}
        for n, case in enumerate([*training, {"descricao": "new"}])
    ]
    catalog = [{"tabela": "familia_processo", "codigo": code} for code in "ab"]
    source = write_tables(tmp_path, processo=cases, catalogo=catalog)
    assert (
        models.classify_case_family(spark, source).first()["predicted_family_id"] == "a"
    )


def test_next_area_model_beats_most_frequent_destination_baseline(spark, medium):
    routed_moves = [
        m
        for moves in case_histories(medium)
        for m in moves
        if m[DESTINATION] is not None
    ]
    destination_counts = defaultdict(Counter)
    for move in routed_moves:
        if move["data_hora"].year < 2024:
            destination_counts[move[ORIGIN]][move[DESTINATION]] += 1
    baseline = {
        origin: counts.most_common(1)[0][0]
        for origin, counts in destination_counts.items()
    }
    holdout_moves = [move for move in routed_moves if move["data_hora"].year >= 2024]

    rows = as_rows(models.predict_next_area(spark, medium))
    assert sorted(row["move_id"] for row in rows) == sorted(
        move["move_id"] for move in holdout_moves
    )
    assert {row["predicted_area_id"] for row in rows} <= set().union(
        *destination_counts.values()
    )
    baseline_accuracy = fmean(
        baseline.get(move[ORIGIN]) == move[DESTINATION] for move in holdout_moves
    )
    assert (
        fmean(row["actual_area_id"] == row["predicted_area_id"] for row in rows)
        > baseline_accuracy + 0.03
    )


@pytest.mark.parametrize(
    "job",
    [
        models.predict_unit_turnaround,
        models.classify_case_family,
        models.predict_next_area,
    ],
)
def test_predictions_are_non_null_for_edge_case_rows(spark, odd, as_if_huge, job):
    predictions = [row[-1] for row in job(spark, odd).collect()]
    assert predictions and None not in predictions
