"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from emberdesk.jobs import JOBS
from emberdesk.operators.skew import ensure_parallelism
from emberdesk.sources.tables import SourceTables
from tests.support import get_executed_plan, settings

SLOW_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("hotspot_burning_streaks", "data municipio"),
        ("hotspot_density_grids", "lat lon data"),
        (
            "approx_cases_per_area",
            "processo_id data_hora area_usuario_destino_id excluido",
        ),
    ],
)
def test_reports_scan_source_once_with_column_pruning(spark, small, name, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(JOBS[name](spark, small))
    )
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    "name", ["case_movement_history", "unit_visits", "movement_log_audit"]
)
def test_skewed_case_is_partitioned_by_slice(spark, odd, as_if_huge, name):
    plan = get_executed_plan(JOBS[name](spark, odd))
    assert re.search(r"hashpartitioning\(processo_id#\d+, _slice#", plan)
    assert not SLOW_OPERATORS.search(plan)


@pytest.mark.parametrize(
    "name", ["case_previous_status", "case_movement_history", "unit_visits"]
)
def test_carry_over_scans_push_down_hot_key_filter(spark, odd, as_if_huge, name):
    plan = get_executed_plan(JOBS[name](spark, odd))
    scans = re.findall(r"PushedFilters: (.*excluido.*)", plan)
    assert len(scans) > 1
    assert (
        sum(not re.search(r"[ \[](In|EqualTo)\(processo_id", scan) for scan in scans)
        == 1
    )


def test_repartitions_only_tables_with_few_splits_and_distinct_reuses_shuffle(
    spark, small
):
    lines = SourceTables(spark, small)["foco_linha"]
    assert (
        get_executed_plan(ensure_parallelism(lines, "linha_id").distinct()).count(
            "Exchange"
        )
        == 1
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        assert "Exchange" not in get_executed_plan(
            ensure_parallelism(lines.select("linha_id"))
        )
