"""Tests for the graph operators, on both the single-task and distributed join code paths."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from emberdesk.operators.components import connected_components
from emberdesk.operators.fixed_point import fixed_point
from emberdesk.operators.routes import find_best_routes
from emberdesk.session import MAX_TASK_EDGES
from tests import brute_force
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, make_df, settings


@pytest.fixture(params=["in a task", "by joins"], autouse=True)
def either_way(spark, request):
    overrides = (
        {**LARGE_SCALE_SETTINGS, MAX_TASK_EDGES.setting: 4}
        if request.param == "by joins"
        else {}
    )
    with settings(spark, overrides):
        yield


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(1000, 2000), 120)))
    star_edges = [(500, leaf) for leaf in range(450, 550)]
    random_edges = [(rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(30)]
    edges = chain_edges + star_edges + random_edges * 2 + [(99, 99)]
    actual = defaultdict(set)
    labels = connected_components(make_df(spark, edges, "a long, b long")).collect()
    for node, component in labels:
        actual[component].add(node)
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert len(labels) == len(nodes)
    assert all(component in members for component, members in actual.items())
    expected = brute_force.find_components(nodes, edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_fixed_point_returns_least_solution(spark):
    constants_df = make_df(
        spark, zip("abcde", [1.0, 0.0, 0.0, 0.0, 3.0]), "node string, value double"
    )
    # The c-d cycle has no unique solution: any c == d satisfies it.
    terms_df = make_df(
        spark,
        [
            ("a", "b", 0.02),
            ("b", "a", 0.05),
            ("c", "d", 1.0),
            ("d", "c", 1.0),
            ("b", "c", 0.5),
        ],
        "node string, other string, weight double",
    )
    expected = {"a": 1 / 0.999, "b": 0.05 / 0.999, "c": 0, "d": 0, "e": 3}
    assert dict(fixed_point(constants_df, terms_df).collect()) == pytest.approx(
        expected, abs=1e-10
    )


def test_fixed_point_solves_slowly_converging_cycles(spark):
    nodes = ["goal", "stays", "ping", "pong", "feeds"]
    constants_df = make_df(
        spark, [(n, float(n == "goal")) for n in nodes], "node string, value double"
    )
    edges = [
        ("stays", "stays", 0.999),
        ("stays", "goal", 0.001),
        ("feeds", "ping", 0.5),
    ]
    edges += [
        ("ping", "pong", 0.9999),
        ("pong", "ping", 0.9999),
        ("pong", "goal", 0.0001),
    ]
    terms_df = make_df(spark, edges, "node string, other string, weight double")
    pong = 1 / 1.9999
    expected = {
        "goal": 1,
        "stays": 1,
        "ping": 0.9999 * pong,
        "pong": pong,
        "feeds": 0.49995 * pong,
    }
    assert dict(fixed_point(constants_df, terms_df).collect()) == pytest.approx(
        expected, rel=1e-10
    )


def test_fixed_point_converges_within_tolerance_when_too_dense_to_substitute(
    spark, monkeypatch
):
    monkeypatch.setattr("emberdesk.operators.fixed_point._HEAVY_WEIGHTS", (1.0,))
    constants_df = make_df(spark, [("a", 1.0), ("b", 0.0)], "node string, value double")
    edges = [("a", "b", 0.2), ("b", "a", 0.2)]
    terms_df = make_df(spark, edges, "node string, other string, weight double")
    actual = dict(fixed_point(constants_df, terms_df, tolerance=1e-4).collect())
    assert actual == pytest.approx({"a": 1 / 0.96, "b": 0.2 / 0.96}, rel=1e-4)


def test_most_probable_route_can_differ_from_shortest(spark):
    edges = {
        ("a", "d"): 0.1,
        ("a", "b"): 0.9,
        ("b", "c"): 1.0,
        ("c", "d"): 0.5,
        ("c", "a"): 0.5,
    }
    edges |= {("d", "e"): 1.0, ("e", "d"): 1.0, ("g", "g"): 1.0}
    expected = [
        {"start": start, "end": end, "hops": hops, "chance": probability}
        for (start, end), (hops, probability) in brute_force.all_pairs_paths(
            edges
        ).items()
    ]
    assert {"start": "a", "end": "d", "hops": 1, "chance": 0.45} in expected
    rows = [(*pair, probability) for pair, probability in edges.items()]
    routes_df = find_best_routes(
        make_df(spark, rows, "start string, end string, chance double")
    )
    assert_same_rows(routes_df, expected)
