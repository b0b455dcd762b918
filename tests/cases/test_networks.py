"""Test the area and client graph jobs against pure-Python reference implementations."""

from collections import Counter
from itertools import pairwise

import pytest

from emberdesk.defaults import UNIT_AREAS
from emberdesk.plans.cases import clients, flow
from tests import brute_force
from tests.cases.by_hand import DESTINATION, ORIGIN, case_histories, undeleted_moves
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(params=["small", "odd"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def count_transfers(source: str) -> tuple[Counter, Counter, Counter]:
    """Count moves between different areas by pair, by origin and by destination."""
    pairs = [(move[ORIGIN], move[DESTINATION]) for move in undeleted_moves(source)]
    pairs = [(src, dst) for src, dst in pairs if None not in (src, dst) and src != dst]
    return Counter(pairs), *map(Counter, zip(*pairs))


def test_routing_rank_matches_weighted_pagerank(spark, source):
    edge_counts, moves_out, moves_in = count_transfers(source)
    areas = {*moves_out, *moves_in}
    scores = dict.fromkeys(areas, 1 / len(areas))
    for _ in range(200):
        prev_scores = scores
        scores = dict.fromkeys(
            areas,
            (1 - 0.85 * sum(prev_scores[area] for area in moves_out)) / len(areas),
        )
        for (src, dst), count in edge_counts.items():
            scores[dst] += 0.85 * prev_scores[src] * count / moves_out[src]
    expected = [
        {
            "area_id": area,
            "score": score,
            "moves_in": moves_in[area],
            "moves_out": moves_out[area],
        }
        for area, score in scores.items()
    ]
    assert_same_rows(flow.area_routing_rank(spark, source), expected)


def test_usual_routes_match_all_pairs_paths(spark, source):
    edge_counts, moves_out, _ = count_transfers(source)
    frequent_edges = {
        (src, dst): count / moves_out[src]
        for (src, dst), count in edge_counts.items()
        if 20 * count >= moves_out[src]
    }
    expected = [
        {"from_area_id": src, "to_area_id": dst, "hops": hops, "best_probability": prob}
        for (src, dst), (hops, prob) in brute_force.all_pairs_paths(
            frequent_edges
        ).items()
    ]
    assert_same_rows(flow.area_usual_routes(spark, source), expected)


def test_unit_reach_probability_matches_fixed_point_iteration(spark, source):
    transitions, arrivals = Counter(), Counter()
    for moves in case_histories(source):
        route = [move[DESTINATION] for move in moves if move[DESTINATION] is not None]
        arrivals.update(route)
        transitions.update(pairwise(route))
    probs = initial_probs = {area: float(area in UNIT_AREAS) for area in arrivals}
    for _ in range(2_000):
        prev_probs, probs = probs, dict(initial_probs)
        for (src, dst), count in transitions.items():
            probs[src] += (
                (src not in UNIT_AREAS) * prev_probs[dst] * count / arrivals[src]
            )
    expected = [
        {"area_id": area, "arrivals": arrivals[area], "probability": prob}
        for area, prob in probs.items()
    ]
    assert_same_rows(flow.unit_reach_probability(spark, source), expected)


def test_related_case_groups_match_connected_components(spark, source, as_if_huge):
    edges = [
        (("case", row["processo_id"]), ("client", row["cliente_id"]))
        for row in read_table_rows(source, "processo_cliente")
        if row["processo_id"] and row["cliente_id"]
    ]
    expected = []
    for component in brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    ):
        cases = [node_id for node_type, node_id in component if node_type == "case"]
        sizes = {
            "group_cases": len(cases),
            "group_clients": len(component) - len(cases),
        }
        expected += [
            {"processo_id": case, "group_id": min(cases), **sizes} for case in cases
        ]
    assert_same_rows(clients.related_case_groups(spark, source), expected)
