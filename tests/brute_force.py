"""Brute-force reference implementations of algorithms."""

from collections import defaultdict
from collections.abc import Iterable


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.append(component)
        unvisited -= component
    return components


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(target):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def all_pairs_paths(edges: dict[tuple, float]) -> dict[tuple, tuple[int, float]]:
    """Return minimum hops and maximum probability between distinct nodes (Floyd-Warshall)."""
    paths = {pair: (1, prob) for pair, prob in edges.items()}
    for via in {node for pair in edges for node in pair}:
        incoming = [(start, path) for (start, end), path in paths.items() if end == via]
        outgoing = [(end, path) for (start, end), path in paths.items() if start == via]
        for start, prefix in incoming:
            for end, suffix in outgoing:
                hops, prob = paths.get((start, end), (len(edges) + 1, 0))
                paths[start, end] = min(hops, prefix[0] + suffix[0]), max(
                    prob, prefix[1] * suffix[1]
                )
    return {(start, end): path for (start, end), path in paths.items() if start != end}
