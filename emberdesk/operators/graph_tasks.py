"""In-memory graph algorithms that run in a single task. Callers must check the graph size first.

This module is pickled by value, so executors do not need the package installed.
"""

import heapq
import sys
from collections import deque
from collections.abc import Hashable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

AdjacencyList = dict[Hashable, list[tuple[Hashable, float]]]


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute (``node``, ``component``) labels from (``a``, ``b``) edges."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]))
    roots = component_roots(len(nodes), *np.split(codes, 2))
    yield pd.DataFrame({"node": nodes, "component": nodes[roots]})


def solve_system(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve value = constant + weights * value. Rows with a null ``other`` hold the constants."""
    frames = list(batches)
    if not frames:
        return
    system = pd.concat(frames)
    constants = system[system["other"].isna()]
    terms = system.dropna(subset="other")
    nodes = pd.Index(constants["node"])
    rows = nodes.get_indexer(terms["node"])
    columns = nodes.get_indexer(terms["other"])
    matrix = np.identity(len(nodes))
    np.subtract.at(matrix, (rows, columns), terms["weight"].to_numpy())

    # Nodes unreachable from a non-zero constant are exactly 0. Exclude them, since their cycles
    # could make the matrix singular.
    values = constants["weight"].to_numpy(copy=True)
    is_reachable = values != 0
    while (frontier := rows[is_reachable[columns] & ~is_reachable[rows]]).size:
        is_reachable[frontier] = True
    values[is_reachable] = np.linalg.solve(
        matrix[np.ix_(is_reachable, is_reachable)], values[is_reachable]
    )
    yield pd.DataFrame({"node": nodes, "value": values})


def find_routes_from(source: Hashable, adjacency: AdjacencyList) -> list[tuple]:
    """Return (source, target, min hops, max path probability) for every other reachable node."""
    hops, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for target, _ in adjacency.get(node, ()):
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)

    probabilities, heap = {}, [(-1.0, source)]
    while heap:
        neg_probability, node = heapq.heappop(heap)
        if node not in probabilities:
            probabilities[node] = -neg_probability
            for target, probability in adjacency.get(node, ()):
                heapq.heappush(heap, (neg_probability * probability, target))
    return [
        (source, target, hops[target], probabilities[target])
        for target in hops
        if target != source
    ]
