"""Minimum-cost flow by successive shortest paths, reusing one search for all tied paths."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import pairwise

type Arc = tuple[Hashable, Hashable]

_UNREACHED = (math.inf, 0)


def min_cost_flow(
    arcs: Iterable[tuple[Hashable, Hashable, int, int]],
    source: Hashable,
    sink: Hashable,
) -> dict[Arc, int]:
    """Return the minimum-cost maximum flow as a mapping from arc to nonzero flow.

    Each arc is ``(tail, head, capacity, cost)``, with a non-negative cost per unit. At most one
    arc may connect any two nodes.
    """
    residual: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
    costs, forward_arcs = {}, []
    for tail, head, capacity, cost in arcs:
        residual[tail][head], residual[head][tail] = capacity, 0
        costs[tail, head], costs[head, tail] = cost, -cost
        forward_arcs.append((tail, head))

    while successors := _shortest_path_arcs(residual, costs, source, sink):
        while path := _find_augmenting_path(residual, successors, source, sink):
            bottleneck = min(residual[tail][head] for tail, head in path)
            for tail, head in path:
                residual[tail][head] -= bottleneck
                residual[head][tail] += bottleneck
    return {
        (tail, head): residual[head][tail]
        for tail, head in forward_arcs
        if residual[head][tail]
    }


def _shortest_path_arcs(
    residual: dict, costs: dict, source: Hashable, sink: Hashable
) -> dict:
    """Build adjacency lists of the minimum-cost paths in the residual graph using Bellman-Ford.

    Ties are broken by hop count, so the result is acyclic. It is empty if the sink is unreachable.
    """
    distances, pending = {source: (0, 0)}, {source}

    def distance_via(tail: Hashable, head: Hashable) -> tuple[float, int]:
        cost, hops = distances[tail]
        return (
            (cost + costs[tail, head], hops + 1) if residual[tail][head] else _UNREACHED
        )

    while pending:
        frontier, pending = pending, set()
        for tail, head in (
            (tail, head) for tail in frontier for head in residual[tail]
        ):
            if distance_via(tail, head) < distances.get(head, _UNREACHED):
                distances[head] = distance_via(tail, head)
                pending.add(head)
    return {
        tail: [
            head
            for head in reversed(residual[tail])
            if distance_via(tail, head) == distances.get(head)
        ]
        for tail in distances
        if sink in distances
    }


def _find_augmenting_path(
    residual: dict, successors: dict, source: Hashable, sink: Hashable
) -> list[Arc]:
    """Find a path by DFS, pruning saturated arcs and dead ends from ``successors`` in place."""
    stack = [source]
    while stack and stack[-1] != sink:
        heads = successors[stack[-1]]
        if not heads:
            stack.pop()
        elif residual[stack[-1]][heads[-1]] and (
            heads[-1] == sink or successors[heads[-1]]
        ):
            stack.append(heads[-1])
        else:
            heads.pop()
    return list(pairwise(stack))
