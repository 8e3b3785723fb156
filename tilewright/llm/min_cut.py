"""Minimum-cost binary labelling of graph nodes via max-flow/min-cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def minimum_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Return the sorted source-side nodes of a minimum cut, choosing the smallest set on ties.

    A positive terminal capacity connects the source to a node, and a negative one connects the node
    to the sink. An edge (u, v, weight) adds its weight to the cost if it crosses the cut.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        parents = _bfs_from_source(excess, residual)
        deficit_nodes = [node for node in parents if excess[node] < 0]
        if not deficit_nodes:
            return sorted(parents)
        for target in deficit_nodes:
            _augment_path(target, parents, excess, residual)


def _bfs_from_source(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, int | None]:
    """Run a breadth-first search of the residual graph and return each visited node's parent."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    parents = dict.fromkeys(queue)
    for node in queue:
        if excess[node] >= 0:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    queue.append(neighbour)
    return parents


def _augment_path(
    target: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Push the bottleneck flow along the BFS path to ``target``, a node connected to the sink."""
    path, root = [], target
    while parents[root] is not None:
        path.append((parents[root], root))
        root = parents[root]
    flow = min(excess[root], -excess[target], *(residual[u][v] for u, v in path))
    excess[root] -= flow
    excess[target] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
