"""Binary labelling of a page's blocks by minimum cut, computed with augmenting paths."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink side.

    A positive terminal capacity runs from the source to the node, and a negative one from the node
    to the sink. Each ``(u, v, capacity)`` edge is undirected.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            _augment(start, excess, residual, source_side)
    return source_side


def _augment(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> None:
    """Push flow along a shortest augmenting path from ``start`` to the sink.

    If there is none, mark every reachable node as source-side. No later path can pass through a
    marked node, so subsequent searches skip them.
    """
    predecessors, queue = {start: start}, [start]
    for end in queue:
        if excess[end] < 0:
            break
        for node, capacity in residual[end].items():
            if capacity and node not in predecessors and not source_side[node]:
                predecessors[node] = end
                queue.append(node)
    else:
        for node in queue:
            source_side[node] = True
        return
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
