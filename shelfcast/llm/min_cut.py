"""Minimum-cost binary labelling of graph nodes, solved as a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut.

    Ties are broken in favour of the smallest source side.

    Flow is pushed from each source-connected node to the sink along shortest augmenting paths.
    When no path remains, every node still reachable from it is on the source side and is excluded
    from later searches, which keeps the runtime near linear on pages with very many blocks.

    Args:
        terminal_capacities: Per-node capacity, from the source if positive or to the sink if
            negative.
        edges: Undirected ``(u, v, capacity)`` edges, where capacity is the cost of cutting the edge.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, is_source_side
            )
            if end is None:
                for node in parents:
                    is_source_side[node] = True
                continue
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the first node with residual capacity to the sink, if any."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
