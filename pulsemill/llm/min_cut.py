"""Minimum s-t cut for small graphs in which every node is connected to the source or the sink."""

from collections import deque
from collections.abc import Iterable, Sequence

# An undirected edge: (node, node, capacity).
Edge = tuple[int, int, int]


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[Edge]
) -> list[bool]:
    """Flag the nodes on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity is an edge from the source, and a negative one an edge to the sink.
    Flow is pushed from each node along shortest augmenting paths. If a node with excess cannot
    reach the sink, every node it reaches is fixed on the source side and skipped in later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        parents, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in parents
                    and not on_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    if excess[neighbour] < 0:
                        return neighbour, parents
                    queue.append(neighbour)
        return None, parents

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, parents = find_augmenting_path(start)
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
