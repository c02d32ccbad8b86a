"""Minimum-cost binary labelling of graph nodes using a minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost boolean labelling, breaking ties toward the fewest true labels.

    A positive score is the cost of labelling a node false (its capacity from the source). The
    magnitude of a negative score is the cost of labelling it true (its capacity to the sink). An
    edge (a, b, cost) adds `cost` if its endpoints have different labels. After computing the maximum
    flow, nodes reachable from the source in the residual graph are labelled true.
    """
    terminal_capacity = list(scores)
    residual = [{} for _ in scores]
    for a, b, cost in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + cost
    reachable = [False] * len(scores)
    for node in range(len(scores)):
        while terminal_capacity[node] > 0 and not reachable[node]:
            _augment(node, terminal_capacity, residual, reachable)
    return reachable


def _augment(
    start: int,
    terminal_capacity: list[int],
    residual: list[dict[int, int]],
    reachable: list[bool],
) -> None:
    """Push flow from `start` to the sink along a shortest augmenting path, found by BFS.

    If no path exists, mark all visited nodes as `reachable` from the source. This is final, because
    no later augmenting path can pass through them.
    """
    predecessors, queue = {start: start}, [start]
    for end in queue:
        if terminal_capacity[end] < 0:
            break
        for neighbour, capacity in residual[end].items():
            if capacity and neighbour not in predecessors and not reachable[neighbour]:
                predecessors[neighbour] = end
                queue.append(neighbour)
    else:
        for node in queue:
            reachable[node] = True
        return

    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        terminal_capacity[start],
        -terminal_capacity[end],
        *(residual[a][b] for a, b in path)
    )
    terminal_capacity[start] -= flow
    terminal_capacity[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
