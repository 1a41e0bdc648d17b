"""Minimum-cost flow on small networks, by successive shortest paths."""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable

Edge = tuple[Hashable, Hashable, int, float]


def min_cost_flow(edges: list[Edge], source: Hashable, sink: Hashable) -> list[int]:
    """The flow on each edge ``(from, to, capacity, cost)`` of the cheapest greatest flow."""
    out: dict[Hashable, list[int]] = {}
    ends, room, cost = [], [], []
    for a, b, capacity, price in edges:
        for end, free, c, start in ((b, capacity, price, a), (a, 0, -price, b)):
            out.setdefault(start, []).append(len(ends))
            ends.append(end)
            room.append(free)
            cost.append(c)
    while True:
        best, via, queue, waiting = {source: 0.0}, {}, deque([source]), {source}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for e in out.get(node, ()):
                to, total = ends[e], best[node] + cost[e]
                if room[e] > 0 and total < best.get(to, float("inf")) - 1e-9:
                    best[to], via[to] = total, e
                    if to not in waiting:
                        waiting.add(to)
                        queue.append(to)
        if sink not in via:
            return [room[2 * i + 1] for i in range(len(edges))]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
