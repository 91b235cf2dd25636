"""Exact cheapest cover of an hourly need by shifts of consecutive hours.

Shifts cover runs of consecutive hours, so the covering matrix has consecutive
ones in every column and the problem is a minimum-cost flow on the hour
boundaries (Veinott and Wagner, 1962): boundary ``t`` supplies
``need[t] - need[t-1]``, every shift is an uncapacitated arc ``start -> end``
and free arcs ``t+1 -> t`` absorb overstaffing. Integer supplies give integer
flows, which are the headcounts. A shift of length ``L`` costs ``L * M + 1``
with ``M`` above any possible shift count, so paid hours are minimised first and
the number of shifts second.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle

# Runs inside Python workers; shipped with the job so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INFINITE = 10 ** 9


class _Graph:
    def __init__(self, n: int):
        self.adj: list[list[list[int]]] = [[] for _ in range(n)]

    def add(self, u: int, v: int, cap: int, cost: int) -> tuple[int, int]:
        self.adj[u].append([v, cap, cost, len(self.adj[v])])
        self.adj[v].append([u, 0, -cost, len(self.adj[u]) - 1])
        return u, len(self.adj[u]) - 1

    def min_cost_flow(self, s: int, t: int) -> None:
        n = len(self.adj)
        while True:
            dist = [None] * n
            prev: list[tuple[int, int] | None] = [None] * n
            dist[s] = 0
            queue, queued = [s], [False] * n
            queued[s] = True
            while queue:  # shortest augmenting path by label correcting (costs may be negative)
                u = queue.pop(0)
                queued[u] = False
                for i, (v, cap, cost, _) in enumerate(self.adj[u]):
                    if cap > 0 and (dist[v] is None or dist[u] + cost < dist[v]):
                        dist[v] = dist[u] + cost
                        prev[v] = (u, i)
                        if not queued[v]:
                            queued[v] = True
                            queue.append(v)
            if dist[t] is None:
                return
            push, v = INFINITE, t
            while v != s:
                u, i = prev[v]
                push = min(push, self.adj[u][i][1])
                v = u
            v = t
            while v != s:
                u, i = prev[v]
                edge = self.adj[u][i]
                edge[1] -= push
                self.adj[v][edge[3]][1] += push
                v = u


def cover(need: Sequence[int], shortest: int = 4, longest: int = 8) -> list[tuple[int, int, int]]:
    """Headcounts ``[(start, length, count)]`` covering ``need`` in the fewest paid hours, then shifts.

    ``need[h]`` is the workers needed in hour ``h`` of the window; shifts lie
    inside the window. Raises when some positive need cannot be covered (a
    window shorter than the shortest shift).
    """
    hours = len(need)
    need = [max(0, int(x)) for x in need]
    if sum(need) == 0:
        return []
    if hours < shortest:
        raise ValueError(f"a window of {hours} hours holds no shift of {shortest} or more hours")
    weight = sum(need) + 1
    source, sink = hours + 1, hours + 2
    g = _Graph(hours + 3)
    shifts = {}
    for length in range(shortest, min(longest, hours) + 1):
        for start in range(0, hours - length + 1):
            shifts[(start, length)] = g.add(start, start + length, INFINITE, length * weight + 1)
    for t in range(hours):
        g.add(t + 1, t, INFINITE, 0)
    for t in range(hours + 1):
        supply = (need[t] if t < hours else 0) - (need[t - 1] if t > 0 else 0)
        if supply > 0:
            g.add(source, t, supply, 0)
        elif supply < 0:
            g.add(t, sink, -supply, 0)
    g.min_cost_flow(source, sink)
    out = []
    for (start, length), (u, i) in shifts.items():
        count = INFINITE - g.adj[u][i][1]
        if count > 0:
            out.append((start, length, count))
    return sorted(out)


def paid_hours_and_shifts(plan: Sequence[tuple[int, int, int]]) -> tuple[int, int]:
    return sum(length * count for _, length, count in plan), sum(count for _, _, count in plan)
