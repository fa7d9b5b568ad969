"""Minimum-cost flow for networks with a few edges per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field


@dataclass(eq=False, slots=True)
class Edge:
    """A residual graph edge. Its flow equals the residual capacity (``room``) of its ``reverse``."""

    head: Hashable
    room: int
    cost: int
    reverse: "Edge" = field(default=None, repr=False)

    @property
    def flow(self) -> int:
        """The current flow on this edge."""
        return self.reverse.room


class Network:
    """A directed flow network with non-negative integer capacities and costs."""

    def __init__(self):
        self._leaving: dict[Hashable, list[Edge]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> Edge:
        """Add and return an edge, whose ``flow`` can be read after :meth:`send`."""
        edge = Edge(head, capacity, cost)
        edge.reverse = Edge(tail, 0, -cost, edge)
        self._leaving[tail].append(edge)
        self._leaving[head].append(edge.reverse)
        return edge

    def send(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow using successive shortest paths.

        All shortest paths are saturated after each search, so only one search is needed per
        distinct path length.
        """
        while sink in (distances := self._distances(source)):
            self._fill_shortest_paths(source, sink, distances)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum ``(cost, hops)`` to each node reachable in the residual graph."""
        distances = {source: (0, 0)}
        queue = deque([(source, (0, 0))])
        while queue:
            node, (cost, hops) = queue.popleft()
            if distances[node] != (cost, hops):
                continue
            for edge in self._leaving[node]:
                distance = (cost + edge.cost, hops + 1)
                if edge.room and distance < distances.get(edge.head, (math.inf, 0)):
                    distances[edge.head] = distance
                    queue.append((edge.head, distance))
        return distances

    def _fill_shortest_paths(
        self, source: Hashable, sink: Hashable, distances: dict
    ) -> None:
        admissible_edges = {
            node: [
                edge
                for edge in reversed(self._leaving[node])
                if distances.get(edge.head) == (cost + edge.cost, hops + 1)
            ]
            for node, (cost, hops) in distances.items()
        }
        path: list[Edge] = []
        while admissible_edges[source]:
            node = path[-1].head if path else source
            if node == sink:
                bottleneck = min(edge.room for edge in path)
                for edge in path:
                    edge.room -= bottleneck
                    edge.reverse.room += bottleneck
                path.clear()
            elif not admissible_edges[node]:
                admissible_edges[path.pop().reverse.head].pop()
            elif admissible_edges[node][-1].room:
                path.append(admissible_edges[node][-1])
            else:
                admissible_edges[node].pop()
