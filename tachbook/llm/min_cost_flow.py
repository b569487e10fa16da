"""Minimum-cost flow that allocates words from document pools to the quotas of their sources.

Each pool is supplied by parallel arcs, one for each fraction of a pass over its documents. Every arc
costs more than the previous one, which makes the cost of repetition convex. Arcs from pools to their
sources have zero cost, and each source accepts flow up to its quota. Since only the supply arcs have a
cost, the shortest augmenting path always starts with the cheapest one that can reach an unfilled quota.
"""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pool = tuple[Source, ...]

ARCS_PER_PASS = 8


def route(
    sizes: Mapping[Pool, int], quotas: Mapping[Source, int], passes: int
) -> dict[Source, dict[Pool, int]]:
    """Return the number of words each source gets from each pool in a minimum-cost maximum flow.

    No pool supplies more than ``passes`` times its size. Ties go to the pool that is listed first.
    """
    network = _ResidualNetwork(quotas)
    for arc in range(passes * ARCS_PER_PASS):
        for pool, size in sizes.items():
            capacity = size * (arc + 1) // ARCS_PER_PASS - size * arc // ARCS_PER_PASS
            while capacity and (pushed := network.augment(pool, capacity)):
                capacity -= pushed
    return {source: network.flow[source] for source in quotas}


class _ResidualNetwork:
    """The residual network, excluding the supply arcs."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.wanted = dict(quotas)
        self.flow: dict[Source, dict[Pool, int]] = defaultdict(dict)
        self._dead_ends: set[Source] = set()

    def augment(self, pool: Pool, capacity: int) -> int:
        """Push up to ``capacity`` words along one augmenting path from ``pool`` and return the amount pushed."""
        path = self._path(pool)
        if not path:
            return 0
        destination = path[0][2]
        delta = min(
            capacity,
            self.wanted[destination],
            *(self.flow[donor][via] for donor, via, _ in path[:-1]),
        )
        self.wanted[destination] -= delta
        for _, via, recipient in path:
            self.flow[recipient][via] = self.flow[recipient].get(via, 0) + delta
        for donor, via, _ in path[:-1]:
            self.flow[donor][via] -= delta
            if not self.flow[donor][via]:
                del self.flow[donor][via]
        return delta

    def _path(self, pool: Pool) -> list[tuple[Source, Pool, Source]]:
        """Find an augmenting path by breadth-first search, or return an empty list if there is none.

        Edges are ``(donor, pool, recipient)`` tuples, ordered from an unfilled quota back to ``pool``.
        The edge that leaves ``pool`` has no donor.
        """
        parent_edges = {
            source: (None, pool, source)
            for source in pool
            if source not in self._dead_ends
        }
        queue = deque(parent_edges)
        while queue:
            source = queue.popleft()
            if self.wanted[source]:
                path = [parent_edges[source]]
                while path[-1][2] not in pool:
                    path.append(parent_edges[path[-1][0]])
                return path
            for via in self.flow[source]:
                for recipient in via:
                    if (
                        recipient not in parent_edges
                        and recipient not in self._dead_ends
                    ):
                        parent_edges[recipient] = (source, via, recipient)
                        queue.append(recipient)
        self._dead_ends.update(parent_edges)
        return []
