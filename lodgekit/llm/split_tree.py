"""A multiway tree over vectors for exact searches between two distances.

Each node has several split points, and a vector belongs to the nearest one, so
hyperplanes part the children.  Each point also stores how near and how far the
vectors of every child lie from it.  A search for vectors between two distances
of a query leaves out a child as soon as one of those ranges, moved by the query's
own distance to the point, misses the ring.

Inner products become distances by one added entry that brings every stored
vector to the same length ``reach``; a query's added entry is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

POINTS = 16


class SplitTree:
    """Split points chosen from a sample; :meth:`set_ranges` must follow, over all vectors."""

    def __init__(self, sample: np.ndarray, reach2: float, rows: int, leaf_rows: int, points: int = POINTS):
        self.reach2, self.slack, self.leaves = reach2, 1e-6 * max(1.0, reach2) ** 0.5, 0
        self.points: list[np.ndarray] = []
        #: Of each node: a node's number, or ``-1 - leaf``.
        self.children: list[np.ndarray] = []
        self.random = np.random.default_rng(0)
        full = self.lengthen(sample)
        waiting = [(full, None)]
        while waiting:
            here, parent = waiting.pop(0)
            chosen = self._choose(here, points) if len(here) * rows > leaf_rows * len(full) and len(here) >= 4 * points else here[:0]
            if len(chosen) < 2:
                number, self.leaves = -1 - self.leaves, self.leaves + 1
            else:
                number = len(self.points)
                nearest = (here @ chosen.T).argmax(1)
                self.points.append(chosen)
                self.children.append(np.zeros(len(chosen), int))
                waiting += [(here[nearest == j], (number, j)) for j in range(len(chosen))]
            if parent:
                self.children[parent[0]][parent[1]] = number
        self.low = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.high = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def lengthen(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with the entry that gives all of them one length."""
        return np.c_[vectors, np.sqrt(np.maximum(self.reach2 - (vectors * vectors).sum(1), 0))]

    def _choose(self, here: np.ndarray, points: int) -> np.ndarray:
        """Distinct vectors far from each other, picked one by one from a few times as many."""
        candidates = np.unique(here[self.random.choice(len(here), min(len(here), 3 * points), replace=False)], axis=0)
        picked = [0]
        nearest = candidates @ candidates[0]
        while len(picked) < min(points, len(candidates)):
            picked.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, candidates @ candidates[picked[-1]])
        return candidates[np.unique(picked)]

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(node, rows, child, distances)`` for every node that vectors pass; at last ``(-1, all rows, leaf, none)``."""
        full, at = self.lengthen(vectors), np.full(len(vectors), 0 if self.points else -1)
        for node, (points, children) in enumerate(zip(self.points, self.children, strict=True)):
            rows = np.nonzero(at == node)[0]
            if len(rows):
                products = full[rows] @ points.T
                child = products.argmax(1)
                yield node, rows, child, np.sqrt(np.maximum(2 * (self.reach2 - products), 0))
                at[rows] = children[child]
        yield -1, np.arange(len(vectors)), -1 - at, np.zeros((0, 0))

    def set_ranges(self, node: int, child: int, low: np.ndarray, high: np.ndarray) -> None:
        """Least and greatest distance of a child's vectors from each of the node's points."""
        self.low[node][:, child], self.high[node][:, child] = low, high

    def visits(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which leaves (columns) can hold vectors whose inner product with a query lies from ``least`` to ``most``."""
        own = (queries * queries).sum(1) + self.reach2
        near = np.sqrt(np.maximum(own - 2 * most, 0)) - self.slack
        far = np.sqrt(np.maximum(own - 2 * least, 0)) + self.slack
        wanted = least <= most
        inside = np.zeros((len(queries), self.leaves), bool)
        if not self.points:
            inside[:, 0] = wanted
            return inside
        reached = {0: wanted}
        for node, (points, children) in enumerate(zip(self.points, self.children, strict=True)):
            rows = np.nonzero(reached.pop(node))[0]
            apart = np.sqrt(np.maximum(own[rows, None] - 2 * queries[rows] @ points[:, :-1].T, 0))
            for j, child in enumerate(children):
                low, high = self.low[node][:, j], self.high[node][:, j]
                nearest = np.maximum(apart - high, low - apart).max(1)
                farthest = (apart + high).min(1)
                into = np.zeros(len(queries), bool)
                into[rows] = (nearest <= far[rows]) & (farthest >= near[rows])
                if child < 0:
                    inside[:, -1 - child] = into
                else:
                    reached[int(child)] = into
        return inside
