"""A multiway hyperplane tree over vectors, searched by windows of distances.

Each split holds some of the points; every vector belongs to the nearest one, whose
subtree takes it. For each split point and each of its siblings' subtrees the tree
knows the least and the greatest distance between them. A search asks for all vectors
whose distance to a query lies in a window: by the triangle inequality, a subtree
whose ranges can't meet the window is passed over without looking at its vectors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WAYS = 8


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Split:
    points: np.ndarray
    #: For each way on, the number of another split or, below zero, -1 - the number of a leaf.
    ways: list[int] = field(default_factory=list)
    #: Distances from each split point (row) to the vectors of each subtree (column).
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None


class SplitTree:
    """The splits come from a sample; ``learn_range`` then has to see the ranges of all vectors."""

    def __init__(self, sample: np.ndarray, leaf_size: int = 150) -> None:
        self.splits: list[Split] = []
        self.leaves = 0
        self.leaf_size = leaf_size
        self.top = self._grow(sample, np.random.default_rng(3))

    def _grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        points = self._spread(vectors, rng) if len(vectors) > self.leaf_size else vectors[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        number = len(self.splits)
        split = Split(points)
        self.splits.append(split)
        nearest = distances(vectors, points).argmin(axis=1)
        split.ways = [self._grow(vectors[nearest == way], rng) for way in range(len(points))]
        split.least = np.full((len(points), len(points)), np.inf)
        split.greatest = np.full((len(points), len(points)), -np.inf)
        return number

    @staticmethod
    def _spread(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Split points far from one another, out of three times as many vectors."""
        some = vectors[rng.choice(len(vectors), min(len(vectors), 3 * WAYS), replace=False)]
        chosen, near = [0], distances(some, some[:1])[:, 0]
        while len(chosen) < WAYS and near.max() > 0:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, distances(some, some[chosen[-1:]])[:, 0])
        return some[chosen]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """The leaf of each vector, and the ranges that they span: split, point, way, least and greatest distance."""
        leaf, ranges = np.zeros(len(vectors), np.int64), []
        waiting = [(self.top, np.arange(len(vectors)))]
        while waiting:
            number, rows = waiting.pop()
            if number < 0:
                leaf[rows] = -1 - number
                continue
            split = self.splits[number]
            apart = distances(vectors[rows], split.points)
            nearest = apart.argmin(axis=1)
            for way, following in enumerate(split.ways):
                here = nearest == way
                if here.any():
                    low, high = apart[here].min(axis=0), apart[here].max(axis=0)
                    ranges += [(number, i, way, float(low[i]), float(high[i])) for i in range(len(low))]
                    waiting.append((following, rows[here]))
        return leaf, ranges

    def learn_range(self, split: int, point: int, way: int, least: float, greatest: float) -> None:
        self.splits[split].least[point, way] = least
        self.splits[split].greatest[point, way] = greatest

    def search(self, queries: np.ndarray, least: np.ndarray, greatest: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a leaf that may hold vectors in one of the query's windows.

        ``least`` and ``greatest`` hold a column for each window; ``slack`` covers rounding.
        """
        found, waiting = [], [(self.top, np.arange(len(queries)))]
        while waiting:
            number, rows = waiting.pop()
            if number < 0:
                found.append((rows, np.full(len(rows), -1 - number)))
                continue
            split = self.splits[number]
            apart = distances(queries[rows], split.points)[:, :, None]
            nearest = np.maximum(apart - split.greatest, split.least - apart).max(axis=1)
            farthest = (apart + split.greatest).min(axis=1)
            for way, following in enumerate(split.ways):
                meets = (nearest[:, way, None] <= greatest[rows] + slack) & (farthest[:, way, None] >= least[rows] - slack)
                if len(here := rows[meets.any(axis=1)]):
                    waiting.append((following, here))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(c) for c in zip(*found))
