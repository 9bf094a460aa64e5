"""An R-tree over count vectors that finds sets with a high Jaccard similarity.

A set's elements are hashed into groups, and the group sizes are the set's point. Two sets share at
most the sum of the smaller coordinates. A box of points gives the same bound with its upper corner,
so a search skips boxes in which no set can be similar enough.
"""

from __future__ import annotations

import numpy as np

GROUPS = 32
LEAF = 16
#: Counts are kept in a byte; a point with a larger one is full everywhere and excludes nothing.
FULL = 255


def enough(shared: np.ndarray, sizes: np.ndarray, size, percent: int) -> np.ndarray:
    """Whether so many shared elements give 100 * intersection >= percent * union."""
    return (100 + percent) * shared >= percent * (sizes + size)


def most_shared(points: np.ndarray, others: np.ndarray, sizes: np.ndarray, size) -> np.ndarray:
    """Upper bounds of the intersections; row by row, or all of ``points`` with one other."""
    bound = np.minimum(points, others).sum(axis=1, dtype=np.int64)
    smaller = np.minimum(sizes, size)
    return np.where((points[:, 0] == FULL) | (np.atleast_2d(others)[:, 0] == FULL), smaller, np.minimum(bound, smaller))


class CountTree:
    """Points packed by size and position into boxes, and boxes into larger boxes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.order = np.lexsort((*points.T[:2], sizes))
        self.points, self.sizes, self.percent = points[self.order], sizes[self.order], percent
        self.levels = []
        upper, low, high = self.points, self.sizes, self.sizes
        while len(upper) > LEAF:
            starts = np.arange(0, len(upper), LEAF)
            upper = np.maximum.reduceat(upper, starts)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((upper, low, high))

    def near(self, row: int, waiting: np.ndarray) -> np.ndarray:
        """Places (in tree order) of waiting points that may be similar enough to the one at ``row``."""
        point, size = self.points[row], self.sizes[row]
        at = np.arange(len(self.levels[-1][0]) if self.levels else len(self.points))
        for upper, low, high in reversed(self.levels):
            bound = most_shared(upper[at], point, high[at], size)
            at = at[enough(bound, np.maximum(low[at], bound), size, self.percent)]
            at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
            below = len(self.points) if upper is self.levels[0][0] else len(self.levels[self._depth(upper) - 1][0])
            at = at[at < below]
        at = at[waiting[at]]
        return at[enough(most_shared(self.points[at], point, self.sizes[at], size), self.sizes[at], size, self.percent)]

    def _depth(self, upper: np.ndarray) -> int:
        return next(i for i, level in enumerate(self.levels) if level[0] is upper)


def spanning_links(points: np.ndarray, sizes: np.ndarray, percent: int, shared=None) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) that connect exactly the sets that chains of similar pairs connect.

    ``shared(i, others)`` gives exact intersections; without it the bound decides. A set is
    compared with those only that are not connected yet, so many copies of one text cost about one
    comparison each. All sets of a chain are linked from its first one.
    """
    tree = CountTree(points, sizes, percent)
    waiting = np.ones(len(sizes), bool)
    left, right = [], []
    for first in range(len(sizes)):
        if not waiting[first]:
            continue
        waiting[first] = False
        queue = [first]
        while queue and waiting.any():
            row = queue.pop()
            found = tree.near(row, waiting)
            if shared is not None and len(found):
                real = shared(tree.order[row], tree.order[found])
                found = found[enough(real, tree.sizes[found], tree.sizes[row], percent)]
            waiting[found] = False
            queue.extend(found.tolist())
            left.append(np.full(len(found), first))
            right.append(found)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tree.order[np.concatenate(left)], tree.order[np.concatenate(right)]
