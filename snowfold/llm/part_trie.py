"""Nearest codebook entries of many vectors at once, by a trie that shares common beginnings."""

from __future__ import annotations

import numpy as np

#: Leaves of a subtree that is walked level by level; above that the walk goes depth first.
LEAVES = 256


def integers(values: np.ndarray, largest: float, width: int) -> np.ndarray:
    """Whole numbers kept as doubles, in the smallest type that holds the squared distances exactly."""
    most = (2 * largest) ** 2 * width
    if most < 1 << 62:
        return values.astype(np.int32 if most < 1 << 31 else np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of every part; ties go to the lower entry.

    ``parts`` are distinct rows in lexicographic order, so rows with a common beginning are a node of
    a trie. A node holds its beginning's distances to all entries, which are computed once for all
    rows below it.
    """
    count, width = parts.shape
    entries, distances = np.zeros(count, np.int64), np.zeros(count, parts.dtype)
    # The first place in which a row differs from the one before it.
    branches = np.concatenate(([0], np.argmax(parts[1:] != parts[:-1], axis=1)))[:count]
    waiting = [(0, count, 0, np.zeros(len(book), parts.dtype))] if count else []
    while waiting:
        first, last, depth, so_far = waiting.pop()
        if last - first > LEAVES:
            edges = np.concatenate(([first], first + 1 + np.flatnonzero(branches[first + 1 : last] <= depth), [last]))
            at = 0
            while at < len(edges) - 1:
                # As many children as fit into one walk, or a single larger one.
                to = max(at + 1, int(np.searchsorted(edges, edges[at] + LEAVES, "right")) - 1)
                if edges[to] - edges[at] > LEAVES:
                    waiting.append((edges[at], edges[to], depth + 1, so_far + (book[:, depth] - parts[edges[at], depth]) ** 2))
                else:
                    waiting.append((edges[at], edges[to], depth, so_far))
                at = to
            continue
        found, owner = so_far[None, :], np.zeros(last - first, np.int64)
        for place in range(depth, width):
            new = branches[first:last] <= place
            new[0] = True
            nodes = np.flatnonzero(new)
            found = found[owner[nodes]] + (book[:, place] - parts[first + nodes, place][:, None]) ** 2
            owner = np.cumsum(new) - 1
        found = found[owner]
        best = np.argmin(found, axis=1)
        entries[first:last], distances[first:last] = best, found[np.arange(last - first), best]
    return entries, distances
