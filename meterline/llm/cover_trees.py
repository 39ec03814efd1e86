"""Cover trees over integer points, for finding the nearest of a few entries.

Each node covers a range of the points, all within its radius of its centre,
and its children are centres at more than half that radius from one another.
If one entry is nearest to a centre by more than twice the radius, it is
nearest to every point of the node, whose sum is read off running totals.
Only nodes where that is not sure are followed down, and only the points of
unsure leaves are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Nodes with at most so many points are not split further.
LEAF_POINTS = 12
#: Points compared with all entries at once.
_COMPARED_POINTS = 8192


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each of its own entries."""
    total = np.zeros(entries.shape[:2], np.int64)
    for place in range(points.shape[1]):
        apart = points[:, place, None] - entries[:, :, place]
        total += apart * apart
    return total


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after another."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class CoverTrees:
    """One tree for each of several equally large sets of points.

    ``points`` has the points of all sets in tree order, and ``source`` says
    which row of its set each one was. Node i covers the points from
    ``first[i]`` to ``last[i]``, of which the first is its centre; its
    children are the nodes from ``child[i]`` to ``child[i + 1]``. The first
    nodes are the roots, one per set.
    """

    def __init__(self, sets: int, points: np.ndarray, source: np.ndarray, first: np.ndarray, last: np.ndarray, radius: np.ndarray, child: np.ndarray):
        self.sets, self.points, self.source = sets, points, source
        self.first, self.last, self.radius, self.child = first, last, radius, child

    @classmethod
    def build(cls, sets: np.ndarray) -> CoverTrees:
        """Trees for an array of shape (sets, points, places)."""
        count, size, _ = sets.shape
        points = sets.reshape(count * size, -1).astype(np.int64)
        source = np.tile(np.arange(size), count)
        first = np.arange(count) * size
        last = first + size
        radius = np.sqrt(((points - np.repeat(points[first], size, axis=0)) ** 2).sum(axis=1).reshape(count, size).max(axis=1))
        levels, made = [], count
        while len(first):
            split = (last - first > LEAF_POINTS) & (radius > 0)
            at = _ranges(first[split], last[split])
            node = np.repeat(np.flatnonzero(split), (last - first)[split])
            own, limit = points[at], (radius / 2) ** 2
            child, apart, left, turn = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), np.arange(len(at)), 0
            while len(left):  # in all nodes at once, the first point left is the next centre
                new = np.concatenate([[True], node[left][1:] != node[left][:-1]])
                centre = left[new][np.cumsum(new) - 1]
                squared = ((own[left] - own[centre]) ** 2).sum(axis=1)
                near = (squared <= limit[node[left]]) | (left == centre)
                child[left[near]], apart[left[near]] = turn, squared[near]
                left, turn = left[~near], turn + 1
            order = np.lexsort((child, node))
            points[at], source[at] = own[order], source[at[order]]
            starts = np.flatnonzero(np.diff(node * turn + child[order], prepend=-1)) if turn else np.zeros(0, np.int64)
            children = np.bincount(node[starts], minlength=len(first))
            levels.append((first, last, radius, made + np.cumsum(children) - children))
            made += len(starts)
            first, last = at[starts], at[np.append(starts[1:], len(at)) - 1] + 1 if len(starts) else at
            radius = np.sqrt(np.maximum.reduceat(apart[order], starts)) if len(starts) else np.zeros(0)
        nodes = [np.concatenate(values) for values in zip(*levels, strict=True)]
        return cls(count, points, source, nodes[0], nodes[1], nodes[2], np.append(nodes[3], made))

    def nearest(self, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ranges of points (first, last) and the nearest entry of each, the
        lowest of equally near ones. ``codebooks`` has the entries of each
        set. Every point is in exactly one range."""
        size = len(self.points) // self.sets
        nodes = np.arange(self.sets)
        while len(nodes):
            unsure = []
            for some in np.array_split(nodes, -(-len(nodes) // _COMPARED_POINTS)):
                first, radius = self.first[some], self.radius[some]
                squared = squared_distances(self.points[first], codebooks[first // size])
                sure = radius == 0
                if squared.shape[1] == 1:
                    sure[:] = True
                else:
                    best = np.sqrt(np.partition(squared, 1, axis=1)[:, :2])
                    sure |= best[:, 1] - best[:, 0] > 2 * radius * (1 + 1e-9) + 1e-6  # rounding must not decide
                yield first[sure], self.last[some][sure], squared[sure].argmin(axis=1)
                unsure.append(some[~sure])
            nodes = np.concatenate(unsure)
            leaf = self.child[nodes] == self.child[nodes + 1]
            at = _ranges(self.first[nodes[leaf]], self.last[nodes[leaf]])
            for start in range(0, len(at), _COMPARED_POINTS):
                some = at[start : start + _COMPARED_POINTS]
                yield some, some + 1, squared_distances(self.points[some], codebooks[some // size]).argmin(axis=1)
            nodes = _ranges(self.child[nodes[~leaf]], self.child[nodes[~leaf] + 1])

    def entry_sums(self, codebooks: np.ndarray) -> np.ndarray:
        """For each set and entry, the sum of the points nearest to it and,
        in the last place, their number."""
        ones = np.ones((len(self.points), 1), np.int64)
        running = np.concatenate([np.zeros((1, self.points.shape[1] + 1), np.int64), np.cumsum(np.hstack([self.points, ones]), axis=0)])
        size = len(self.points) // self.sets
        sums = np.zeros((*codebooks.shape[:2], running.shape[1]), np.int64)
        for first, last, entry in self.nearest(codebooks):
            np.add.at(sums, (first // size, entry), running[last] - running[first])
        return sums

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the nearest entry in every set, and the squared
        distances to them summed over the sets."""
        size = len(self.points) // self.sets
        entries = np.zeros(len(self.points), np.int64)
        for first, last, entry in self.nearest(codebooks):
            entries[_ranges(first, last)] = np.repeat(entry, last - first)
        own_set = np.arange(len(self.points)) // size
        squared = ((self.points - codebooks[own_set, entries]) ** 2).sum(axis=1)
        codes, errors = np.zeros((size, self.sets), np.uint8), np.zeros((self.sets, size), np.int64)
        codes[self.source, own_set] = entries
        errors[own_set, self.source] = squared
        return codes, errors.sum(axis=0)
