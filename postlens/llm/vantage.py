"""Vantage-point trees over 64-bit fingerprints under the Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class VantageTree:
    """Splits fingerprints at the median distance to a vantage point, again and again.

    A point whose distance to the vantage point is within ``radius`` of the split may have
    neighbours on both sides; the triangle inequality rules out the other side for all others.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, seed: int = 0):
        self.leaves = 0
        self._root = self._split(np.unique(points), max(1, leaf_size), np.random.default_rng(seed))

    def _split(self, points: np.ndarray, leaf_size: int, random: np.random.Generator):
        if len(points) > leaf_size:
            # The vantage point with the widest spread of distances prunes best.
            tried = points[random.integers(0, len(points), 8)]
            vantage = max(tried, key=lambda v: np.bitwise_count(points[:1000] ^ v).std())
            distance = np.bitwise_count(points ^ vantage)
            middle = int(np.median(distance))
            near = distance <= middle
            if near.all():
                middle -= 1
                near = distance <= middle
            if near.any():
                return (vantage, middle, self._split(points[near], leaf_size, random),
                        self._split(points[~near], leaf_size, random))
        self.leaves += 1
        return self.leaves - 1

    def reach(self, points: np.ndarray, radius: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """``(leaf, positions)`` of the points that may have neighbours within ``radius`` in the leaf.

        With radius 0 each point is in one leaf, its home.
        """
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, at = stack.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at
                continue
            vantage, middle, near, far = node
            distance = np.bitwise_count(points[at] ^ vantage).astype(np.int16)
            stack += [(near, at[distance - radius <= middle]), (far, at[distance + radius > middle])]

    def homes(self, points: np.ndarray) -> np.ndarray:
        """The home leaf of each point."""
        found = np.zeros(len(points), np.int64)
        for leaf, at in self.reach(points):
            found[at] = leaf
        return found


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def linked_groups(members: np.ndarray, others: np.ndarray, radius: int, leaf_size: int = 512,
                  cells: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Groups joined by links between ``members`` and by links from ``others`` to members.

    Returns each linked point with the least point of its group, so a dense group of n points gives
    n rows and not n^2 pairs. Distances are compared in blocks of ``cells`` at most.
    """
    points = np.concatenate([members, others])
    tree = VantageTree(members, leaf_size)
    home = dict(tree.reach(members))
    parent = np.arange(len(points))
    for leaf, asking in tree.reach(points, radius):
        inside = home.get(leaf)
        if inside is None:
            continue
        rows = max(1, cells // len(inside))
        for start in range(0, len(asking), rows):
            block = asking[start:start + rows]
            close = np.bitwise_count(points[block][:, None] ^ members[inside][None, :]) <= radius
            i, j = np.nonzero(close)
            a, b = block[i], inside[j]
            while True:
                ra, rb = parent[a], parent[b]
                apart = ra != rb
                if not apart.any():
                    break
                a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
                parent = _roots(parent)
    least = np.full(len(points), np.iinfo(points.dtype).max, points.dtype)
    np.minimum.at(least, parent, points)
    least = least[parent]
    linked = np.bincount(parent, minlength=len(points))[parent] > 1
    return points[linked], least[linked]
