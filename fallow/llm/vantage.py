"""Vantage-point trees for clustering 64-bit fingerprints within a given Hamming distance.

Each node partitions fingerprints by their distance to a vantage point. By the triangle inequality, two
points at most `reach` apart differ by at most `reach` in that distance. A point more than `reach`
beyond the radius is therefore pruned from the inner branch, while points nearer the boundary are
replicated to both branches. This guarantees that every matching pair shares a leaf.

Distances between 64-bit hashes concentrate around 32, so many points lie near any boundary. Using two
trees greatly reduces the overlap: each uses half of the bits and half the distance threshold, and a pair
within distance `d` is within `d // 2` on at least one half. The root forks into two such trees, and a
branch whose points are nearly identical on its half forks again on the other half.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

VANTAGE_TRIALS = 4

# A split must reduce the pairwise comparisons to at most this fraction of the unsplit count.
MAX_SPLIT_COST_RATIO = 0.9

MIN_BITS_TO_SPLIT = 32
LEAF_SIZE = 384
COMPARISONS_PER_BLOCK = 2**20


class Metric(NamedTuple):
    """A distance threshold, the bit range a branch compares, and the spare bits unused by its ancestors."""

    max_distance: int
    bits: range = range(0)
    spare: range = range(64)

    @property
    def reach(self) -> int:
        """Maximum distance on `bits` at which this branch must keep a pair in the same leaf."""
        return self.max_distance // 2

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        """Return each point's Hamming distance to the vantage point, restricted to `bits`."""
        return np.bitwise_count(
            (points ^ vantage) & np.uint64(2**self.bits.stop - 2**self.bits.start)
        )

    def forked(self) -> tuple["Metric", "Metric"]:
        """Return one metric for each half of the spare bits."""
        low = self.spare[: len(self.spare) // 2]
        high = self.spare[len(self.spare) // 2 :]
        return Metric(self.max_distance, low, high), Metric(
            self.max_distance, high, low
        )


class Ball(NamedTuple):
    """A split boundary defined by a vantage point and a radius."""

    vantage: np.uint64
    radius: int

    def sides(
        self, points: np.ndarray, metric: Metric
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the points into inner and outer partitions, which overlap near the boundary."""
        distances = metric.distances(points, self.vantage)
        return (
            points[distances <= self.radius + metric.reach],
            points[distances > self.radius],
        )


@dataclass(frozen=True)
class Tree:
    """A tree node: a leaf, a ball split with inner and outer branches, or a fork that sends all points to both."""

    metric: Metric
    ball: Ball | None = None
    branches: tuple["Tree", ...] = ()
    n_leaves: int = 1

    @classmethod
    def grow(cls, points: np.ndarray, metric: Metric, leaf_size: float) -> "Tree":
        """Build a tree by splitting until each leaf fits `leaf_size` or has no useful split."""
        if len(points) <= leaf_size:
            return cls(metric)
        if ball := _find_best_split(points, metric):
            branches = tuple(
                cls.grow(partition, metric, leaf_size)
                for partition in ball.sides(points, metric)
            )
        elif len(metric.spare) >= MIN_BITS_TO_SPLIT:
            branches = tuple(
                cls.grow(points, child_metric, leaf_size)
                for child_metric in metric.forked()
            )
        else:
            return cls(metric)
        return cls(metric, ball, branches, sum(branch.n_leaves for branch in branches))

    def route(
        self, points: np.ndarray, leaf_offset: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf index, points) for each leaf that receives any of the points."""
        if not self.branches:
            yield leaf_offset, points
        partitions = (
            self.ball.sides(points, self.metric) if self.ball else (points, points)
        )
        for branch, partition in zip(self.branches, partitions):
            if len(partition):
                yield from branch.route(partition, leaf_offset)
            leaf_offset += branch.n_leaves

    def metric_of(self, leaf_index: int) -> Metric:
        """Return the metric to use when splitting the given leaf further."""
        if not self.branches:
            return self.metric
        left, right = self.branches
        return (
            left.metric_of(leaf_index)
            if leaf_index < left.n_leaves
            else right.metric_of(leaf_index - left.n_leaves)
        )


def find_component_roots(points: np.ndarray, metric: Metric) -> np.ndarray:
    """Map each point to the smallest point in its connected component.

    Edges are the matching pairs found within the tree's leaves. `points` must be sorted and distinct.
    """
    edges = []
    for _, leaf in Tree.grow(points, metric, LEAF_SIZE).route(points):
        roots = leaf[_find_leaf_roots(leaf, metric.max_distance)]
        edges.append(np.stack([leaf, roots])[:, leaf != roots])
    return points[
        _merge_components(
            np.arange(len(points)), *np.searchsorted(points, np.hstack(edges))
        )
    ]


def _find_leaf_roots(leaf: np.ndarray, max_distance: int) -> np.ndarray:
    """Return each point's root index, merging block by block to avoid materializing all pairs of a dense cluster."""
    roots = np.arange(len(leaf))
    block_size = max(1, COMPARISONS_PER_BLOCK // len(leaf))
    for start in range(0, len(leaf), block_size):
        is_match = (
            np.bitwise_count(leaf[start : start + block_size, None] ^ leaf[start:])
            <= max_distance
        )
        src, dst = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        roots = _merge_components(roots, start + src, start + dst)
    return roots


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _find_best_split(points: np.ndarray, metric: Metric) -> Ball | None:
    """Sample vantage points and return the split with the fewest comparisons, or None if none saves enough."""
    best_split, best_cost = None, MAX_SPLIT_COST_RATIO
    for vantage in np.random.default_rng(len(points)).integers(
        0, 2**64, VANTAGE_TRIALS, np.uint64
    ):
        cdf = np.cumsum(
            np.bincount(metric.distances(points, vantage), minlength=65 + metric.reach)
        ) / len(points)
        costs = cdf[metric.reach :] ** 2 + (1 - cdf[:65]) ** 2
        if costs.min() < best_cost:
            best_split = Ball(vantage, int(costs.argmin()))
            best_cost = costs.min()
    return best_split
