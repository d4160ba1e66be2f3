"""A k-d tree for batched nearest-neighbour and radius queries.

A metric is defined by a per-coordinate term, and the distance is the sum of these terms. The term must grow
with the difference between its two values, so the distance to a bounding box is a lower bound for its points.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 96
QUERIES_PER_BLOCK = 4096


@dataclass(frozen=True)
class Metric:
    """A distance metric. Comparisons round to ``decimals`` so that floating-point error cannot break ties."""

    term: Callable[[np.ndarray, np.ndarray], np.ndarray]
    decimals: int

    def exact(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute unrounded distances along the last axis of two broadcast-compatible arrays."""
        total = self.term(a[..., 0], b[..., 0])
        for axis in range(1, a.shape[-1]):
            total += self.term(a[..., axis], b[..., axis])
        return total

    def compared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.exact(a, b).round(self.decimals)


def _squared_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b)


def _chi_squared_term(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b) / np.maximum(a + b, np.finfo(float).tiny)


SQUARED_EUCLIDEAN = Metric(_squared_difference, decimals=6)
CHI_SQUARED = Metric(_chi_squared_term, decimals=9)


@dataclass
class _Node:
    members: np.ndarray | None
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    cut: float = 0.0
    children: tuple[int, ...] = ()


class KdTree:
    """A k-d tree whose leaves hold from ``min_leaf`` to about ``max_leaf`` points and are identified by node id.

    Set ``is_sample`` when building from a sample. The bounding boxes then cover the whole space instead of
    fitting their points tightly, so they remain valid for points outside the sample.
    """

    def __init__(
        self,
        points: np.ndarray,
        metric: Metric,
        min_leaf: int,
        max_leaf: int = LEAF_SIZE,
        is_sample: bool = False,
    ):
        self.points, self.metric = points, metric
        unbounded = np.full(points.shape[1], np.inf)
        self.nodes = [_Node(np.arange(len(points)), -unbounded, unbounded)]
        # Breadth-first build: splitting a node appends its children to the list being iterated.
        for node in self.nodes:
            node_points = points[node.members]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            if not is_sample:
                node.low, node.high = low, high
            if len(node_points) > max_leaf:
                self._divide(node, node_points, np.argsort(low - high), min_leaf)

    def homes(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf id, query indices) blocks that assign each query to the leaf containing it."""
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node_id, query_idx = stack.pop()
            node = self.nodes[node_id]
            if not node.children:
                yield from _iter_query_blocks(node_id, query_idx)
            elif len(query_idx):
                is_left = queries[query_idx, node.axis] <= node.cut
                stack += zip(node.children, [query_idx[is_left], query_idx[~is_left]])

    def reached(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf id, query indices) blocks for the queries whose radius intersects the leaf's bounding box."""
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node_id, query_idx = stack.pop()
            node, batch = self.nodes[node_id], queries[query_idx]
            query_idx = query_idx[
                self.metric.compared(batch, batch.clip(node.low, node.high))
                <= radii[query_idx]
            ]
            if not node.children:
                yield from _iter_query_blocks(node_id, query_idx)
            elif len(query_idx):
                stack += [(child, query_idx) for child in node.children]

    def radii(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each query's k-NN radius: the distance to the k-th nearest point in its own leaf."""
        radii = np.full(len(queries), np.inf)
        for leaf_id, query_idx in self.homes(queries):
            if len(self.nodes[leaf_id].members) >= k:
                radii[query_idx] = np.partition(
                    self._distances(queries[query_idx], leaf_id), k - 1
                )[:, k - 1]
        return radii

    def matches(
        self, queries: np.ndarray, radii: np.ndarray, k: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, point indices) blocks for the points within each query's radius.

        If ``k`` is set, a query's radius is tightened whenever a single leaf has ``k`` points within it.
        """
        radii = radii.copy()
        for leaf_id, query_idx in self.reached(queries, radii):
            distances = self._distances(queries[query_idx], leaf_id)
            if k and distances.shape[1] >= k:
                radii[query_idx] = np.minimum(
                    radii[query_idx], np.partition(distances, k - 1)[:, k - 1]
                )
            row_idx, member_idx = np.nonzero(distances <= radii[query_idx, None])
            yield query_idx[row_idx], self.nodes[leaf_id].members[member_idx]

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each query's ``k`` nearest points (all, if fewer). The lower index wins ties."""
        k = min(k, len(self.points))
        query_idx, point_idx = map(
            np.concatenate, zip(*self.matches(queries, self.radii(queries, k), k))
        )
        order = np.lexsort(
            (
                point_idx,
                self.metric.compared(queries[query_idx], self.points[point_idx]),
                query_idx,
            )
        )
        offsets = np.searchsorted(query_idx[order], np.arange(len(queries)))
        return point_idx[order][offsets[:, None] + np.arange(k)]

    def _distances(self, queries: np.ndarray, leaf_id: int) -> np.ndarray:
        return self.metric.compared(
            queries[:, None],
            np.asfortranarray(self.points[self.nodes[leaf_id].members]),
        )

    def _divide(
        self, node: _Node, node_points: np.ndarray, axes: np.ndarray, min_leaf: int
    ) -> None:
        """Split between the distinct values nearest the median, on the first axis that satisfies ``min_leaf``."""
        for axis in axes:
            values = np.sort(node_points[:, axis])
            candidates = np.flatnonzero(values[:-1] < values[1:]) + 1
            candidates = candidates[
                (candidates >= min_leaf) & (candidates <= len(values) - min_leaf)
            ]
            if len(candidates):
                split = candidates[np.abs(2 * candidates - len(values)).argmin()]
                midpoint = values[split - 1] / 2 + values[split] / 2
                node.axis, node.cut = axis, (
                    midpoint
                    if values[split - 1] <= midpoint < values[split]
                    else values[split - 1]
                )
                is_left = node_points[:, axis] <= node.cut
                axis_mask = np.arange(len(axes)) == axis
                node.children = (len(self.nodes), len(self.nodes) + 1)
                self.nodes.append(
                    _Node(
                        node.members[is_left],
                        node.low,
                        np.where(axis_mask, node.cut, node.high),
                    )
                )
                self.nodes.append(
                    _Node(
                        node.members[~is_left],
                        np.where(axis_mask, node.cut, node.low),
                        node.high,
                    )
                )
                node.members = None
                return


def _iter_query_blocks(
    leaf_id: int, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (leaf_id, indices[start : start + QUERIES_PER_BLOCK])
        for start in range(0, len(indices), QUERIES_PER_BLOCK)
    )
