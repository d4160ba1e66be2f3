"""Single-linkage clustering of the points in one tile, using union-find."""

import numpy as np

from fishplate.kernels.kdtree import KdTree, Metric


def find_component_roots(
    points: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    node_ids: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """Return the lowest node id in each node's connected component.

    ``node_ids`` lists the points' ids, then the queries'. A query is connected to every point within its radius.
    """
    point_nodes = node_ids[: len(points)]
    query_nodes = node_ids[len(points) :]
    roots = np.arange(len(node_ids))
    # Union duplicate points up front, so that only the first occurrence needs to be searched.
    unique_points, first_idx, inverse_idx = np.unique(
        points, axis=0, return_index=True, return_inverse=True
    )
    _union_sets(roots, point_nodes, point_nodes[first_idx[inverse_idx]])
    for query_idx, point_idx in KdTree(unique_points, metric, min_leaf=1).matches(
        queries, radii
    ):
        _union_sets(roots, query_nodes[query_idx], point_nodes[first_idx[point_idx]])
    return roots


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets of each (src, dst) pair in place, so that ``roots`` maps each node to its set's lowest id."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
