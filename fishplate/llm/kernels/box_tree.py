"""KD-tree for maximum inner product search over one shard of integer vectors."""

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


class BoxTree:
    """Array-backed KD-tree that stores the minimum bounding box of each node's points.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. Nodes are split at the median of their widest dimension, and
    all leaves are at the same depth.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        depth = ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
        self.first_leaf = 2**depth - 1
        members, lows, highs = [np.arange(len(ids))], [], []
        for node in range(2 * self.first_leaf + 1):
            node_points = points[members[node]]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            if node < self.first_leaf:
                order = np.argpartition(
                    node_points[:, np.argmax(highs[node] - lows[node])],
                    len(node_points) // 2,
                )
                members += np.split(members[node][order], [len(node_points) // 2])
        self.lows = np.array(lows)
        self.highs = np.array(highs)
        self.leaves = [
            (ids[rows], points[rows].T, points[rows].T.astype(float))
            for rows in members[self.first_leaf :]
        ]

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        cutoff_scores: np.ndarray,
        cutoff_ids: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and scores of each query's top ``k`` points that rank no worse than its cutoff.

        Each query runs a best-first search on its own frontier, stopping when no bounding box can reach its k-th
        best score. All queries advance in lockstep, so that a leaf is scored with one matrix multiplication.
        """
        # Dimensions present on only one side contribute nothing to the inner product.
        n_dims = self.lows.shape[1]
        queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(0, n_dims - queries.shape[1])))
        )
        operands = self._exact_operands(queries)
        top_k = _TopKBuffer(cutoff_scores, cutoff_ids, k)
        active = np.arange(len(queries))
        frontier = np.full((len(queries), len(self.lows)), NO_SCORE)
        frontier[:, 0] = self._bounds(queries, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            can_improve = (bounds > NO_SCORE) & (bounds >= top_k.scores[active, -1])
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = NO_SCORE
            is_internal = nodes < self.first_leaf
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[active[is_internal], children] = self._bounds(
                    queries[active[is_internal]], children
                )
            candidates = []
            for leaf in np.unique(nodes[~is_internal]):
                ids, int_points, float_points = self.leaves[leaf - self.first_leaf]
                query_idx = active[nodes == leaf]
                scores = operands[query_idx] @ (
                    int_points if operands is queries else float_points
                )
                candidates.append(
                    top_k.entrants(query_idx, ids, scores.astype(np.int64), query_ids)
                )
            if candidates:
                top_k.admit(*np.concatenate(candidates, axis=1))
        return (
            np.nonzero(top_k.is_real)[0],
            top_k.ids[top_k.is_real],
            top_k.scores[top_k.is_real],
        )

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the upper bound on each query's score within the bounding box of its node."""
        return np.maximum(queries * self.lows[nodes], queries * self.highs[nodes]).sum(
            axis=1
        )

    def _exact_operands(self, queries: np.ndarray) -> np.ndarray:
        """Cast the queries to float64 for much faster multiplication, unless scores could lose precision."""
        max_abs = np.abs(np.stack([self.lows[0], self.highs[0]]).astype(float)).max(
            axis=0
        )
        score_bound = (np.abs(queries.astype(float)) @ max_abs).max()
        if score_bound >= 2.0**63:
            raise OverflowError(
                "inner products may exceed 64 bits; quantize with a smaller scale"
            )
        return queries.astype(float) if score_bound < 2.0**52 else queries


class _TopKBuffer:
    """The running top k results per query, best first. Unfilled slots hold the query's cutoff."""

    def __init__(self, cutoff_scores: np.ndarray, cutoff_ids: np.ndarray, k: int):
        self.scores = np.repeat(cutoff_scores[:, None], k, axis=1)
        self.ids = np.repeat(cutoff_ids[:, None], k, axis=1)
        self.is_real = np.zeros(self.ids.shape, bool)

    def entrants(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        query_ids: np.ndarray,
    ) -> np.ndarray:
        """Return query indices, ids and scores of the entries that qualify for the top k, excluding self-matches."""
        rows, columns = np.nonzero(scores >= self.scores[query_idx, -1:])
        query_idx = query_idx[rows]
        ids = ids[columns]
        scores = scores[rows, columns]
        qualifies = (scores > self.scores[query_idx, -1]) | (
            ids <= self.ids[query_idx, -1]
        )
        return np.stack([query_idx, ids, scores])[
            :, qualifies & (ids != query_ids[query_idx])
        ]

    def admit(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query_idx)
        k = self.ids.shape[1]
        is_real = np.concatenate(
            [np.ones(len(ids), bool), self.is_real[changed].ravel()]
        )
        query_idx = np.concatenate([query_idx, np.repeat(changed, k)])
        ids = np.concatenate([ids, self.ids[changed].ravel()])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        order = np.lexsort((~is_real, ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)
        ]
        self.ids[changed], self.scores[changed], self.is_real[changed] = (
            ids[top_idx],
            scores[top_idx],
            is_real[top_idx],
        )
