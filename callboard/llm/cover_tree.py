"""Cover tree index over one block of vectors, and dual-tree top-k inner product search.

The upper bound for a pair of nodes follows Curtin and Ram, "Dual-tree fast exact max-kernel
search", 2014.
"""

from dataclasses import dataclass

import numpy as np

from callboard.llm.batches import index_ranges

# Factor by which the covering radius shrinks at each level.
SCALE = 1.3

# In high dimensions a level can need nearly as many children as points, so the fan-out is capped.
# A child whose radius is still too large is split again.
MAX_CHILDREN = 16

_LEAF_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree in which each node's points and children are stored contiguously.

    Node 0 is the root. A node's centre is one of its points and also its first child's centre, its
    ``radius`` covers all its points, and its children lie more than ``radius / SCALE`` apart.
    """

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_point: np.ndarray
    point_count: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return index_ranges(self.first_child[nodes], self.child_count[nodes])

    def rows(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return index_ranges(self.first_point[nodes], self.point_count[nodes])


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
    """Build a cover tree over a non-empty block of vectors.

    A leaf has at most ``leaf_size`` points, unless they are all identical.
    """
    order = np.arange(len(points))
    nodes, node_metadata = [(0, 0, len(points))], []
    for centre, start, count in nodes:
        members = order[start : start + count]
        distances = _distances(points[members], points[centre])
        radius, first_child = distances.max(), len(nodes)
        if count > leaf_size and 0 < radius < np.inf:
            selected, assignments = _select_centres(
                points[members], distances, radius / SCALE
            )
            counts = np.bincount(assignments)
            nodes += zip(
                [centre, *members[selected]], start + counts.cumsum() - counts, counts
            )
            members[:] = members[np.argsort(assignments, kind="stable")]
        node_metadata.append((radius, first_child, len(nodes) - first_child))
    centres, starts, counts = map(np.array, zip(*nodes))
    radii, *child_ranges = map(np.array, zip(*node_metadata))
    centre_rows = np.argsort(order)[centres]
    return CoverTree(
        ids[order], points[order], centre_rows, radii, starts, counts, *child_ranges
    )


class DualTreeSearch:
    """Find the top ``k`` data rows by inner product for each query, breaking ties by smaller id.

    ``scored`` counts the point pairs compared during traversal.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool
    ) -> None:
        self.scored = 0
        self._queries = queries
        self._data = data
        self._k = k
        self._skip_own_id = skip_own_id
        self._query_norms, self._data_norms = (
            _distances(t.points, 0) for t in (queries, data)
        )
        max_score = self._query_norms.max() * self._data_norms.max()
        self._slack = _ROUNDING_TOLERANCE * max_score
        # float64 multiplies much faster, but risks losing integer precision beyond this limit.
        self._real = np.float64 if max_score < 2**52 else np.longdouble
        self._scores = np.full((len(queries.ids), k), -np.inf, self._real)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self._kth = np.full(len(queries.ids), -np.inf, self._real)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return parallel arrays of query ids, data ids and scores."""
        queries, data = self._queries, self._data
        for leaf in np.flatnonzero(queries.child_count == 0):
            self._prime(leaf)
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._promising(query_node, nodes)
            if not len(nodes):
                continue
            is_leaf = queries.child_count[query_node] == 0
            is_wider = data.radius[nodes] >= (
                0 if is_leaf else queries.radius[query_node]
            )
            expand = is_wider & (data.child_count[nodes] > 0)
            if expand.any():
                stack.append(
                    (
                        query_node,
                        np.append(nodes[~expand], data.children(nodes[expand])),
                    )
                )
            elif is_leaf:
                self._offer(
                    queries.rows([query_node]), data.rows(nodes[:_LEAF_BATCH_SIZE])
                )
                stack.append((query_node, nodes[_LEAF_BATCH_SIZE:]))
            else:
                stack += [(child, nodes) for child in queries.children([query_node])]
        found = self._scores > -np.inf
        return queries.ids[found.nonzero()[0]], self._ids[found], self._scores[found]

    def _promising(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Prune data nodes whose upper bound is below the query node's lowest kth score.

        The remaining nodes are returned in descending order of centre score.
        """
        queries, data = self._queries, self._data
        centre_scores = self._central_scores(query_node, nodes)
        query_radius = queries.radius[query_node]
        data_radii = data.radius[nodes]
        upper_bounds = (
            centre_scores
            + query_radius * self._data_norms[data.centre[nodes]]
            + data_radii
            * (self._query_norms[queries.centre[query_node]] + query_radius)
        )
        is_candidate = (
            upper_bounds + self._slack >= self._kth[queries.rows([query_node])].min()
        )
        return nodes[is_candidate][np.argsort(-centre_scores[is_candidate])]

    def _prime(self, leaf: int) -> None:
        """Seed lower bounds on the leaf's kth scores by greedy descent, so pruning starts early."""
        data, node = self._data, 0
        while data.child_count[node]:
            children = data.children([node])
            best_child = children[self._central_scores(leaf, children).argmax()]
            if data.point_count[best_child] <= self._k:
                break
            node = best_child
        if data.point_count[node] >= self._k:
            query_rows = self._queries.rows([leaf])
            for rows in _split_into_blocks(query_rows):
                scores = self._pair_scores(rows, data.rows([node]))
                self._kth[rows] = (
                    np.partition(scores, -self._k)[:, -self._k] - self._slack
                )

    def _offer(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        """Score every query-data pair and merge the results into each query's top k."""
        self.scored += len(query_rows) * len(data_rows)
        for rows in _split_into_blocks(query_rows):
            block_scores = self._pair_scores(rows, data_rows)
            hit_rows, hit_cols = np.nonzero(block_scores >= self._kth[rows, None])
            if not len(hit_rows):
                continue
            query_indices = np.append(np.arange(len(rows)).repeat(self._k), hit_rows)
            scores = np.append(self._scores[rows], block_scores[hit_rows, hit_cols])
            ids = np.append(self._ids[rows], self._data.ids[data_rows[hit_cols]])
            order = np.lexsort((ids, -scores, query_indices))
            query_offsets = query_indices[order].searchsorted(np.arange(len(rows)))
            top_k = order[query_offsets[:, None] + np.arange(self._k)]
            self._scores[rows], self._ids[rows] = scores[top_k], ids[top_k]
            self._kth[rows] = np.maximum(self._kth[rows], scores[top_k[:, -1]])

    def _central_scores(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        centre = self._queries.points[self._queries.centre[query_node]]
        return self._data.points[self._data.centre[nodes]] @ centre

    def _pair_scores(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        queries = self._queries.points[query_rows].astype(self._real, copy=False)
        scores = queries @ self._data.points[data_rows].T
        if self._skip_own_id:
            scores[self._queries.ids[query_rows, None] == self._data.ids[data_rows]] = (
                -np.inf
            )
        return scores


def _select_centres(
    points: np.ndarray, distances: np.ndarray, separation: float
) -> tuple[list[int], np.ndarray]:
    """Select child centres by farthest-first traversal.

    ``distances`` are measured from the existing centre. Return the indices of the additional
    centres and each point's nearest-centre assignment, where 0 is the existing centre.
    """
    selected = []
    assignments = np.zeros(len(points), np.int64)
    while distances.max() > separation and len(selected) + 1 < MAX_CHILDREN:
        selected.append(int(distances.argmax()))
        new_distances = _distances(points, points[selected[-1]])
        assignments[new_distances < distances] = len(selected)
        distances = np.minimum(distances, new_distances)
    return selected, assignments


def _distances(points: np.ndarray, centre: np.ndarray | float) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _split_into_blocks(rows: np.ndarray, size: int = 256) -> list[np.ndarray]:
    """Split rows into blocks for scoring, since a leaf of identical queries can be large."""
    return [rows[start : start + size] for start in range(0, len(rows), size)]
