"""Cover trees (Beygelzimer et al., 2006) and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

import numpy as np

from tallyhouse.llm.arrays import group_offsets, concat_ranges

# The covering radius shrinks by this factor at each level.
BASE = 1.3
LEAF_POINTS = 64
MAX_CHILDREN = 32

# Number of top candidate points first scored for a query leaf. The budget quadruples after each scoring step.
FIRST_SCAN_POINTS = 256

# Relative tolerance added to upper bounds so that rounding errors never prune a true result.
TOLERANCE = 1e-9

NO_LOWER_BOUND = np.iinfo(np.int64).min

# Scores that overflow int64 are clamped to plus or minus this value.
MAX_SCORE = np.iinfo(np.int64).max


def euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("...d,...d->...", offsets, offsets))


def net(
    points: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select centres more than ``radius`` apart by farthest-first traversal from point 0.

    Return the centres, each point's nearest centre, and the distance to it.
    """
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    min_distances = euclidean_distances(points, points[0])
    while len(centres) < max_centres and min_distances.max() > radius:
        centres.append(int(min_distances.argmax()))
        distances = euclidean_distances(points, points[centres[-1]])
        nearest[distances < min_distances] = len(centres) - 1
        min_distances = np.minimum(min_distances, distances)
    return centres, nearest, min_distances


def inner_product_upper_bounds(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product between points in one ball and points in each of the other balls."""
    norm = euclidean_distances(centre, 0)
    norms = euclidean_distances(centres, 0)
    max_norm_products = (norm + radius) * (norms + radii)
    return (
        centres @ centre
        + (max_norm_products - norm * norms)
        + TOLERANCE * max_norm_products
    )


class CoverTree:
    """A cover tree over integer vectors, reordered so that node ``n`` covers ``sizes[n]`` points from ``starts[n]``.

    A node's centre is its first point and also the centre of its first child. Children are separated by more than
    the next level's radius. ``radii`` are actual distances, so they stay valid when the number of children is capped.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        points = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        nodes = [(0, len(points), euclidean_distances(points, points[0]).max())]
        child_counts = []
        for start, size, radius in nodes:
            members = self.order[start : start + size]
            if size <= LEAF_POINTS or radius == 0:
                child_counts.append(0)
                continue
            _, nearest, distances = net(
                points[members],
                radius / BASE,
                min(MAX_CHILDREN, 1 + size // LEAF_POINTS),
            )
            sort_order = np.lexsort((distances, nearest))
            sizes = np.bincount(nearest)
            members[:], offsets = members[sort_order], group_offsets(sizes)
            nodes.extend(
                zip(start + offsets[:-1], sizes, distances[sort_order[offsets[1:] - 1]])
            )
            child_counts.append(len(sizes))
        self.starts, self.sizes, self.radii = map(np.array, zip(*nodes))
        self.child_counts = np.array(child_counts)
        self.first_children = 1 + group_offsets(self.child_counts)
        self.vectors, self.centres = (
            vectors[self.order],
            points[self.order[self.starts]],
        )

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])

    def points(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


class DualTreeSearch:
    """Find the top ``k`` points for each query, excluding self-matches by id and scores below the query's lower bound.

    ``floors`` holds a known lower bound on each query's k-th best score. A node pair is pruned when its upper bound is
    below the smallest lower bound in the query node. ``scanned`` counts the point pairs that were not pruned.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        ids: np.ndarray,
        points: np.ndarray,
        k: int,
    ) -> None:
        self._queries = CoverTree(queries)
        self._data = CoverTree(points)
        self._k = k
        self._query_ids, self._floors = (
            query_ids[self._queries.order],
            floors[self._queries.order],
        )
        self._ids = ids[self._data.order]
        self._found = [np.empty((3, 0), np.int64)]
        self.scanned = 0
        self._left, self._right = self._queries.vectors.astype(
            np.float64
        ), self._data.vectors.astype(np.float64)
        self._left_norms, self._right_norms = euclidean_distances(
            self._left, 0
        ), euclidean_distances(self._right, 0)

    def run(self) -> np.ndarray:
        """Run the search and return an array with three rows: query id, point id and score."""
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            if self._queries.child_counts[query_node] == 0:
                self._scan(query_node, nodes)
            elif len(nodes := self._descend(query_node, nodes)):
                stack.extend(
                    (child, nodes) for child in self._queries.children([query_node])
                )
        return np.hstack(self._found)

    def _surviving(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that may contain a result for the query node, by descending centre inner product."""
        centre = self._queries.centres[query_node]
        radius = self._queries.radii[query_node]
        data_tree = self._data
        upper_bounds = inner_product_upper_bounds(
            centre, radius, data_tree.centres[nodes], data_tree.radii[nodes]
        )
        nodes = nodes[
            upper_bounds >= self._floors[self._queries.points([query_node])].min()
        ]
        return nodes[np.argsort(-(data_tree.centres[nodes] @ centre))]

    def _descend(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Prune and expand data nodes until no internal node has a larger radius than the query node."""
        while True:
            nodes = self._surviving(query_node, nodes)
            expand = (self._data.child_counts[nodes] > 0) & (
                self._data.radii[nodes] > self._queries.radii[query_node]
            )
            if not expand.any():
                return nodes
            nodes = np.concatenate([nodes[~expand], self._data.children(nodes[expand])])

    def _scan(self, query_node: int, nodes: np.ndarray) -> None:
        """Score a query leaf against data nodes in best-first order, pruning again as its lower bounds tighten.

        The scan budget grows while unpruned nodes remain, so larger nodes are scored in full instead of being expanded.
        """
        query_idx = self._queries.points([query_node])
        results = np.empty((3, 0), np.int64)
        budget = FIRST_SCAN_POINTS
        while len(nodes := self._surviving(query_node, nodes)):
            top_nodes, nodes = np.split(
                nodes, [1 + np.searchsorted(np.cumsum(self._data.sizes[nodes]), budget)]
            )
            is_small = (self._data.child_counts[top_nodes] == 0) | (
                self._data.sizes[top_nodes] <= budget // 4
            )
            if is_small.all():
                results = self._best(
                    np.hstack(
                        [results, self._score(query_idx, self._data.points(top_nodes))]
                    )
                )
                budget *= 4
            else:
                nodes = np.concatenate(
                    [
                        nodes,
                        top_nodes[is_small],
                        self._data.children(top_nodes[~is_small]),
                    ]
                )
        self._found.append(np.vstack([self._query_ids[results[0]], results[1:]]))

    def _products(self, query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        """Compute inner products using the fastest dtype that is exact for these vector norms."""
        upper_bound = (
            self._left_norms[query_idx].max() * self._right_norms[point_idx].max()
        )
        if upper_bound < 2**52:
            return (
                self._left[query_idx] @ self._right.take(point_idx, axis=0).T
            ).astype(np.int64)
        exact_dtype = np.int64 if upper_bound < 2**62 else object
        products = (
            self._queries.vectors[query_idx].astype(exact_dtype)
            @ self._data.vectors[point_idx].T
        )
        return products.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)

    def _score(self, query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        scores = self._products(query_idx, point_idx)
        scores[self._query_ids[query_idx, None] == self._ids[point_idx]] = (
            NO_LOWER_BOUND
        )
        lower_bounds = np.maximum(self._floors[query_idx], NO_LOWER_BOUND + 1)
        if len(point_idx) > self._k:
            lower_bounds = np.maximum(
                lower_bounds, np.partition(scores, -self._k, axis=1)[:, -self._k]
            )
        rows, columns = np.nonzero(scores >= lower_bounds[:, None])
        self.scanned += scores.size
        return np.stack(
            [query_idx[rows], self._ids[point_idx[columns]], scores[rows, columns]]
        )

    def _best(self, results: np.ndarray) -> np.ndarray:
        """Keep the top k results per query, breaking ties by smaller id, and update the bounds of queries with k."""
        results = results[:, np.lexsort((results[1], -results[2], results[0]))]
        ranks = concat_ranges(1, np.unique(results[0], return_counts=True)[1])
        self._floors[results[0, ranks == self._k]] = results[2, ranks == self._k]
        return results[:, ranks <= self._k]
