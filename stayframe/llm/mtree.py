"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

The inner product is not a metric, so each vector is augmented with one component that raises its
norm to the maximum norm ``M``, and each query is augmented with a zero. The squared Euclidean
distance is then ``|q|^2 + M^2 - 2 * dot(q, x)``, so the nearest vectors are those with the highest
inner product, and the triangle inequality applies.
"""

from typing import NamedTuple

import numpy as np

from stayframe.llm.arrays import iter_group_indices

PAGE_ENTRIES = 128

# Bounds are relaxed by this fraction of the norms, so rounding never prunes a result or a tie.
_BOUND_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Entries are vectors in a leaf and child page centres in an internal node."""

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray | None


class Matches(NamedTuple):
    """The top-k ids and scores per query, best first. Unfilled positions score ``-inf``."""

    ids: np.ndarray
    scores: np.ndarray
    products_computed: int


class MTree:
    """An M-tree bulk-loaded around randomly chosen centres. The last page is the root."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
    ):
        self.ids = ids
        self.vectors = vectors
        self.pages = []
        squared_norms = np.square(vectors).sum(axis=1)
        self.longest_square = squared_norms.max()
        self._points = np.column_stack(
            [vectors, np.sqrt(self.longest_square - squared_norms)]
        )
        self._page_entries = page_entries
        self._random = np.random.default_rng(0)
        self._load(np.arange(len(ids)), np.zeros(self._points.shape[1]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Matches:
        """Return the top ``k`` matches per query, excluding its own id. Ties go to the lower id."""
        return _BestFirstSearch(self, query_ids, queries, k).run()

    def _load(self, rows: np.ndarray, centre: np.ndarray) -> int:
        """Build the subtree for ``rows`` under ``centre`` and return its root page index."""
        entries = rows
        radii = np.zeros(len(rows))
        children = None
        if len(rows) > self._page_entries:
            entries, groups = self._split(rows)
            clusters = list(zip(groups, self._points[entries]))
            radii = np.array(
                [self._distances(group, point).max() for group, point in clusters]
            )
            children = np.array([self._load(group, point) for group, point in clusters])
        self.pages.append(
            Page(entries, self._distances(entries, centre), radii, children)
        )
        return len(self.pages) - 1

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Assign rows to their nearest centre, or split them evenly if duplicates cause skew."""
        num_centres = min(self._page_entries, -(-2 * len(rows) // self._page_entries))
        centres = self._random.choice(rows, num_centres, replace=False)
        nearest = (self._points[rows] @ self._points[centres].T).argmax(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(rows):
            by_distance = rows[
                np.argsort(self._distances(rows, self._points[centres[0]]))
            ]
            groups = np.array_split(by_distance, num_centres)
            return np.array([group[0] for group in groups]), groups
        centre_indices, member_indices = zip(*iter_group_indices(nearest))
        return centres[list(centre_indices)], [rows[group] for group in member_indices]

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - point, axis=1)


class _BestFirstSearch:
    """A batched best-first search. Each query uses one row of page bounds as its priority queue."""

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.products_computed = 0

        squared_norms = np.square(queries).sum(axis=1)
        self.offsets = squared_norms + tree.longest_square
        # Search radius per query: vectors farther than the current k-th best match can be pruned.
        self.reach = np.full(len(queries), np.finfo(float).max)
        self.bounds = np.full((len(queries), len(tree.pages)), np.inf)
        self.to_centre = np.zeros_like(self.bounds)
        self.bounds[:, -1], self.to_centre[:, -1] = 0, np.sqrt(squared_norms)

    def run(self) -> Matches:
        """Visit each query's pages by ascending lower bound, doubling the page count each step.

        The first steps shrink the search radius quickly. Queries that visit the same page share
        one matrix multiplication.
        """
        num_pages = 1
        while (self.bounds <= self.reach[:, None]).any():
            nearest = np.argpartition(self.bounds, num_pages - 1, axis=1)[:, :num_pages]
            pending = (
                np.take_along_axis(self.bounds, nearest, axis=1) <= self.reach[:, None]
            )
            query_rows = np.nonzero(pending)[0]
            for page_index, group in iter_group_indices(nearest[pending]):
                self._open(page_index, query_rows[group])
            num_pages = min(2 * num_pages, len(self.tree.pages))
        return Matches(self.ids, self.scores, self.products_computed)

    def _open(self, page_index: int, query_rows: np.ndarray) -> None:
        page = self.tree.pages[page_index]
        self.bounds[query_rows, page_index] = np.inf
        # Precomputed distances to the page's centre bound each entry without reading its vector.
        lower_bounds = (
            np.abs(self.to_centre[query_rows, page_index, None] - page.parent_distances)
            - page.radii
        )
        in_radius = lower_bounds <= self.reach[query_rows, None]
        query_rows = query_rows[in_radius.any(axis=1)]
        entry_mask = in_radius.any(axis=0)
        scores = self.queries[query_rows] @ self.tree.vectors[page.rows[entry_mask]].T
        self.products_computed += scores.size

        if page.children is None:
            self._offer(query_rows, self.tree.ids[page.rows[entry_mask]], scores)
        else:
            distances = np.sqrt(
                np.maximum(self.offsets[query_rows, None] - 2 * scores, 0)
            )
            queued = np.ix_(query_rows, page.children[entry_mask])
            self.to_centre[queued], self.bounds[queued] = (
                distances,
                distances - page.radii[entry_mask],
            )

    def _offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self.query_ids[query_rows, None] == ids] = -np.inf
        can_improve = (scores >= self.scores[query_rows, -1:]).any(axis=1)
        query_rows = query_rows[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_rows], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_rows] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_rows] = np.take_along_axis(scores, top_k, axis=1)

        offsets = self.offsets[query_rows]
        kth_distance = np.sqrt(np.maximum(offsets - 2 * self.scores[query_rows, -1], 0))
        self.reach[query_rows] = np.minimum(
            self.reach[query_rows], kth_distance + _BOUND_TOLERANCE * np.sqrt(offsets)
        )
