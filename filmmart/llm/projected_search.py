"""Nearest neighbour search using a few stable projections (Sun, Wang, Qin, Zhang and Lin, 2014).

Under m Gaussian projections, a squared distance is multiplied by a chi-square variable with m
degrees of freedom. A query can therefore fetch candidates from a kd-tree in order of projected
distance and verify each against the original vectors. The search terminates once any point closer
than the current k-th best would already have been found with the desired confidence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from filmmart.llm.arrays import (
    count_values,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from filmmart.llm.vectors import normalize_rows, compute_norms

LEAF_POINTS = 256
_QUERY_BATCH_SIZE = 1024
# Upper bound on the rounding error of a squared distance within the unit ball.
_EPSILON = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection. The degrees of freedom must be even."""
    low, high = 0.0, 100.0 * dof
    for _ in range(60):
        half_mid = (low + high) / 4
        tail = math.exp(-half_mid) * sum(
            half_mid**n / math.factorial(n) for n in range(dof // 2)
        )
        low, high = (
            (low, 2 * half_mid) if 1 - tail >= probability else (2 * half_mid, high)
        )
    return high


def gaussian_projection_matrix(dimensions: int, num_projections: int) -> np.ndarray:
    """Return the projection matrix shared by all tasks. The last row is for a lifting coordinate."""
    return np.random.default_rng(0).standard_normal((dimensions + 1, num_projections))


def project_directions(vectors: np.ndarray, num_projections: int) -> np.ndarray:
    """Normalize each vector and apply the Gaussian projection."""
    return (
        normalize_rows(vectors)
        @ gaussian_projection_matrix(vectors.shape[1], num_projections)[:-1]
    )


@dataclass(frozen=True)
class Regions:
    """Pruning statistics for the regions of a table: ids (``numbers``), maximum vector norms
    (``longest``) and bounding boxes of the projected directions (``lows`` to ``highs``).
    """

    numbers: np.ndarray
    longest: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def open_to(
        self, queries: np.ndarray, thresholds: np.ndarray, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the regions that each query's stopping criterion cannot prune, as ids and offsets.

        A vector that meets a positive score threshold lies within an angle of the query that is
        bounded by the region's maximum norm. Any other threshold prunes nothing.
        """
        num_projections = self.lows.shape[1]
        points = project_directions(queries, num_projections)
        quantile = chi_square_quantile(confidence, num_projections)
        unit_thresholds = np.where(
            thresholds > 0, thresholds / compute_norms(queries), -np.inf
        )
        is_candidate = np.empty((len(queries), len(self.numbers)), bool)
        for i, (max_norm, low, high) in enumerate(
            zip(self.longest, self.lows, self.highs)
        ):
            sq_radii = quantile * (2 - 2 * unit_thresholds / max_norm + _EPSILON)
            is_candidate[:, i] = (
                _squared_distances_to_box(points, low, high) <= sq_radii
            )
        return self.numbers[np.nonzero(is_candidate)[1]], lengths_to_offsets(
            is_candidate.sum(axis=1)
        )


class KdTree:
    """A kd-tree over the given ``rows`` of points, split at the median of each node's widest axis."""

    def __init__(
        self, points: np.ndarray, rows: np.ndarray, leaf_size: int = LEAF_POINTS
    ) -> None:
        self.rows, node_points = rows, points[rows]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._axis = int(np.argmax(self._high - self._low))
        self._halves = []
        if len(rows) > leaf_size:
            sorted_rows = rows[np.argsort(node_points[:, self._axis], kind="stable")]
            self._halves = [
                KdTree(points, half, leaf_size)
                for half in np.array_split(sorted_rows, 2)
            ]
            self._cut = points[sorted_rows[len(rows) // 2], self._axis]

    def homes(
        self, queries: np.ndarray, active: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each leaf's rows and the ``active`` query indices that fall into its cell."""
        if not self._halves:
            yield self.rows, active
            return
        is_left = queries[active, self._axis] < self._cut
        for child, mask in zip(self._halves, (is_left, ~is_left)):
            yield from child.homes(queries, active[mask])

    def leaf_numbers(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf whose cell contains each point."""
        leaf_ids = np.empty(len(points), np.int32)
        for leaf_id, (_, indices) in enumerate(
            self.homes(points, np.arange(len(points)))
        ):
            leaf_ids[indices] = leaf_id
        return leaf_ids

    def within(
        self, queries: np.ndarray, active: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each leaf's rows and the ``active`` queries within ``sq_radii`` of its bounding box."""
        active = active[
            _squared_distances_to_box(queries[active], self._low, self._high)
            <= sq_radii[active]
        ]
        if len(active) and not self._halves:
            yield self.rows, active
        for child in self._halves if len(active) else ():
            yield from child.within(queries, active, sq_radii)


class ProjectedIndex:
    """A maximum inner product search index over ``vectors``, which must be sorted by ``keys``.

    Vectors are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate.
    The distance to a normalized query then decreases as the inner product increases.
    """

    def __init__(
        self, keys: np.ndarray, vectors: np.ndarray, num_projections: int
    ) -> None:
        self.keys = keys
        self.vectors = vectors
        self.longest = compute_norms(vectors).max()
        self.scaled = vectors / self.longest
        lift = np.sqrt(np.maximum(1 - (self.scaled**2).sum(axis=1, keepdims=True), 0))
        self._matrix = gaussian_projection_matrix(vectors.shape[1], num_projections)
        self._points = np.hstack([self.scaled, lift]) @ self._matrix
        self._tree = KdTree(self._points, np.arange(len(vectors)))

    def search(
        self,
        keys: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        confidence: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, row indices and scores for the top ``k`` matches per query. Rows
        that have the query's own key or score below its threshold are excluded.
        """
        quantile = chi_square_quantile(confidence, self._matrix.shape[1])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            block = slice(start, start + _QUERY_BATCH_SIZE)
            top_k = Shortlists(self, keys[block], queries[block], k, thresholds[block])
            self.expand(top_k, quantile)
            yield start + top_k.queries, top_k.rows, top_k.scores

    def expand(self, top_k: "Shortlists", quantile: float) -> None:
        """Verify candidates at increasing radii until every query meets its stopping criterion."""
        projected = top_k.units @ self._matrix[:-1]
        active = np.arange(len(projected))
        prev_sq_radii = np.full(len(active), -1.0)
        sq_radii = np.zeros(len(active))
        for rows, queries in self._tree.homes(projected, active):
            sorted_sq_dists = np.sort(
                self._squared_distances(projected[queries], rows), axis=1
            )
            sq_radii[queries] = (
                sorted_sq_dists[:, min(top_k.k, len(rows) - 1)] + _EPSILON
            )
        sq_radii = np.minimum(sq_radii, quantile * (top_k.settle() + _EPSILON))
        while len(active):
            for rows, queries in self._tree.within(projected, active, sq_radii):
                sq_dists = self._squared_distances(projected[queries], rows)
                in_shell = (sq_dists > prev_sq_radii[queries, None] - _EPSILON) & (
                    sq_dists <= sq_radii[queries, None]
                )
                top_k.verify(queries, rows, in_shell)
            limits = quantile * (top_k.settle() + _EPSILON)
            active = np.flatnonzero(sq_radii < limits)
            prev_sq_radii = sq_radii
            sq_radii = np.maximum(sq_radii, np.clip(2 * sq_radii, limits / 8, limits))

    def _squared_distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        points = self._points[rows]
        return (
            (queries**2).sum(axis=1)[:, None]
            + (points**2).sum(axis=1)
            - 2 * queries @ points.T
        )


class Shortlists:
    """The top ``k`` rows verified so far for each query in a batch, as flat arrays in rank order.

    ``thresholds`` are the queries' k-th best scores from other searches.
    """

    def __init__(
        self,
        index: ProjectedIndex,
        keys: np.ndarray,
        vectors: np.ndarray,
        k: int,
        thresholds: np.ndarray | float = -np.inf,
    ) -> None:
        self._index = index
        self._keys = keys
        self._vectors = vectors
        self.k = k
        self.units = normalize_rows(vectors)
        self.verified = 0
        self.queries = np.zeros(0, int)
        self.rows = np.zeros(0, int)
        self.scores = np.zeros(0)
        self._bars = thresholds / compute_norms(vectors) / index.longest
        self._pending: list[np.ndarray] = []

    def verify(self, queries: np.ndarray, rows: np.ndarray, mask: np.ndarray) -> None:
        """Buffer the pairs selected by ``mask`` that may beat their query's k-th best score."""
        products = self.units[queries] @ self._index.scaled[rows].T
        query_idx, row_idx = np.nonzero(
            mask & (products >= self._bars[queries, None] - _EPSILON)
        )
        self.verified += np.count_nonzero(mask)
        self._pending.append(queries[query_idx] << 32 | rows[row_idx])
        if sum(map(len, self._pending)) > 2 * self.k * len(self._keys):
            self.settle()

    def settle(self) -> np.ndarray:
        """Merge buffered pairs into the top k and return each query's k-th best squared distance.

        Scores are computed per pair, so equal vectors tie exactly. Ties go to the lower row index.
        """
        pairs, _ = count_values(
            np.concatenate([self.queries << 32 | self.rows, *self._pending])
        )
        queries, rows = np.divmod(pairs, 2**32)
        not_self = self._keys[queries] != self._index.keys[rows]
        queries = queries[not_self]
        rows = rows[not_self]
        scores = np.zeros(np.count_nonzero(not_self))
        for start in range(0, len(rows), _QUERY_BATCH_SIZE):
            block = slice(start, start + _QUERY_BATCH_SIZE)
            scores[block] = (
                self._vectors[queries[block]] * self._index.vectors[rows[block]]
            ).sum(1)

        order = np.lexsort((-scores, queries))
        ranks = concat_ranges(1, np.diff(run_offsets(queries)))
        top_k = order[ranks <= self.k]
        kth = order[ranks == self.k]
        self.queries, self.rows, self.scores = (
            queries[top_k],
            rows[top_k],
            scores[top_k],
        )
        self._pending.clear()
        products = self.units[queries[kth]] * self._index.scaled[rows[kth]]
        self._bars[queries[kth]] = products.sum(axis=1)
        return 2 - 2 * self._bars


def _squared_distances_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return ((points - points.clip(low, high)) ** 2).sum(axis=1)
