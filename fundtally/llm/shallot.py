"""The Shallot algorithm for nearest-centroid search (Borgelt, 2020).

Each vector stores its nearest and second-nearest centroids, an upper bound on its distance to the nearest, and
a lower bound on its distance to all others. When the centroids move, the bounds are loosened by that drift, and
a vector is re-examined only if they then overlap. The search starts from the closer of the two stored centroids
and visits its neighbours in order of increasing distance. It stops at a search radius that shrinks whenever a
closer second-nearest centroid is found.

Bounds are floating-point numbers, always rounded conservatively, and are used only for pruning.
The remaining centroids are compared by exact squared distance, so the result matches a brute-force search.
"""

import numpy as np

BOUNDS_DTYPE = np.dtype(
    [("nearest", "<i4"), ("second", "<i4"), ("upper", "<f8"), ("lower", "<f8")]
)

_RELATIVE_TOLERANCE = 1e-9


def _distance_upper_bound(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances) * (1 + _RELATIVE_TOLERANCE)


def _distance_lower_bound(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances) * (1 - _RELATIVE_TOLERANCE)


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the row-wise squared Euclidean distances between `vectors` and `points` as int64."""
    differences = np.subtract(vectors, points, dtype=np.int64)
    return np.einsum("ij,ij->i", differences, differences)


def init_bounds(count: int) -> np.ndarray:
    """Return the initial BOUNDS_DTYPE records for `count` unassigned vectors."""
    return np.full(count, np.array((0, 1, np.inf, 0), BOUNDS_DTYPE))


class Centroids:
    """Centroid `points`, with each one's drift from `previous_points` and its neighbours sorted by distance."""

    def __init__(self, points: np.ndarray, previous_points: np.ndarray):
        self.points = points
        self._drift = _distance_upper_bound(squared_distances(points, previous_points))
        *_, second_max_drift, max_drift = np.sort(np.append(self._drift, 0))
        self._drift_of_others = np.where(
            self._drift == max_drift, second_max_drift, max_drift
        )

        pairwise_sq_distances = np.array(
            [squared_distances(points, point[None]) for point in points]
        )
        np.fill_diagonal(pairwise_sq_distances, -1)
        self._neighbours = np.argsort(pairwise_sq_distances, axis=1)[:, 1:].astype(
            np.int32
        )
        self._gaps = _distance_lower_bound(
            np.take_along_axis(pairwise_sq_distances, self._neighbours, axis=1)
        )
        self._half_gap = self._gaps.min(axis=1, initial=np.inf) / 2

    def assign(self, vectors: np.ndarray, bounds: np.ndarray) -> int:
        """Update `bounds` in place and return the number of distances computed. Ties go to the lower centroid index."""
        nearest = bounds["nearest"]
        upper = bounds["upper"]
        lower = bounds["lower"]
        upper += self._drift[nearest]
        lower -= self._drift_of_others[nearest]
        prune_threshold = np.maximum(lower, self._half_gap[nearest])

        unpruned_rows = np.flatnonzero(upper >= prune_threshold)
        sq_distances = squared_distances(
            vectors[unpruned_rows], self.points[nearest[unpruned_rows]]
        )
        upper[unpruned_rows] = _distance_upper_bound(sq_distances)
        needs_search = upper[unpruned_rows] >= prune_threshold[unpruned_rows]
        rows = unpruned_rows[needs_search]
        bounds[rows], num_comparisons = self._search(
            vectors[rows], bounds[rows], sq_distances[needs_search]
        )
        return len(unpruned_rows) + num_comparisons

    def _search(
        self, vectors: np.ndarray, bounds: np.ndarray, nearest_sq_dist: np.ndarray
    ) -> tuple[np.ndarray, int]:
        nearest = bounds["nearest"]
        second = bounds["second"]
        second_sq_dist = np.full(len(vectors), np.iinfo(np.int64).max)

        def update_nearest(rows: np.ndarray, candidates: np.ndarray) -> int:
            candidate_sq_dist = squared_distances(
                vectors[rows], self.points[candidates]
            )
            current_sq_dist = nearest_sq_dist[rows]
            is_nearest = (candidate_sq_dist < current_sq_dist) | (
                (candidate_sq_dist == current_sq_dist) & (candidates < nearest[rows])
            )
            farther = np.where(is_nearest, nearest[rows], candidates)
            farther_sq_dist = np.maximum(candidate_sq_dist, current_sq_dist)
            nearest[rows[is_nearest]], nearest_sq_dist[rows[is_nearest]] = (
                candidates[is_nearest],
                candidate_sq_dist[is_nearest],
            )
            is_second = farther_sq_dist < second_sq_dist[rows]
            second[rows[is_second]], second_sq_dist[rows[is_second]] = (
                farther[is_second],
                farther_sq_dist[is_second],
            )
            return len(rows)

        active_rows = np.arange(len(vectors))
        num_comparisons = update_nearest(active_rows, second.copy())
        centre = nearest.copy()
        visited = second.copy()
        centre_dist = _distance_upper_bound(nearest_sq_dist)
        for neighbours, neighbour_dist in zip(self._neighbours.T, self._gaps.T):
            radius = centre_dist[active_rows] + _distance_upper_bound(
                second_sq_dist[active_rows]
            )
            active_rows = active_rows[neighbour_dist[centre[active_rows]] <= radius]
            if not len(active_rows):
                break
            rows = active_rows[neighbours[centre[active_rows]] != visited[active_rows]]
            num_comparisons += update_nearest(rows, neighbours[centre[rows]])
        bounds["upper"], bounds["lower"] = _distance_upper_bound(
            nearest_sq_dist
        ), _distance_lower_bound(second_sq_dist)
        return bounds, num_comparisons
