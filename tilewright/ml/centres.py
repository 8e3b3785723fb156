"""Per-task NumPy routines for k-means. Points have shape (band, cell) and centres (k, band)."""

from typing import NamedTuple

import numpy as np

# 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tally(NamedTuple):
    """Per-cluster statistics from one pass, and the point farthest from its assigned centre."""

    counts: np.ndarray
    sums: np.ndarray
    costs: np.ndarray
    worst_distance: float
    worst_point: np.ndarray

    def plus(self, other: "Tally") -> "Tally":
        """Merge the statistics of two sets of points."""
        farthest = max(self, other, key=lambda tally: tally.worst_distance)
        return Tally(
            *[left + right for left, right in zip(self[:3], other[:3])], *farthest[3:]
        )


class Fit(NamedTuple):
    """Cluster centres and their statistics over all points."""

    centres: np.ndarray
    tally: Tally


def nearest_centre(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and squared distance. Ties go to the lowest index."""
    scores = points.T @ (-2 * centres.T)
    scores += (centres**2).sum(axis=1)
    nearest = scores.argmin(axis=1)
    # Sum band by band so that equal points get bit-identical distances.
    return nearest, sum(np.square(points - centres.T.take(nearest, axis=1)))


def tally_points(points: np.ndarray, centres: np.ndarray) -> Tally:
    """Assign points to their nearest centres and aggregate per-cluster statistics."""
    nearest, distances = nearest_centre(points, centres)
    k, farthest = len(centres), distances.argmax()
    sums = np.array([np.bincount(nearest, band, k) for band in points]).T
    counts = np.bincount(nearest, minlength=k)
    costs = np.bincount(nearest, distances, k)
    return Tally(counts, sums, costs, distances[farthest], points[:, farthest].copy())


def cluster_means(centres: np.ndarray, tally: Tally) -> np.ndarray:
    """Return the mean of each cluster. An empty cluster keeps its current centre."""
    counts = tally.counts[:, None]
    return np.where(counts > 0, tally.sums / np.maximum(counts, 1), centres)


def update_centres(
    centres: np.ndarray, tally: Tally, k: int, tolerance: float
) -> np.ndarray | None:
    """Return updated centres in ascending order, or ``None`` if they have converged.

    Centres have converged if no cluster is empty, missing or surplus, and moving them to their
    means would reduce the cost by at most the fraction ``tolerance``. A missing centre is
    initialized at the farthest point.
    """
    means = cluster_means(centres, tally)
    non_empty = tally.counts > 0
    if non_empty.sum() > k:
        return _sort_centres(
            _merge_closest_clusters(means[non_empty], tally.counts[non_empty], k)
        )
    # Differences in squared distance below this are lost to rounding in the assignment step.
    epsilon = 1e-14 * (centres**2).sum(axis=1).max()
    if non_empty.sum() < k and tally.worst_distance > epsilon:
        return _sort_centres(np.vstack([centres[non_empty], tally.worst_point]))
    gain = tally.counts @ ((means - centres) ** 2).sum(axis=1)
    if non_empty.all() and gain <= tolerance * (tally.costs.sum() - gain) + epsilon:
        return None
    return _sort_centres(means[non_empty])


def sample_candidates(
    points: np.ndarray, centres: np.ndarray | None, n_buckets: int, salt: int
) -> np.ndarray:
    """Sample the highest-priority point per hash bucket, as rows of (bucket, priority, *point).

    Points are weighted by squared distance to the nearest of ``centres``. A point's bucket and
    random draw are hashed from its values, so the sample does not depend on partitioning.
    """
    hashes = np.full(points.shape[1], salt, np.uint64)
    for bits in (*points.view(np.uint64), 0):
        hashes = (hashes ^ bits ^ bits >> 32) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    priorities = -1 / np.log(((hashes >> 32) + 0.5) / 2**32)
    if centres is not None:
        priorities *= nearest_centre(points, centres)[1]
    buckets = (hashes % n_buckets).astype(int)
    max_priorities = np.zeros(n_buckets)
    np.maximum.at(max_priorities, buckets, priorities)
    top_indices = np.flatnonzero(priorities == max_priorities[buckets])
    selected = top_indices[np.unique(buckets[top_indices], return_index=True)[1]]
    return np.column_stack(
        [buckets[selected], priorities[selected], points[:, selected].T]
    )


def _merge_closest_clusters(
    means: np.ndarray, counts: np.ndarray, k: int
) -> np.ndarray:
    """Merge the pair of clusters that increases the cost least until k remain (Ward, 1963)."""
    while len(means) > k:
        costs = np.square(means[:, None] - means).sum(axis=2) / (
            1 / counts[:, None] + 1 / counts
        )
        np.fill_diagonal(costs, np.inf)
        a, b = divmod(costs.argmin(), len(means))
        means[a] += (means[b] - means[a]) * counts[b] / (counts[a] + counts[b])
        counts[a] += counts[b]
        keep_mask = np.arange(len(means)) != b
        means = means[keep_mask]
        counts = counts[keep_mask]
    return means


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]
