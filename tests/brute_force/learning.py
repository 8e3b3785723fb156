"""Baselines and metrics for evaluating fitted models."""

import numpy as np

from tests.brute_force.queries import assign, run_lloyd_iterations


def fit_greedy_tree(points, labels, max_depth=5):
    """Fit a Gini decision tree by exhaustive threshold search and return its predict function."""
    classes, counts = np.unique(labels, return_counts=True)
    best_split = None
    for band in range(points.shape[1] if max_depth and len(classes) > 1 else 0):
        order = points[:, band].argsort()
        values = points[order, band]
        left = np.cumsum(labels[order, None] == classes, axis=0)[:-1].astype(float)
        purity = sum(
            (side**2).sum(axis=1) / side.sum(axis=1) for side in (left, counts - left)
        )
        purity[values[:-1] == values[1:]] = -1
        split_index = purity.argmax()
        if purity[split_index] > (best_split[0] if best_split else 0):
            best_split = (
                purity[split_index],
                band,
                (values[split_index] + values[split_index + 1]) / 2,
            )
    if best_split is None:
        return lambda samples: np.full(len(samples), classes[counts.argmax()])
    _, band, threshold = best_split
    left_mask = points[:, band] <= threshold
    left, right = (
        fit_greedy_tree(points[mask], labels[mask], max_depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return lambda samples: np.where(
        samples[:, band] <= threshold, left(samples), right(samples)
    )


def best_kmeans_cost(points, k, n_runs=10):
    """Return the lowest cost over several k-means runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = [rng.choice(points)]
        while (
            len(centroids) < k and (sq_distances := assign(points, centroids)[1]).any()
        ):
            centroids.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        costs.append(
            assign(points, run_lloyd_iterations(points, centroids, 10))[1].sum()
        )
    return min(costs)


def within_cluster_sum_of_squares(points, assignments):
    clusters = (
        points[assignments == cluster_id] for cluster_id in np.unique(assignments)
    )
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
