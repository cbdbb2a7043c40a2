"""K-means with multiple k-means++ initialisations (Arthur and Vassilvitskii, 2007).

All runs and feature sets share each pass over the data.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from patronage.functions.draws import uniforms
from patronage.models.blocks import Block, Blocks, GroupedModels
from patronage.models.convergence import ConvergenceError

N_INIT = 20
# Extra working memory per block, in columns: copies of the inputs, plus each run's random draws and distances.
WORKING_COLUMNS = 16 * N_INIT
_MAX_ITERATIONS = 1000
# Convergence tolerances on the relative cost decrease per iteration; the best run must meet the tighter one.
_SETTLED, _LEADER_SETTLED = 5e-3, 5e-5


class Centroids(NamedTuple):
    points: np.ndarray

    def distances(self, matrix: np.ndarray) -> np.ndarray:
        """Return squared distances (centroids x rows), computed directly so identical rows get identical results."""
        matrix = np.ascontiguousarray(matrix)
        return np.array(
            [((matrix - centroid) ** 2).sum(axis=1) for centroid in self.points]
        )

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        return self.distances(matrix).argmin(axis=0)


def fit_kmeans(
    blocks: Blocks,
    feature_sets: Mapping[str, Sequence[str]],
    k: int,
    n_init: int = N_INIT,
) -> dict[str, GroupedModels]:
    """Fit k-means for each feature set and group, and return the centroids of the lowest-cost run."""
    centroids = _init_centroids(blocks, feature_sets, k, n_init)

    def compute_cluster_stats(block: Block) -> dict:
        return {
            name: _cluster_sums(block.matrix(columns), centroids[block.group][name])
            for name, columns in feature_sets.items()
        }

    costs = {
        (group, name): np.full(n_init, np.inf)
        for group in centroids
        for name in feature_sets
    }
    for _ in range(_MAX_ITERATIONS):
        converged = True
        for group, cluster_stats in blocks.reduce(compute_cluster_stats).items():
            for name, (sizes, sums, cost) in cluster_stats.items():
                np.divide(
                    sums,
                    sizes[..., None],
                    out=centroids[group][name],
                    where=sizes[..., None] > 0,
                )
                tolerance = (
                    np.where(
                        np.arange(n_init) == cost.argmin(), _LEADER_SETTLED, _SETTLED
                    )
                    * cost
                    + 1e-9
                )
                converged &= bool((costs[group, name] - cost <= tolerance).all())
                costs[group, name] = cost
        if converged:
            break
    else:
        raise ConvergenceError("k-means", _MAX_ITERATIONS)
    return {
        name: GroupedModels(
            columns,
            {
                group: Centroids(centroids[group][name][costs[group, name].argmin()])
                for group in centroids
            },
        )
        for name, columns in feature_sets.items()
    }


def _init_centroids(
    blocks: Blocks, feature_sets: Mapping[str, Sequence[str]], k: int, n_init: int
) -> dict:
    """Sample initial centroids with k-means++, weighting rows by squared distance to the nearest centroid so far.

    Weighted sampling picks the row with the highest ratio of its weight to an exponential random draw.
    """
    centroids = {
        group: {
            name: np.zeros((n_init, 0, len(columns)))
            for name, columns in feature_sets.items()
        }
        for group in blocks.sizes
    }

    def sample_candidates(block: Block) -> dict:
        candidates = {}
        for name, selected in centroids[block.group].items():
            matrix, n_selected = block.matrix(feature_sets[name]), selected.shape[1]
            weights = (
                np.array(
                    [
                        Centroids(points).distances(matrix).min(axis=0)
                        for points in selected
                    ]
                )
                if n_selected
                else 1
            )
            priority = weights / -np.log(
                uniforms(block.seeds, n_init, n_selected * n_init)
            )
            candidates[name] = np.column_stack(
                [priority.max(axis=1), matrix[priority.argmax(axis=1)]]
            )
        return candidates

    def merge_candidates(left: dict, right: dict) -> dict:
        return {
            name: np.where(
                left[name][:, :1] >= right[name][:, :1], left[name], right[name]
            )
            for name in left
        }

    for _ in range(k):
        for group, candidates in blocks.reduce(
            sample_candidates, merge_candidates
        ).items():
            for name, candidate in candidates.items():
                centroids[group][name] = np.concatenate(
                    [centroids[group][name], candidate[:, None, 1:]], axis=1
                )
    return centroids


def _cluster_sums(matrix: np.ndarray, centroids_by_run: np.ndarray) -> list[np.ndarray]:
    """Return the cluster sizes, per-cluster vector sums and total squared distance for each run."""
    sum_of_squares, results = (matrix**2).sum(), []
    for centroids in centroids_by_run:
        partial_distances = (centroids**2).sum(axis=1) - 2 * matrix @ centroids.T
        membership = np.eye(len(centroids))[partial_distances.argmin(axis=1)]
        results.append(
            (
                membership.sum(axis=0),
                membership.T @ matrix,
                max(sum_of_squares + partial_distances.min(axis=1).sum(), 0),
            )
        )
    return [np.array(stat) for stat in zip(*results)]
