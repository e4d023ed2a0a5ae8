"""Silhouette scores of cluster separation, computed over all records with squared distances (Rousseeuw, 1987).

A record's mean squared distance to a cluster's records equals its squared distance to their mean plus their
variance. This avoids pairwise comparisons, so any number of models can be scored in two passes.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from farpoint.functions.geometry import Centers, build_point_batches
from farpoint.functions.neighbourhoods import Box, CenterStack
from farpoint.functions.packing import PackedRow
from farpoint.operators.clustering import cache_training_points
from farpoint.operators.lloyd import ClusterTotals, AggregationSpec, cluster_totals
from farpoint.operators.model import ClusterModel
from farpoint.operators.points import Block, PointSet
from farpoint.sources.local import local_table

_VALUES_PER_STEP = 1_000_000
# Allow a subtraction to lose up to four of a double's sixteen significant digits to cancellation.
_MAX_CANCELLATION = 1e4
# Relative margin required to prune a cluster, set well above double-precision rounding error.
_SAFE_MARGIN = 1e-9

# Maps (center set index, bounding box of the records, cluster assignments) to one value per record.
_MeasureFn = Callable[[int, Box, np.ndarray], np.ndarray]


class _BoxMeanDistances:
    """Distances from the records in a bounding box to the cluster means. Constant dimensions are computed once."""

    def __init__(self, box: Box, means: np.ndarray):
        offsets = means - box.origin
        offsets[:, box.slots] = 0.0
        self._box = box
        self._varying = means[:, box.slots]
        self._fixed = _sq_norms(offsets)

    def sq_dists(self, cluster_ids: np.ndarray) -> np.ndarray:
        """Return each record's squared distance to the mean of the corresponding cluster in `cluster_ids`."""
        return self._fixed[cluster_ids] + _sq_norms(
            (self._varying.T.take(cluster_ids, axis=1) - self._box.values).T
        )

    def neighbours(self, cluster_ids: np.ndarray, variance: np.ndarray) -> np.ndarray:
        """Return each record's nearest cluster by mean squared distance, excluding its own."""
        base_sq_dists = self._fixed + variance
        candidates = self._within_reach(base_sq_dists)
        relative_dists = self._box.values.T @ (-2.0 * self._varying[candidates].T)
        relative_dists += (
            _sq_norms(self._varying[candidates]) + base_sq_dists[candidates]
        )
        relative_dists[cluster_ids[:, None] == candidates] = np.inf
        return candidates[relative_dists.argmin(axis=1)]

    def _within_reach(self, base_sq_dists: np.ndarray) -> np.ndarray:
        """Return candidate clusters, pruning those that are farther than two others everywhere in the box.

        Two are needed because one of them may be the record's own cluster.
        """
        box = self._box
        shifted_means = self._varying - box.origin[box.slots]
        origin_sq_dists = base_sq_dists + _sq_norms(shifted_means)
        is_dominated = np.ones(len(base_sq_dists), dtype=bool)
        for ref_cluster in np.argsort(origin_sq_dists)[:2]:
            mean_diffs = shifted_means - shifted_means[ref_cluster]
            max_gain = 2.0 * np.maximum(
                mean_diffs * box.low, mean_diffs * box.high
            ).sum(axis=1)
            is_dominated &= origin_sq_dists > (1 + _SAFE_MARGIN) * (
                origin_sq_dists[ref_cluster] + max_gain
            )
        return np.flatnonzero(~is_dominated)


def _sq_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _compute_bounding_box(vectors: np.ndarray) -> Box:
    """Return the bounding box of the vectors, regardless of how few there are or how much they vary."""
    varying_slots = np.flatnonzero((vectors != vectors[0]).any(axis=0))
    return Box(
        vectors[0].copy(),
        {slot: PackedRow(vectors[:, slot]) for slot in varying_slots},
        len(vectors),
    )


def _assign_clusters(
    points: np.ndarray, center_sets: Sequence[Centers], stack: CenterStack
) -> tuple[Box, np.ndarray]:
    """Return the points' bounding box and their cluster assignments for each stacked center set.

    Only points that the bounding box leaves unresolved are compared against all centers.
    """
    space = center_sets[0].space
    assignments = np.empty((len(center_sets), len(points)), np.intp)
    unresolved = np.arange(len(points))
    if (box := Box.around(space, points)) and (outcome := stack.outcome(box)):
        assignments = stack.nearest(box, outcome)[0] - stack.edges[:-1, None]
        unresolved = outcome.unclear
    if len(unresolved) > 0:
        batches = build_point_batches(center_sets, points[unresolved])
        assignments[:, unresolved] = [
            centers.assign(batch) for centers, batch in zip(center_sets, batches)
        ]
    return box or _compute_bounding_box(space.vectors(points)), assignments


def _sum_per_cluster(
    points: PointSet, center_sets: Sequence[Centers], measure_fn: _MeasureFn
) -> list[np.ndarray]:
    end_offsets = np.cumsum([centers.k for centers in center_sets])
    chunk_size = (
        _VALUES_PER_STEP
        // max(centers.k + centers.space.width for centers in center_sets)
        + 1
    )
    sets_by_space = defaultdict(dict)
    for set_idx, centers in enumerate(center_sets):
        sets_by_space[centers.space][set_idx] = centers
    stacks = [
        (sets, CenterStack(list(sets.values()))) for sets in sets_by_space.values()
    ]

    def sum_block(block: Block) -> np.ndarray:
        sums = [np.zeros(centers.k) for centers in center_sets]
        for start in range(0, len(block.points), chunk_size):
            chunk = block.points[start : start + chunk_size]
            weights = block.weights[start : start + chunk_size]
            for sets, stack in stacks:
                box, assignments = _assign_clusters(chunk, list(sets.values()), stack)
                for (set_idx, centers), cluster_ids in zip(sets.items(), assignments):
                    sums[set_idx] += np.bincount(
                        cluster_ids,
                        weights * measure_fn(set_idx, box, cluster_ids),
                        centers.k,
                    )
        return np.concatenate(sums)

    return np.split(points.sum(sum_block, int(end_offsets[-1])), end_offsets[:-1])


def _scatter_from_costs(
    centers: Centers, totals: ClusterTotals, means: np.ndarray
) -> np.ndarray | None:
    """Return each within-cluster sum of squares: the cost minus the part due to the center's offset from the mean.

    Return None if records are so far from their center or the origin that cancellation would reduce silhouette
    precision. The error is judged relative to the cluster's variance or the squared distance to the nearest cluster.
    """
    sizes = totals.sizes
    with np.errstate(over="ignore", invalid="ignore"):
        mean_costs = totals.costs / np.maximum(sizes, 1)
        offsets = means - centers.vectors
        variances = np.where(
            sizes > 1, np.maximum(mean_costs - (offsets**2).sum(axis=1), 0.0), 0.0
        )
        min_scales = (
            mean_costs + np.abs(offsets * means).sum(axis=1)
        ) / _MAX_CANCELLATION
    for cluster in np.flatnonzero((sizes > 1) & (variances < min_scales)):
        other_means = means[(sizes > 0) & (np.arange(centers.k) != cluster)]
        if (
            ((other_means - means[cluster]) ** 2).sum(axis=1) < min_scales[cluster]
        ).any():
            return None
    return sizes * variances if np.isfinite(variances).all() else None


def compute_silhouette_scores(
    df: DataFrame, models: Mapping[int, ClusterModel]
) -> DataFrame:
    """Return `n_rows`, `cluster_silhouette` and the model's `mean_silhouette` per model `k` and non-empty `cluster`.

    A record scores 0 if it is in a singleton cluster or there is no other cluster to compare with.
    If variances derived from the first pass are numerically unreliable, an extra pass computes them directly.
    """
    center_sets = [model.centers for model in models.values()]
    with cache_training_points(
        df, [model.encoding for model in models.values()]
    ) as points:
        totals = cluster_totals(
            points, [AggregationSpec(centers) for centers in center_sets]
        )
        sizes = [model_totals.sizes for model_totals in totals]
        means = [
            model_totals.vector_sums / np.maximum(model_totals.sizes, 1)[:, None]
            for model_totals in totals
        ]

        def compute_sq_dists_to_mean(
            set_idx: int, box: Box, cluster_ids: np.ndarray
        ) -> np.ndarray:
            return _BoxMeanDistances(box, means[set_idx]).sq_dists(cluster_ids)

        scatters = list(map(_scatter_from_costs, center_sets, totals, means))
        if any(scatter is None for scatter in scatters):
            scatters = _sum_per_cluster(points, center_sets, compute_sq_dists_to_mean)
        variances = [
            np.where(n > 0, scatter / np.maximum(n, 1), np.inf)
            for scatter, n in zip(scatters, sizes)
        ]

        def compute_silhouettes(
            set_idx: int, box: Box, cluster_ids: np.ndarray
        ) -> np.ndarray:
            variance = variances[set_idx]
            size = sizes[set_idx][cluster_ids]
            if np.isfinite(variance).sum() < 2:
                return np.zeros(len(cluster_ids))
            # Find the neighbouring cluster with a matrix product, then subtract directly for a full-precision distance.
            distances = _BoxMeanDistances(box, means[set_idx])
            neighbour_ids = distances.neighbours(cluster_ids, variance)
            inter_dist = distances.sq_dists(neighbour_ids) + variance[neighbour_ids]
            intra_dist = (
                (distances.sq_dists(cluster_ids) + variance[cluster_ids])
                * size
                / np.maximum(size - 1, 1)
            )
            max_dist = np.maximum(inter_dist, intra_dist)
            return np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros(len(cluster_ids)),
                where=(size > 1) & (max_dist > 0),
            )

        silhouette_sums = _sum_per_cluster(points, center_sets, compute_silhouettes)
    rows = [
        (k, cluster, n[cluster], total[cluster] / n[cluster], total.sum() / n.sum())
        for k, n, total in zip(models, sizes, silhouette_sums)
        for cluster in np.flatnonzero(n).tolist()
    ]
    schema = "k int, cluster int, n_rows bigint, cluster_silhouette double, mean_silhouette double"
    return local_table(df.sparkSession, schema, rows)
