"""Batched nearest-center search across multiple models."""

from collections.abc import Sequence

import numpy as np

from farpoint.functions.geometry import PointBatch, Centers, FeatureSpace
from farpoint.functions.neighbourhoods import (
    MAX_POINTS,
    Box,
    CenterStack,
    split_into_neighbourhoods,
)

# With fewer centers than this, brute-force search is faster than grouping points into neighbourhoods first.
_MIN_CENTERS = 512


class Scorer:
    """Scores blocks of neighbouring points against multiple center sets, batching sets that share a feature space."""

    def __init__(self, center_sets: Sequence[Centers]):
        self._spaces = [centers.space for centers in center_sets]
        self._sets = {
            space: [centers for centers in center_sets if centers.space is space]
            for space in self._spaces
        }
        self._stacks = {space: CenterStack(sets) for space, sets in self._sets.items()}

    def nearest(self, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each point's nearest cluster and squared distance, per center set. Ties go to the lowest index."""
        results_by_space = {
            space: zip(*self._nearest_in(space, points)) for space in self._sets
        }
        return [next(results_by_space[space]) for space in self._spaces]

    def _nearest_in(
        self, space: FeatureSpace, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        stack = self._stacks[space]
        is_unassigned = np.ones(len(points), dtype=bool)
        clusters, sq_dists = (
            np.empty((len(stack.ks), len(points)), dtype) for dtype in (np.intp, float)
        )
        for rows in (
            split_into_neighbourhoods(space, points)
            if stack.edges[-1] >= _MIN_CENTERS
            else ()
        ):
            if (box := Box.around(space, points.T.take(rows, axis=1).T)) and (
                assignment := stack.outcome(box)
            ):
                center_ids, sq_dists[:, rows] = stack.nearest(box, assignment)
                clusters[:, rows] = center_ids - stack.edges[:-1, None]
                is_unassigned[np.delete(rows, assignment.unclear)] = False
        unassigned_rows = np.flatnonzero(is_unassigned)
        for start in range(0, len(unassigned_rows), MAX_POINTS):
            rows = unassigned_rows[start : start + MAX_POINTS]
            batch = PointBatch(
                space, np.ascontiguousarray(points.T.take(rows, axis=1).T)
            )
            for centers, cluster, sq_dist in zip(self._sets[space], clusters, sq_dists):
                cluster[rows], sq_dist[rows] = centers.nearest(batch)
        return clusters, sq_dists
