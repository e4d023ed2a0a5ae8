"""Spatial blocking of points, so that a task compares each block with only a few candidate centers.

A center is pruned if another center is closer everywhere in the block's bounding box (Kanungo et al., 2002).
Most remaining candidates can be nearest only far from the middle of the block, so points near the middle
skip them too. The choice of blocks affects performance only, never the cluster assignments.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from farpoint.functions.geometry import (
    PointBatch,
    Centers,
    FeatureSpace,
    chunks,
    rounding_error_bound,
)
from farpoint.functions.packing import PackedPoints, PackedRow

MAX_POINTS = 4_096
# Pruning centers has a fixed cost per block, which is not worthwhile for fewer points than this.
MIN_POINTS = 192
_SAMPLE_SIZE = 2_048
# A split may isolate just one rare value, so beyond this depth blocks are simply halved.
_MAX_DEPTH = 256
_MAX_INDICATORS = 32
# A point is an outlier if its squared distance exceeds this multiple of its block's 90th percentile.
_OUTLIER_FACTOR = 4.0
# Relative margin required to prune a center, well above float64 rounding error.
_SAFE_MARGIN = 1e-9
# Multiplications per ring of points, sized so that the working set fits in a core's cache.
_TERMS_PER_RING = 1_000_000
_RING_STEP = 64
# With fewer candidates than this, comparing all points in a block is faster than sorting them into rings.
_MIN_CANDIDATES_FOR_RINGS = 96
_MIN_POINTS_FOR_DOUBLES = 16
# Above this many candidates across all center sets, a block is compared with one set at a time.
_MAX_CANDIDATES = 16_384


class _Split(NamedTuple):
    """A split predicate on one column: equal to a category code, or greater than a numeric threshold."""

    column: int
    value: float
    is_code: bool = False

    def side(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        values = points[:, self.column][rows]
        return values == self.value if self.is_code else values > self.value


class RegionPartitioner:
    """Partitions a feature space into numbered regions of up to `size` sample points each.

    All tasks use the same partitioning, so shuffling on the region ID co-locates neighbours across the whole table.
    """

    def __init__(self, space: FeatureSpace, sample: np.ndarray, size: int):
        # Tree nodes in depth-first order: a split, or a leaf's range of region IDs, which are assigned by hash.
        self._nodes: list[_Split | range] = []
        pending = [(np.arange(len(sample)), 0)]
        n_regions = 0
        while pending:
            rows, depth = pending.pop()
            split = (
                _find_max_variance_split(space, sample, rows)
                if len(rows) > size and depth < _MAX_DEPTH
                else None
            )
            if split and 0 < (mask := split.side(sample, rows)).sum() < len(rows):
                self._nodes.append(split)
                pending += [(rows[mask], depth + 1), (rows[~mask], depth + 1)]
            else:
                self._nodes.append(
                    range(n_regions, n_regions + math.ceil(len(rows) / size))
                )
                n_regions = self._nodes[-1].stop

    def divide(
        self, points: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the region ID and row indices of each non-empty region."""
        pending = [np.arange(len(points))]
        for node in self._nodes:
            rows = pending.pop()
            if isinstance(node, _Split):
                mask = node.side(points, rows)
                pending += [rows.compress(mask), rows.compress(~mask)]
            else:
                buckets = hashes[rows] % len(node)
                yield from (
                    (node[bucket], rows[buckets == bucket])
                    for bucket in np.flatnonzero(np.bincount(buckets))
                )


def split_into_neighbourhoods(
    space: FeatureSpace, points: np.ndarray, max_points: int = MAX_POINTS
) -> Iterator[np.ndarray]:
    """Yield each block's row indices. Outliers come last in separate blocks to keep bounding boxes tight."""
    pending = [(np.arange(len(points)), 0)]
    outliers = []
    while pending:
        rows, depth = pending.pop()
        if len(rows) < MIN_POINTS:
            outliers.append(rows)
        elif len(rows) <= max_points:
            with np.errstate(over="ignore", invalid="ignore"):
                is_outlier = _outlier_mask(space, points.T.take(rows, axis=1))
            outliers.append(rows[is_outlier])
            yield rows[~is_outlier]
        else:
            mask = _find_max_variance_split(space, points, rows).side(points, rows)
            if depth >= _MAX_DEPTH or mask.all() or not mask.any():
                mask = np.arange(len(rows)) < len(rows) // 2
            pending += [(rows[mask], depth + 1), (rows[~mask], depth + 1)]
    remaining = np.concatenate(outliers)
    yield from (
        remaining[start : start + MAX_POINTS]
        for start in range(0, len(remaining), MAX_POINTS)
    )


def _find_max_variance_split(
    space: FeatureSpace, points: np.ndarray, rows: np.ndarray
) -> _Split:
    """Return a split at the mean of the highest-variance slot, estimated from a sample of the rows."""
    with np.errstate(over="ignore", invalid="ignore"):
        sample = points.T.take(rows[:: len(rows) // _SAMPLE_SIZE + 1], axis=1)
        std_devs = [sample[: space.n_numeric].std(axis=1) / space.divisors]
        for codes, levels in zip(
            sample[space.n_numeric :].astype(np.intp), space.levels
        ):
            frequencies = np.bincount(codes, minlength=len(levels) + 1)[1:] / len(codes)
            std_devs.append(levels * np.sqrt(frequencies * (1 - frequencies)))
        slot = int(np.concatenate([*std_devs, [0.0]]).argmax())
        if slot < space.n_numeric:
            return _Split(slot, float(sample[slot].mean()))
        for column, block in enumerate(space.blocks, space.n_numeric):
            if slot < block.stop:
                return _Split(column, slot - block.start + 1, is_code=True)
        return _Split(0, math.inf)


def _outlier_mask(space: FeatureSpace, columns: np.ndarray) -> np.ndarray:
    numeric = columns[: space.n_numeric]
    medians = _approx_medians(columns)
    sq_dist = np.square(
        (numeric - medians[: space.n_numeric, None]) / space.divisors[:, None]
    ).sum(axis=0)
    for codes, median_code, levels in zip(
        columns[space.n_numeric :], medians[space.n_numeric :], space.levels
    ):
        sq_levels = np.append(0.0, levels**2)
        sq_dist += (codes != median_code) * (
            sq_levels[codes.astype(np.intp)] + sq_levels[int(median_code)]
        )
    return sq_dist > _OUTLIER_FACTOR * np.quantile(sq_dist, 0.9)


def _approx_medians(columns: np.ndarray) -> np.ndarray:
    sample = np.sort(columns[:, :: columns.shape[1] // 32 + 1], axis=1)
    return sample[:, sample.shape[1] // 2]


class Box:
    """A block's vectors and bounding box. `values` holds the varying `slots`; `origin` also holds the constant ones."""

    def __init__(
        self, origin: np.ndarray, varying: Mapping[int, PackedRow], n_points: int
    ):
        self.origin = origin
        self.slots = np.fromiter(varying, np.intp)
        self.values = np.empty((len(varying), n_points))
        for row, values in zip(varying.values(), self.values):
            row.expand(values)
        origin[self.slots] = _approx_medians(self.values)
        self.low = (
            np.array([row.listed.min() for row in varying.values()])
            - origin[self.slots]
        )
        self.high = (
            np.array([row.listed.max() for row in varying.values()])
            - origin[self.slots]
        )

    @classmethod
    def around(
        cls, space: FeatureSpace, points: np.ndarray | PackedPoints
    ) -> "Box | None":
        """Build a bounding box, or return None if there are too few points or too many categories to benefit."""
        if len(points) < MIN_POINTS:
            return None
        features = (
            points.features
            if isinstance(points, PackedPoints)
            else [*map(PackedRow, points.T)]
        )
        origin = np.zeros(space.width)
        numeric = {}
        indicators = {}
        for slot, ((values, indices), divisor) in enumerate(
            zip(features, space.divisors)
        ):
            origin[slot] = values[0] / divisor
            if indices is not None or (len(values) > 1 and (values != values[0]).any()):
                numeric[slot] = PackedRow(values / divisor, indices)
        for (values, indices), levels, block in zip(
            features[space.n_numeric :], space.levels, space.blocks
        ):
            if (values != values[0]).any():
                present = np.flatnonzero(np.bincount(values.astype(np.intp))[1:])
                if len(indicators) + len(present) > _MAX_INDICATORS:
                    return None
                indicators |= {
                    block.start + i: PackedRow((values == i + 1) * levels[i], indices)
                    for i in present
                }
            elif code := int(values[0]):
                origin[block.start + code - 1] = levels[code - 1]
        return cls(origin, numeric | indicators, len(points))

    def centered(
        self, dtype: type, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return one column per selected point: its varying slots relative to the origin, followed by a 1."""
        values = self.values[:, rows]
        points = np.empty((len(values) + 1, values.shape[1]), dtype)
        np.subtract(values, self.origin[self.slots, None], out=points[:-1])
        points[-1] = 1.0
        return points

    def sq_dists_to(self, vector: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to `vector`."""
        with np.errstate(over="ignore", invalid="ignore"):
            varying = self.values - vector[self.slots, None]
            fixed = np.delete(self.origin - vector, self.slots)
            return np.einsum("ij,ij->j", varying, varying) + fixed @ fixed


class BlockAssignment(NamedTuple):
    """Nearest-center assignments for the points in a box, among the candidate `centers` of a stack.

    `favourites` holds each set's default center as an index into `centers`. It applies to all but the `disputed`
    points, for which `winners` holds one row of indices per set. The `unclear` points are within rounding error
    of a tie and are left unassigned.
    """

    centers: np.ndarray
    favourites: np.ndarray
    disputed: np.ndarray
    winners: np.ndarray
    unclear: np.ndarray

    def add_totals(
        self, box: Box, weights: np.ndarray, sizes: np.ndarray, sums: np.ndarray
    ) -> None:
        """Add each point to the size and sum of its nearest center in every set, skipping `unclear` points."""
        totals = np.zeros((len(self.centers), len(box.slots) + 1))
        weights = weights.copy()
        weights[self.unclear] = 0.0
        if len(self.disputed) > 0:
            # Pre-aggregate points that share the same assignments, so they are summed once instead of once per set.
            order, starts = _group_equal_columns(self.winners)
            rows = self.disputed[order]
            group_totals = np.empty((totals.shape[1], len(starts)))
            sorted_weights = weights[rows]
            group_centers = self.winners[:, order[starts]]
            for values, slot_totals in zip(box.values, group_totals):
                np.add.reduceat(
                    values.take(rows, mode="wrap") * sorted_weights,
                    starts,
                    out=slot_totals,
                )
            group_totals[-1] = np.add.reduceat(sorted_weights, starts)
            is_assigned = np.bincount(group_centers.ravel(), minlength=len(totals)) > 0
            dense_ids = is_assigned.cumsum() - 1
            for chunk in chunks(len(starts), 2 * dense_ids[-1]):
                chunk_totals = group_totals[:, chunk]
                membership = np.zeros((chunk_totals.shape[1], dense_ids[-1] + 1))
                membership[
                    np.arange(len(membership)), dense_ids[group_centers[:, chunk]]
                ] = 1.0
                totals[is_assigned] += (chunk_totals @ membership).T
            weights[self.disputed] = 0.0
        if len(self.disputed) < len(weights):
            totals[self.favourites] += np.append(box.values @ weights, weights.sum())
        centers = self.centers[totals[:, -1] > 0]
        totals = totals[totals[:, -1] > 0]
        vector_sums = totals[:, -1:] * box.origin
        vector_sums[:, box.slots] = totals[:, :-1]
        sizes[centers] += totals[:, -1]
        sums[centers] += vector_sums


def _group_equal_columns(assignments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal columns, and the start offset of each group in that order."""
    order = np.lexsort(assignments)
    ordered = assignments.take(order, axis=1, mode="wrap")
    return order, np.flatnonzero(
        np.append(True, (ordered[:, 1:] != ordered[:, :-1]).any(axis=0))
    )


class CenterStack:
    """Center sets in one feature space, stacked and indexed consecutively so one matrix product covers them all."""

    def __init__(self, center_sets: Sequence[Centers]):
        self.ks = [centers.k for centers in center_sets]
        self.edges = np.cumsum([0, *self.ks])
        self.coordinates = np.vstack(
            [centers.vectors for centers in center_sets]
        ).T.copy()
        with np.errstate(over="ignore"):
            self._squares = self.coordinates**2
        self._is_repeat = np.concatenate([centers.is_repeat for centers in center_sets])

    def contenders(self, box: Box) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate nearest centers for the box, at least one per set, and a row of terms for each.

        Up to a component shared by all centers, the squared distance is the dot product of these terms with a
        point's varying slots, taken relative to the origin and followed by a 1.
        """
        is_zero = box.origin == 0
        is_fixed = ~is_zero
        is_zero[box.slots] = is_fixed[box.slots] = False
        slots = np.concatenate([box.slots, np.flatnonzero(is_fixed)])
        shifted = self.coordinates[slots]
        with np.errstate(over="ignore", invalid="ignore"):
            shifted -= box.origin[slots, None]
            offsets = is_zero.astype(float) @ self._squares + np.einsum(
                "ij,ij->j", shifted, shifted
            )
            shifted = shifted[: len(box.slots)]

            default_centers = [
                start + offsets[start : start + k].argmin()
                for start, k in zip(self.edges, self.ks)
            ]
            default_ids = np.repeat(default_centers, self.ks)
            sq_radius = box.low @ box.low + box.high @ box.high
            # The triangle inequality prunes most centers at a fraction of the cost of the test below.
            bounds = np.square(np.sqrt(offsets[default_ids]) + 2 * np.sqrt(sq_radius))
            near = np.flatnonzero(
                ~(
                    self._is_repeat
                    | (offsets > (1 + _SAFE_MARGIN) * bounds + np.finfo(float).tiny)
                )
            )
            normals, gap = (
                shifted[:, default_ids[near]] - shifted[:, near],
                offsets[near] - offsets[default_ids[near]],
            )
            gap += (box.low + box.high) @ normals - (box.high - box.low) @ np.abs(
                normals
            )
            margin = _SAFE_MARGIN * (offsets[near] + sq_radius) + np.finfo(float).tiny
        candidates = near[~(gap > margin)]
        return candidates, np.column_stack(
            [-2.0 * shifted[:, candidates].T, offsets[candidates]]
        )

    def outcome(self, box: Box) -> BlockAssignment | None:
        """Return the box's assignments, or None if it is unbounded or has too many candidates to score at once."""
        with np.errstate(over="ignore", invalid="ignore"):
            candidates, terms = self.contenders(box)
            edges = np.searchsorted(candidates, self.edges)
            defaults, set_sizes = edges[:-1], np.diff(edges)
            if (
                not np.isfinite(box.high - box.low).all()
                or set_sizes.max() * len(self.ks) > _MAX_CANDIDATES
            ):
                return None
            if len(candidates) == len(self.ks):
                empty = np.empty(0, dtype=np.intp)
                return BlockAssignment(
                    candidates,
                    defaults,
                    empty,
                    np.empty((len(candidates), 0), np.intp),
                    empty,
                )

            default_ids = np.repeat(
                [
                    start + terms[start:end, -1].argmin()
                    for start, end in pairwise(edges)
                ],
                set_sizes,
            )
            thresholds = _compute_pruning_thresholds(box, terms, default_ids)
            order = np.lexsort((thresholds, default_ids))
            rows, ranks, is_resolved = _compare_with_precision_fallback(
                box, *_arrange_by_rank(terms[order], thresholds[order], set_sizes)
            )
            reassigned = np.flatnonzero(ranks.any(axis=0))
            assignments = defaults.astype(np.min_scalar_type(len(candidates)))[
                :, None
            ].repeat(len(reassigned), axis=1)
            assignments[set_sizes > 1] += ranks.take(reassigned, axis=1, mode="wrap")
            return BlockAssignment(
                candidates[order],
                defaults,
                rows[reassigned],
                assignments,
                rows[~is_resolved],
            )

    def nearest(
        self, box: Box, assignment: BlockAssignment
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest center's index and squared distance per set and point. `unclear` points get distance 0."""
        with np.errstate(over="ignore", invalid="ignore"):
            nearest_indices = assignment.favourites[:, None].repeat(
                box.values.shape[1], axis=1
            )
            nearest_indices[:, assignment.disputed] = assignment.winners
            coordinates = self.coordinates[:, assignment.centers]
            fixed = np.square(
                np.delete(coordinates - box.origin[:, None], box.slots, axis=0)
            ).sum(axis=0)
            sq_dists, coordinates = fixed[nearest_indices], coordinates[box.slots]
            for rows in chunks(nearest_indices.shape[1], 2 * len(box.slots)):
                for indices, sq_dist in zip(nearest_indices, sq_dists):
                    differences = coordinates.take(indices[rows], axis=1, mode="clip")
                    differences -= box.values[:, rows]
                    sq_dist[rows] += np.einsum("ij,ij->j", differences, differences)
            sq_dists[:, assignment.unclear] = 0.0
            return assignment.centers[nearest_indices], sq_dists


def _compute_pruning_thresholds(
    box: Box, terms: np.ndarray, default_ids: np.ndarray
) -> np.ndarray:
    """Return, per candidate, the squared radius around the origin within which its set's default center is closer.

    The radius is the distance from the box's origin to the hyperplane bisecting the two centers, reduced to allow
    for rounding error. Default centers get the lowest threshold.
    """
    float32 = np.finfo(np.float32)
    tiny = np.finfo(float).tiny
    n_terms = terms.shape[1] + 4
    deltas = terms - terms[default_ids]
    gap = deltas[:, -1]
    gradient_norm = np.sqrt(
        np.einsum("ij,ij->i", deltas[:, :-1], deltas[:, :-1]) + tiny
    )
    sq_radius = np.minimum(
        np.square(gap / gradient_norm), box.low @ box.low + box.high @ box.high
    )
    radius = (gap - _SAFE_MARGIN * (terms[:, -1] + sq_radius) - tiny) / gradient_norm
    thresholds = (
        np.square(np.where(radius > 0, radius, 0.0)) * (1 - 2 * n_terms * float32.eps)
        - n_terms * float32.tiny
    )
    thresholds[default_ids] = -np.inf
    return thresholds


def _compare_with_precision_fallback(
    box: Box, terms: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run `_compare_candidates` in float32, then retry unresolved points in float64 if there are enough of them.

    Unresolved points are common when all centers are far away, as they are for points in a rare category.
    """
    rows, ranks, is_resolved = _compare_candidates(
        box.centered(np.float32), terms.astype(np.float32), thresholds, len(box.slots)
    )
    if len(unresolved := np.flatnonzero(~is_resolved)) >= _MIN_POINTS_FOR_DOUBLES:
        retry_rows, retry_ranks, retry_resolved = _compare_candidates(
            box.centered(float, rows[unresolved]), terms, thresholds, len(box.origin)
        )
        is_resolved[unresolved] = True
        ranks[:, unresolved[retry_rows]], is_resolved[unresolved[retry_rows]] = (
            retry_ranks,
            retry_resolved,
        )
    return rows, ranks, is_resolved


def _compare_candidates(
    points: np.ndarray, terms: np.ndarray, thresholds: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the compared rows, their nearest candidate's rank per set, and a mask of rows resolved at this precision.

    Candidates must be laid out by `_arrange_by_rank`, which omits sets with a single candidate. Points are processed
    in rings around the origin, outermost first. Each ring is compared only with the ranks whose threshold it reaches.
    """
    sq_norms = np.einsum("ij,ij->j", points[:-1], points[:-1])
    if terms[:, :, 0].size < _MIN_CANDIDATES_FOR_RINGS:
        rows = np.arange(len(sq_norms))
        rank_starts = [0] * len(terms)
    else:
        rows = np.flatnonzero(sq_norms >= thresholds[1])
        rows = rows[sq_norms[rows].argsort()]
        points = points.take(rows, axis=1, mode="wrap")
        sq_norms = sq_norms[rows]
        rank_starts = np.searchsorted(sq_norms, thresholds).tolist()

    # The best score's magnitude is at most the point's squared norm plus twice the offset of its set's default center.
    error = rounding_error_bound(
        sq_norms, sq_norms + 2 * terms[0, :, -1].max(), n_terms
    )
    rank_ids = np.arange(len(terms), dtype=np.min_scalar_type(len(terms)))[
        :, None, None
    ]
    (ranks, n_close), stop = np.empty(
        (2, terms.shape[1], len(rows)), rank_ids.dtype
    ), len(rows)
    while stop > 0:
        ring_terms = terms[: bisect_left(rank_starts, stop)]
        ring = slice(
            max(
                stop
                - max(_TERMS_PER_RING // ring_terms.size // _RING_STEP, 1) * _RING_STEP,
                0,
            ),
            stop,
        )
        scores = (ring_terms.reshape(-1, len(points)) @ points[:, ring]).reshape(
            *ring_terms.shape[:2], -1
        )
        is_close = (scores <= scores.min(axis=0) + error[ring]).view(np.uint8)
        n_close[:, ring] = is_close.sum(axis=0, dtype=rank_ids.dtype)
        ranks[:, ring], stop = (is_close * rank_ids[: len(ring_terms)]).max(
            axis=0
        ), ring.start
    is_resolved = (n_close == 1).all(axis=0) & np.isfinite(error)
    return rows, ranks * is_resolved, is_resolved


def _arrange_by_rank(
    terms: np.ndarray, thresholds: np.ndarray, set_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per rank, the terms of each set with multiple candidates and their minimum threshold.

    Smaller sets are padded with infinitely distant centers.
    """
    ranks = np.arange(set_sizes.max())[:, None]
    starts = set_sizes.cumsum() - set_sizes
    indices = starts[set_sizes > 1] + ranks
    is_padding = ranks >= set_sizes[set_sizes > 1]
    terms = terms.take(indices, axis=0, mode="clip")
    thresholds = thresholds.take(indices, mode="clip")
    terms[is_padding], thresholds[is_padding] = (
        np.append(np.zeros(terms.shape[2] - 1), np.inf),
        np.inf,
    )
    return terms, thresholds.min(axis=1)


def nearest_distances(
    stacks: Mapping[Centers, CenterStack],
    points: np.ndarray | PackedPoints,
    min_sq_dists: Mapping[Centers, np.ndarray] | None = None,
) -> dict[Centers, np.ndarray]:
    """Return each point's squared distance to its nearest center, per center set. Each set has its own stack.

    A distance guaranteed to be below the point's entry in `min_sq_dists` may be returned as 0.
    """
    boxes = {
        space: Box.around(space, points)
        for space in {centers.space for centers in stacks}
    }
    sq_dists = {}
    for centers, stack in stacks.items():
        candidates, rows = centers, np.arange(len(points))
        if box := boxes[centers.space]:
            candidate_ids, terms = stack.contenders(box)
            candidates = Centers(centers.space, centers.vectors[candidate_ids])
            if min_sq_dists:
                upper_bounds = box.sq_dists_to(
                    candidates.vectors[terms[:, -1].argmin()]
                )
                rows = rows[
                    ~(upper_bounds < (1 - _SAFE_MARGIN) * min_sq_dists[centers])
                ]
        sq_dists[centers] = np.zeros(len(points))
        if len(rows) > 0:
            sq_dists[centers][rows] = candidates.nearest(
                PointBatch(centers.space, points[rows])
            )[1]
    return sq_dists
