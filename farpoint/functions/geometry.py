"""Vectorised distance computations that a Spark task runs on each Arrow batch.

A record is encoded as a compact *point*: its unscaled numeric values, then one code per categorical
feature. Code `j` sets that feature's `j`-th one-hot slot and code 0 sets none. A `FeatureSpace` maps
points to feature vectors. Distances are computed without expanding the one-hot encoding, so the
cost per row does not grow with the number of categories.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Number of intermediate values per chunk, sized to fit in a CPU core's cache.
_VALUES_PER_CHUNK = 96_000


def as_matrix(points: pa.Array) -> np.ndarray:
    """View a non-empty Arrow column of equal-length arrays as a matrix with one row per array."""
    return points.flatten().to_numpy().reshape(len(points), -1)


def as_list_array(values: pa.Array, width: int) -> pa.ListArray:
    """Split a flat Arrow array into lists of `width` elements."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def chunks(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Return consecutive row slices, each sized to fit in a CPU core's cache."""
    chunk_size = _VALUES_PER_CHUNK // (values_per_row + 1) + 1
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def rounding_error_bound(
    sq_norms: np.ndarray, best_score: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return the margin `best_score` needs to rule out rounding error in its dtype, or infinity near overflow."""
    finfo = np.finfo(best_score.dtype)
    magnitude = sq_norms + np.abs(best_score)
    return np.where(
        magnitude < finfo.max / 64,
        8 * (n_terms + 4) * (finfo.eps * magnitude + finfo.tiny),
        np.inf,
    )


def _to_dense_ids(keys: np.ndarray) -> np.ndarray:
    """Map non-negative keys to consecutive 0-based ids, using counting for small keys and sorting otherwise."""
    if keys.max() < _VALUES_PER_CHUNK:
        return (np.cumsum(np.bincount(keys) > 0) - 1)[keys]
    return np.unique(keys, return_inverse=True)[1]


class FeatureSpace:
    """Scaling and one-hot encoding parameters that map compact points to feature vectors.

    Each numeric value is divided by its entry in `divisors`. `levels` holds, per categorical
    feature, the value of each one-hot slot when set. If `levels` is empty, category codes are ignored.
    """

    def __init__(
        self, divisors: Sequence[float], levels: Sequence[Sequence[float]] = ()
    ):
        self.divisors = np.asarray(divisors, dtype=float)
        self.levels = [np.asarray(block, dtype=float) for block in levels]
        offsets = np.cumsum([len(self.divisors), *map(len, self.levels)]).tolist()
        self.n_numeric = offsets[0]
        self.width = offsets[-1]
        self.blocks = [slice(start, end) for start, end in pairwise(offsets)]

    def vectors(self, points: np.ndarray) -> np.ndarray:
        """Expand each point into a dense feature vector."""
        batch = PointBatch(self, points)
        one_hot_blocks = (
            (codes[:, None] == np.arange(1, len(levels) + 1)) * levels
            for codes, levels in zip(batch.codes, self.levels)
        )
        return np.hstack([batch.numeric, *one_hot_blocks])


class PointBatch:
    """A batch of points in one feature space, with precomputed values shared by all center sets in that space."""

    def __init__(
        self, space: FeatureSpace, points: np.ndarray, weights: np.ndarray | None = None
    ):
        self.space = space
        self.weights = weights
        self.n_points = len(points)
        self.codes = [
            points[:, space.n_numeric + i].astype(np.intp)
            for i in range(len(space.levels))
        ]
        with np.errstate(over="ignore", invalid="ignore"):
            self.numeric = points[:, : space.n_numeric] / space.divisors
            # Center the float32 copy on a sample median so that a large common offset does not cause precision loss.
            self.origin = np.median(self.numeric[:: self.n_points // 32 + 1], axis=0)
            self.rough = np.subtract(
                self.numeric,
                self.origin,
                out=np.empty_like(self.numeric, dtype=np.float32),
            )

        # There are few distinct category combinations, so compute the categorical distance once per combination.
        self.combination = np.zeros(self.n_points, dtype=np.intp)
        for codes, levels in zip(self.codes, space.levels):
            self.combination = _to_dense_ids(
                self.combination * (len(levels) + 1) + codes
            )
        self.examples = np.empty(self.combination.max() + 1, dtype=np.intp)
        self.examples[self.combination] = np.arange(self.n_points)

    @cached_property
    def _weighted_columns(self) -> np.ndarray:
        return np.multiply(self.numeric.T, self.weights, order="C")

    def vector_sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Return the weighted sum of the feature vectors in each of `k` clusters."""
        sums = np.empty((k, self.space.width))
        for feature_idx, values in enumerate(self._weighted_columns):
            sums[:, feature_idx] = np.bincount(cluster, values, k)
        for codes, levels, block in zip(
            self.codes, self.space.levels, self.space.blocks
        ):
            n_codes = len(levels) + 1
            counts = np.bincount(cluster * n_codes + codes, self.weights, k * n_codes)
            sums[:, block] = counts.reshape(k, n_codes)[:, 1:] * levels
        return sums


class Centers:
    """Cluster center vectors, ordered by cluster id."""

    def __init__(self, space: FeatureSpace, vectors: np.ndarray):
        self.space = space
        self.vectors = np.ascontiguousarray(vectors, dtype=float)
        self.k = len(self.vectors)

    @cached_property
    def _indicator_distances(self) -> list[np.ndarray]:
        """One lookup table per categorical feature: squared distances over its one-hot slots, by code and center."""
        tables = []
        for levels, block in zip(self.space.levels, self.space.blocks):
            coordinates = self.vectors[:, block].T
            # Prefix and suffix sums exclude a slot without subtraction, avoiding catastrophic cancellation.
            squares = np.pad(coordinates**2, [(1, 1), (0, 0)])
            prefix = squares.cumsum(axis=0)
            suffix = squares[::-1].cumsum(axis=0)[::-1]
            tables.append(
                np.vstack(
                    [
                        prefix[-1],
                        prefix[:-2] + suffix[2:] + (levels[:, None] - coordinates) ** 2,
                    ]
                )
            )
        return tables

    @cached_property
    def is_repeat(self) -> np.ndarray:
        """Boolean mask of centers that duplicate an earlier center and are therefore never assigned points."""
        first_seen = {}
        return np.array(
            [
                first_seen.setdefault(vector.tobytes(), i) != i
                for i, vector in enumerate(self.vectors)
            ]
        )

    def nearest(self, batch: PointBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest cluster and the squared distance to its center."""
        cluster = self.assign(batch)
        row_slices = chunks(batch.n_points, 4 * self.space.n_numeric)
        return cluster, np.concatenate(
            [self._distances(batch, rows, cluster[rows]) for rows in row_slices]
        )

    def assign(self, batch: PointBatch) -> np.ndarray:
        """Assign each point to its nearest cluster, breaking ties by lowest cluster id.

        A float32 matrix product resolves nearly all points, and a float64 product resolves most of
        the rest. Points that are still ambiguous fall back to exact distances to all centers.
        """
        cluster, ambiguous = self._propose(batch, batch.rough, batch.combination)
        rows = np.flatnonzero(ambiguous)
        if len(rows) > 0:
            cluster[rows], ambiguous = self._propose(
                batch, batch.numeric[rows] - batch.origin, batch.combination[rows]
            )
            rows = rows[ambiguous]
        if len(rows) > 0:
            cluster[rows] = self._decide(batch, rows)
        return cluster

    def _propose(
        self, batch: PointBatch, centered: np.ndarray, combination_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the nearest cluster for points centered on the batch origin, computing in their dtype.

        Also return a mask of ambiguous points, whose second-best score is within the rounding error bound.
        """
        cluster = np.empty(len(centered), dtype=np.intp)
        best_score, second_score = np.empty((2, len(centered)), dtype=centered.dtype)
        with np.errstate(over="ignore", invalid="ignore"):
            centers = self.vectors[:, : self.space.n_numeric] - batch.origin
            offsets = np.where(self.is_repeat, np.inf, (centers**2).sum(axis=1))[
                None, :
            ]
            for codes, table in zip(batch.codes, self._indicator_distances):
                offsets = offsets + table[codes[batch.examples]]
            slopes, offsets = (-2.0 * centers.T).astype(
                centered.dtype, order="C"
            ), offsets.astype(centered.dtype)

            for rows in chunks(len(centered), self.k):
                scores = centered[rows] @ slopes
                scores += (
                    offsets.take(combination_ids[rows], axis=0)
                    if len(offsets) > 1
                    else offsets
                )
                flat_scores, row_starts = scores.reshape(-1), np.arange(
                    0, scores.size, self.k
                )
                cluster[rows] = scores.argmin(axis=1)
                best_idx = row_starts + cluster[rows]
                best_score[rows], flat_scores[best_idx] = flat_scores[best_idx], np.inf
                second_score[rows] = flat_scores[row_starts + scores.argmin(axis=1)]

            error_bound = rounding_error_bound(
                np.einsum("ij,ij->i", centered, centered),
                best_score,
                self.space.n_numeric,
            )
            return cluster, ~(second_score - best_score > error_bound)

    def _decide(self, batch: PointBatch, rows: np.ndarray) -> np.ndarray:
        """Find the nearest cluster using exact distances, computed once per distinct point."""
        points = np.column_stack([batch.numeric[rows], batch.combination[rows]])
        first_seen = {}
        first_rows = [
            first_seen.setdefault(point.tobytes(), row)
            for row, point in zip(rows, points)
        ]
        unique_rows, inverse_idx = np.unique(first_rows, return_inverse=True)
        nearest = [
            self._distances(batch, unique_rows[chunk, None], np.arange(self.k)).argmin(
                axis=1
            )
            for chunk in chunks(len(unique_rows), self.k * self.space.n_numeric)
        ]
        return np.concatenate(nearest)[inverse_idx]

    def _distances(
        self, batch: PointBatch, rows: slice | np.ndarray, clusters: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances by direct subtraction. Results are bitwise identical regardless of batching."""
        with np.errstate(over="ignore"):
            squares = np.subtract(
                batch.numeric[rows],
                self.vectors[clusters, : self.space.n_numeric],
                order="C",
            )
            sq_dist = np.square(squares, out=squares).sum(axis=-1)
        for codes, table in zip(batch.codes, self._indicator_distances):
            sq_dist += table[codes[rows], clusters]
        return sq_dist


def build_point_batches(
    center_sets: Sequence[Centers],
    points: np.ndarray,
    weights: np.ndarray | None = None,
) -> list[PointBatch]:
    """Return a `PointBatch` for each center set. Sets in the same feature space share one batch."""
    batch_by_space = {
        space: PointBatch(space, points, weights)
        for space in {centers.space for centers in center_sets}
    }
    return [batch_by_space[centers.space] for centers in center_sets]
