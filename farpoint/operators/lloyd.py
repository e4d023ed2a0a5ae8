"""Lloyd's algorithm on Spark: assign each point to its nearest center, recompute the centers, and repeat.

`pyspark.ml`'s KMeans does not accept initial centers and scans the data once per model and iteration.
Here, multiple fits share each pass, so a sweep over eight values of k needs no more scans than a
single fit. Tasks return only per-cluster sums, and the query plan does not grow between passes.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from farpoint.functions.geometry import PointBatch, Centers
from farpoint.functions.neighbourhoods import MAX_POINTS, Box, CenterStack
from farpoint.operators.points import Block, PointSet

logger = logging.getLogger(__name__)

# The centers of all fits in a pass are sent to every task. Larger workloads are split into several passes.
MAX_COORDINATES_PER_PASS = 8_000_000


@dataclass(frozen=True)
class Convergence:
    """Stopping criteria: a fit ends once no center moves more than `tolerance`, or after `max_iterations`."""

    max_iterations: int
    tolerance: float

    def __post_init__(self):
        if self.max_iterations < 1 or self.tolerance < 0:
            raise ValueError(
                f"{self} needs at least one iteration and a tolerance of at least 0"
            )


QUICK = Convergence(max_iterations=20, tolerance=1e-4)
THOROUGH = Convergence(max_iterations=40, tolerance=1e-5)


class IterationStats(NamedTuple):
    """Metrics for one traced iteration. The cost is measured before the centers are updated."""

    total_cost: float
    n_changed: int
    n_empty: int
    max_shift: float


class AggregationSpec(NamedTuple):
    """The per-cluster aggregates to compute for `centers`. Sizes and vector sums are always included."""

    centers: Centers
    with_costs: bool = True
    # Records assigned to a different cluster under these centers count as reassigned. If None, all records do.
    previous: Centers | None = None


@dataclass(frozen=True)
class ClusterTotals:
    """Per-cluster record counts, sums of squared distances, reassignment counts (`newcomers`) and vector sums."""

    sizes: np.ndarray
    costs: np.ndarray
    newcomers: np.ndarray
    vector_sums: np.ndarray

    @property
    def n_rows(self) -> int:
        """The total number of records across all clusters."""
        return int(self.sizes.sum())

    @property
    def total_cost(self) -> float:
        """The sum of all squared distances."""
        return float(self.costs.sum())

    @property
    def mean_cost(self) -> float | None:
        """The mean squared distance, or None if there are no records."""
        return self.total_cost / self.n_rows if self.n_rows else None


@dataclass(frozen=True)
class Fit:
    """The state of a running or finished k-means fit.

    A `traced` fit records per-iteration metrics in `steps`. This requires exact distances and, since
    no per-record state is stored, a second assignment against the `previous` centers.
    """

    centers: Centers
    convergence: Convergence = THOROUGH
    traced: bool = False
    iterations: int = 0
    last_shift: float = math.inf
    steps: tuple[IterationStats, ...] = ()
    previous: Centers | None = None

    @property
    def finished(self) -> bool:
        """Whether the fit has converged or reached the iteration limit."""
        return (
            self.last_shift <= self.convergence.tolerance
            or self.iterations >= self.convergence.max_iterations
        )

    def advanced(self, totals: ClusterTotals) -> "Fit":
        """Return a copy with each center updated to its cluster mean. Centers of empty clusters are unchanged."""
        old_vectors = self.centers.vectors
        sizes = totals.sizes[:, None]
        means = totals.vector_sums / np.maximum(sizes, 1)
        # Ignore floating-point summation error, which would shift a single-point cluster's center off its point.
        means = np.where(
            (sizes == 0) | np.isclose(means, old_vectors, rtol=1e-15, atol=0),
            old_vectors,
            means,
        )
        max_shift = float(np.linalg.norm(means - old_vectors, axis=1).max())
        centers = Centers(self.centers.space, means)
        updated_fit = replace(
            self, centers=centers, iterations=self.iterations + 1, last_shift=max_shift
        )
        if not self.traced:
            return updated_fit
        stats = IterationStats(
            totals.total_cost,
            int(totals.newcomers.sum()),
            int((sizes == 0).sum()),
            max_shift,
        )
        return replace(updated_fit, steps=(*self.steps, stats), previous=self.centers)


class _TaskAccumulator:
    """Accumulate a task's per-cluster size, cost, reassignment count and vector sum for specs in one feature space.

    Unless reassignment counts are requested, most points in a block are assigned using only a few
    nearby centers. The remaining points are buffered across blocks and compared with all centers.
    """

    def __init__(self, tallies: Sequence[AggregationSpec]):
        self._tallies = tallies
        self._space = tallies[0].centers.space
        self._table = np.zeros(
            (sum(spec.centers.k for spec in tallies), 3 + self._space.width)
        )
        self._tables = np.split(
            self._table, np.cumsum([spec.centers.k for spec in tallies])[:-1]
        )
        track_reassignments = any(spec.previous for spec in tallies)
        self._stack = (
            None
            if track_reassignments
            else CenterStack([spec.centers for spec in tallies])
        )
        self._is_costed = np.repeat(
            [spec.with_costs for spec in tallies], [spec.centers.k for spec in tallies]
        )
        self._waiting: list[Block] = []
        self._n_waiting = 0

    def add(self, block: Block) -> None:
        if (
            self._stack
            and (box := Box.around(self._space, block.points))
            and (outcome := self._stack.outcome(box))
        ):
            outcome.add_totals(
                box, block.weights, self._table[:, 0], self._table[:, 3:]
            )
            if self._is_costed.any():
                centers, sq_dists = self._stack.nearest(box, outcome)
                costs = np.bincount(
                    centers.ravel(),
                    (sq_dists * block.weights).ravel(),
                    len(self._table),
                )
                self._table[self._is_costed, 1] += costs[self._is_costed]
            block = Block(block.points[outcome.unclear], block.weights[outcome.unclear])
        if len(block.points) > 0:
            self._waiting.append(block.expanded())
            self._n_waiting += len(block.points)
        if self._n_waiting >= MAX_POINTS:
            self._add_waiting()

    def tables(self) -> list[np.ndarray]:
        if self._waiting:
            self._add_waiting()
        for spec, table in zip(self._tallies, self._tables):
            if spec.previous is None:
                table[:, 2] = table[:, 0]
        return self._tables

    def _add_waiting(self) -> None:
        blocks, self._waiting, self._n_waiting = self._waiting, [], 0
        weights = np.concatenate([block.weights for block in blocks])
        batch = PointBatch(
            self._space, np.hstack([block.points.T for block in blocks]).T, weights
        )
        for (centers, with_costs, previous_centers), table in zip(
            self._tallies, self._tables
        ):
            cluster, sq_dist = (
                centers.nearest(batch) if with_costs else (centers.assign(batch), 0.0)
            )
            is_reassigned = (
                True
                if previous_centers is None
                else previous_centers.assign(batch) != cluster
            )
            sums = [
                np.bincount(cluster, weights * factor, centers.k)
                for factor in (1.0, sq_dist, is_reassigned)
            ]
            table += np.column_stack([*sums, batch.vector_sums(cluster, centers.k)])


def cluster_totals(
    points: PointSet, tallies: Sequence[AggregationSpec]
) -> list[ClusterTotals]:
    """Assign the points to each spec's centers and aggregate by cluster, in one pass if the size limit allows.

    Duplicate specs, such as those from fits that differ only in their stopping criteria, are computed once.
    """
    keys = [
        (centers.space, centers.vectors.tobytes(), *options)
        for centers, *options in tallies
    ]
    specs_by_key = dict(zip(keys, tallies))
    totals_by_key = dict(
        zip(
            specs_by_key, _aggregate_distinct_specs(points, list(specs_by_key.values()))
        )
    )
    return [totals_by_key[key] for key in keys]


def _aggregate_distinct_specs(
    points: PointSet, tallies: Sequence[AggregationSpec]
) -> list[ClusterTotals]:
    spaces = [spec.centers.space for spec in tallies]
    shapes = [(spec.centers.k, 3 + space.width) for spec, space in zip(tallies, spaces)]
    end_offsets = np.cumsum([k * width for k, width in shapes])
    if end_offsets[-1] > MAX_COORDINATES_PER_PASS and len(tallies) > 1:
        mid = len(tallies) // 2
        return _aggregate_distinct_specs(
            points, tallies[:mid]
        ) + _aggregate_distinct_specs(points, tallies[mid:])

    def aggregate_partition(blocks: Iterator[Block]) -> np.ndarray:
        by_space = {
            space: _TaskAccumulator([s for s in tallies if s.centers.space is space])
            for space in set(spaces)
        }
        for block in blocks:
            for accumulator in by_space.values():
                accumulator.add(block)
        tables = {
            space: iter(accumulator.tables()) for space, accumulator in by_space.items()
        }
        return np.concatenate([next(tables[space]).ravel() for space in spaces])

    flat_totals = points.sum_by_task(aggregate_partition, int(end_offsets[-1]))
    tables = [
        part.reshape(shape)
        for part, shape in zip(np.split(flat_totals, end_offsets[:-1]), shapes)
    ]
    return [
        ClusterTotals(
            table[:, 0].astype(np.int64),
            table[:, 1],
            table[:, 2].astype(np.int64),
            table[:, 3:],
        )
        for table in tables
    ]


def fit_passes(points: PointSet, starts: Sequence[Fit]) -> Iterator[dict[int, Fit]]:
    """Iterate all fits together. After each pass, yield the updated fits keyed by their index in `starts`."""
    active_fits = dict(enumerate(starts))
    while active_fits:
        fits = list(active_fits.values())
        totals = cluster_totals(
            points,
            [AggregationSpec(fit.centers, fit.traced, fit.previous) for fit in fits],
        )
        updated_fits = {
            index: fit.advanced(fit_totals)
            for index, fit, fit_totals in zip(active_fits, fits, totals)
        }
        active_fits = {
            index: fit for index, fit in updated_fits.items() if not fit.finished
        }
        logger.debug(
            "iteration done; %d of %d fits go on", len(active_fits), len(starts)
        )
        yield updated_fits


def run_fits(points: PointSet, starts: Sequence[Fit]) -> list[Fit]:
    """Run all fits to completion, sharing each pass over the points."""
    final_fits = {
        index: fit
        for updated_fits in fit_passes(points, starts)
        for index, fit in updated_fits.items()
    }
    return [final_fits[index] for index in range(len(starts))]
