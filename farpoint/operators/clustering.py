"""K-means training: single fits, sweeps over k, random restarts and warm starts from existing centers."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import column
from farpoint.functions.geometry import Centers, FeatureSpace
from farpoint.operators.encoding import Encoding
from farpoint.operators.lloyd import (
    THOROUGH,
    ClusterTotals,
    Convergence,
    Fit,
    AggregationSpec,
    cluster_totals,
    run_fits,
)
from farpoint.operators.model import ClusterModel
from farpoint.operators.points import PointSet, cached_points
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.operators.seeding import (
    INIT_MODES,
    PARALLEL,
    InitConfig,
    initialize_centers,
)
from farpoint.sources.local import local_table


class Trial(NamedTuple):
    """Configuration for one k-means fit, randomly initialized with one of the `INIT_MODES`."""

    encoding: Encoding
    k: int
    convergence: Convergence = THOROUGH
    seed: int = DEFAULT_SEED
    init_mode: str = PARALLEL


@dataclass(frozen=True)
class Clustering:
    """A fitted model with its iteration count and final per-cluster totals on the training records."""

    model: ClusterModel
    iterations: int
    totals: ClusterTotals

    def cluster_table(self, spark: SparkSession) -> DataFrame:
        """Return `cluster`, `n_rows`, `total_cost` and `center` for every cluster, including empty ones."""
        return _cluster_table(spark, self.model.centers, self.totals)

    def coordinate_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster and vector slot with the slot name, `center_value`, `original_value` and `n_rows`."""
        encoding = self.model.encoding
        vectors = self.model.centers.vectors
        centers_df = local_table(
            spark,
            "cluster int, n_rows bigint, center array<double>, original array<double>",
            zip(
                range(self.model.k),
                self.totals.sizes,
                vectors,
                encoding.unscale(vectors),
            ),
        )
        coordinates_df = centers_df.select(
            "*", F.posexplode("center").alias("slot", "center_value")
        )
        return coordinates_df.join(
            F.broadcast(encoding.slot_table(spark)), "slot"
        ).select(
            "cluster",
            "slot",
            "feature",
            "category",
            "center_value",
            F.get("original", "slot").alias("original_value"),
            "n_rows",
        )


def _cluster_table(
    spark: SparkSession, centers: Centers, totals: ClusterTotals
) -> DataFrame:
    schema = "cluster int, n_rows bigint, total_cost double, center array<double>"
    return local_table(
        spark,
        schema,
        zip(range(centers.k), totals.sizes, totals.costs, centers.vectors),
    )


def cache_training_points(
    records: DataFrame, encodings: Iterable[Encoding]
) -> AbstractContextManager[PointSet]:
    """Cache a single point set shared by all encodings, using the records that are valid for all of them."""
    # Neighbours are close in every feature only when features are scaled, so prefer a scaled encoding on width ties.
    widest = Encoding.widest(
        sorted(encodings, key=lambda encoding: not encoding.scaled)
    )
    return cached_points(widest.features.usable(records), widest.point(), widest.space)


def fit_trials(records: DataFrame, trials: Sequence[Trial]) -> list[Clustering]:
    """Fit all trials in shared passes. A model has fewer than k centers only if there are too few distinct vectors."""
    with cache_training_points(records, [trial.encoding for trial in trials]) as points:
        return fit_points(points, trials)


def fit_points(points: PointSet, trials: Sequence[Trial]) -> list[Clustering]:
    """Like `fit_trials`, but use points from `cache_training_points` so the caller can reuse the cache."""
    initial_centers = initialize_centers(
        points, [InitConfig(t.encoding.space, t.k, t.seed, t.init_mode) for t in trials]
    )
    fits = [
        Fit(centers, trial.convergence)
        for centers, trial in zip(initial_centers, trials)
    ]
    return _build_clusterings(points, [trial.encoding for trial in trials], fits)


def refine_models(
    records: DataFrame,
    initial_models: Sequence[ClusterModel],
    convergence: Convergence = THOROUGH,
) -> list[Clustering]:
    """Warm-start from the given models' centers in shared passes. Uses no randomness and preserves cluster IDs."""
    encodings = [model.encoding for model in initial_models]
    with cache_training_points(records, encodings) as points:
        return _build_clusterings(
            points,
            encodings,
            [Fit(model.centers, convergence) for model in initial_models],
        )


def _build_clusterings(
    points: PointSet, encodings: Sequence[Encoding], initial_fits: Sequence[Fit]
) -> list[Clustering]:
    fits = run_fits(points, initial_fits)
    totals = cluster_totals(points, [AggregationSpec(fit.centers) for fit in fits])
    return [
        Clustering(ClusterModel(encoding, fit.centers), fit.iterations, final_totals)
        for encoding, fit, final_totals in zip(encodings, fits, totals)
    ]


def fit_kmeans(
    records: DataFrame,
    encoding: Encoding,
    k: int,
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
    init_mode: str = PARALLEL,
) -> Clustering:
    """Fit `k` clusters with `k-means||` or `random` initialization. Raises if k < 2 or there are no valid records."""
    return fit_trials(records, [Trial(encoding, k, convergence, seed, init_mode)])[0]


def refine_model(
    records: DataFrame, initial_model: ClusterModel, convergence: Convergence = THOROUGH
) -> Clustering:
    """Warm-start a single fit from an existing model's centers."""
    return refine_models(records, [initial_model], convergence)[0]


def sweep_k(
    records: DataFrame,
    encoding: Encoding,
    k_values: Sequence[int],
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
    init_mode: str = PARALLEL,
) -> dict[int, Clustering]:
    """Fit one model for each value of k."""
    return dict(
        zip(
            k_values,
            fit_trials(
                records,
                [Trial(encoding, k, convergence, seed, init_mode) for k in k_values],
            ),
        )
    )


class Restarts(NamedTuple):
    """Independently initialized fits with the same k, keyed by 1-based run number."""

    runs: dict[int, Clustering]

    @property
    def best_run(self) -> int:
        """The number of the lowest-cost run. Ties go to the first run."""
        return min(self.runs, key=lambda run: self.runs[run].totals.total_cost)

    @property
    def best_model(self) -> ClusterModel:
        """The model from the lowest-cost run."""
        return self.runs[self.best_run].model


def fit_with_restarts(
    records: DataFrame,
    encoding: Encoding,
    k: int,
    n_runs: int,
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
) -> Restarts:
    """Fit `n_runs` random initializations in shared passes to reduce the risk of a poor local optimum."""
    trials = [Trial(encoding, k, convergence, seed + run) for run in range(n_runs)]
    return Restarts(dict(enumerate(fit_trials(records, trials), 1)))


def compare_starts(
    records: DataFrame,
    encoding: Encoding,
    k: int,
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the iteration count (`rounds`) and the initial and final cost and centers for each `init_mode`."""
    with cache_training_points(records, [encoding]) as points:
        inits = initialize_centers(
            points, [InitConfig(encoding.space, k, seed, mode) for mode in INIT_MODES]
        )
        fits = run_fits(points, [Fit(init, convergence) for init in inits])
        totals = cluster_totals(
            points,
            [
                *map(AggregationSpec, inits),
                *(AggregationSpec(fit.centers) for fit in fits),
            ],
        )
    rows = [
        (
            mode,
            after.n_rows,
            fit.iterations,
            before.total_cost,
            after.total_cost,
            [*init.vectors],
            [*fit.centers.vectors],
        )
        for mode, init, fit, before, after in zip(
            INIT_MODES, inits, fits, totals, totals[len(inits) :]
        )
    ]
    schema = (
        "init_mode string, n_rows bigint, rounds int, start_cost double, total_cost double, "
        "start_centers array<array<double>>, centers array<array<double>>"
    )
    return local_table(records.sparkSession, schema, rows)


def convergence_trace(
    records: DataFrame, initial_model: ClusterModel, convergence: Convergence = THOROUGH
) -> DataFrame:
    """Return one row per iteration of a fit from `initial_model`. A `max_shift` within tolerance is reported as 0."""
    with cache_training_points(records, [initial_model.encoding]) as points:
        (fit,) = run_fits(
            points, [Fit(initial_model.centers, convergence, traced=True)]
        )
    rows = [
        (
            iteration,
            cost,
            n_changed,
            n_empty,
            shift if shift > convergence.tolerance else 0.0,
        )
        for iteration, (cost, n_changed, n_empty, shift) in enumerate(fit.steps, 1)
    ]
    schema = "round_no int, total_cost double, n_changed bigint, n_empty int, max_shift double"
    return local_table(records.sparkSession, schema, rows)


def cluster_vector_column(
    records: DataFrame,
    vector_col: str,
    k: int,
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster an array column without encoding or scaling, returning `cluster`, `n_rows`, `total_cost` and `center`.

    Arrays that are null, empty or contain a null or non-finite element are skipped. Of the rest, only
    arrays with the most common length are used. Ties go to the shortest length.
    """
    point = F.col("point")
    valid_df = records.select(
        column(vector_col).cast("array<double>").alias("point")
    ).filter((F.size(point) > 0) & F.forall(point, lambda x: F.abs(x) < float("inf")))
    most_common = (
        valid_df.groupBy(F.size(point).alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        raise ValueError("there are no usable rows to fit on")
    space = FeatureSpace([1.0] * most_common.width)
    with cached_points(
        valid_df.filter(F.size(point) == most_common.width), point, space
    ) as points:
        (initial_centers,) = initialize_centers(points, [InitConfig(space, k, seed)])
        (fit,) = run_fits(points, [Fit(initial_centers, convergence)])
        (totals,) = cluster_totals(points, [AggregationSpec(fit.centers)])
    return _cluster_table(records.sparkSession, fit.centers, totals)
