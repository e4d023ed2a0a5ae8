"""Reduce records to three dimensions for plotting, using random projection, PCA or SVD."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import in_hash_sample, weighted_sum
from farpoint.operators.detector import DEFAULT_RANK, calibrate
from farpoint.operators.encoding import Encoding, fit_encoding
from farpoint.operators.features import Features
from farpoint.operators.model import ClusterModel
from farpoint.operators.points import Block, PointSet
from farpoint.operators.sampling import (
    DEFAULT_SEED,
    hash_sample_by_key,
    hash_sample_without_key,
)
from farpoint.sources.local import local_table
from farpoint.sources.storage import checkpoint_dataframe

AXES = ("x", "y", "z")


@dataclass(frozen=True)
class Projection:
    """A linear map from unscaled numeric features to `x`, `y` and `z`, with one matrix row per feature."""

    names: tuple[str, ...]
    matrix: np.ndarray

    def apply(self, records: DataFrame) -> DataFrame:
        """Return the valid records with their coordinates, computed by native expressions that support codegen."""
        coordinates = {
            axis: weighted_sum(self.names, weights)
            for axis, weights in zip(AXES, self.matrix.T)
        }
        return Features(self.names).usable(records).withColumns(coordinates)


def build_random_projection(
    feature_names: Sequence[str],
    weights_df: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    unit_length: Literal["features", "axes"] = "features",
) -> Projection:
    """Build a Gaussian random projection from `weights_df` (`feature`, `wx`, `wy`, `wz`) or, if omitted, from `seed`.

    `unit_length` selects what is normalized to unit length: each feature's three weights, or each axis.
    """
    if weights_df is None:
        matrix = np.random.default_rng(seed).standard_normal(
            (len(feature_names), len(AXES))
        )
    else:
        selected_df = weights_df.filter(
            F.col("feature").isin(list(feature_names))
        ).select("feature", "wx", "wy", "wz")
        rows = selected_df.limit(len(feature_names) + 1).collect()
        if sorted(row.feature for row in rows) != sorted(feature_names):
            raise ValueError("the weights must have exactly one row for every feature")
        weights_by_feature = {feature: values for feature, *values in rows}
        matrix = np.array(
            [weights_by_feature[name] for name in feature_names], dtype=float
        )
    norms = np.linalg.norm(
        matrix, axis={"features": 1, "axes": 0}[unit_length], keepdims=True
    )
    if not (np.isfinite(norms).all() and norms.all()):
        raise ValueError("the weights must be finite and not all zero")
    return Projection(tuple(feature_names), matrix / norms)


@dataclass(frozen=True)
class Decomposition:
    """The top three components of the scaled features, as columns of `axes`, and the share each one explains."""

    encoding: Encoding
    axes: np.ndarray
    shares: np.ndarray

    def projection(self) -> Projection:
        """Combine scaling and projection into one linear map, without mean centering."""
        return Projection(
            self.encoding.features.numeric, self.axes / self.encoding.divisors[:, None]
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the `loading` per `component` and non-constant `feature`, with the component's `explained_share`."""
        rows = [
            (component, slot.feature, loading, share)
            for component, (axis, share) in enumerate(zip(self.axes.T, self.shares), 1)
            for slot, loading in zip(self.encoding.slots, axis)
            if slot.std_dev > 0
        ]
        return local_table(
            spark,
            "component int, feature string, loading double, explained_share double",
            rows,
        )


def compute_principal_components(
    records: DataFrame, feature_names: Sequence[str]
) -> Decomposition:
    """Compute the top principal components of the scaled features."""
    encoding, _, scatter = _compute_scatter_matrix(records, feature_names)
    return _compute_top_eigenvectors(encoding, scatter)


def compute_singular_vectors(
    records: DataFrame, feature_names: Sequence[str]
) -> Decomposition:
    """Compute the top right singular vectors of the scaled, uncentered feature matrix."""
    encoding, mean, scatter = _compute_scatter_matrix(records, feature_names)
    return _compute_top_eigenvectors(
        encoding, scatter + encoding.n_rows * np.outer(mean, mean)
    )


def _compute_scatter_matrix(
    records: DataFrame, feature_names: Sequence[str]
) -> tuple[Encoding, np.ndarray, np.ndarray]:
    """Return the fitted encoding, and the mean and centered scatter matrix of the scaled features."""
    encoding = fit_encoding(records, Features(tuple(feature_names)))
    means = np.array([slot.mean for slot in encoding.slots])
    divisors = encoding.divisors

    def sum_outer_products(block: Block) -> np.ndarray:
        deviations = (block.points - means) / divisors
        return (deviations.T @ deviations).ravel()

    points_df = encoding.features.usable(records).select(
        encoding.point().alias("point"), F.lit(1).alias("weight")
    )
    scatter = (
        PointSet.of(points_df)
        .sum(sum_outer_products, len(feature_names) ** 2)
        .reshape(len(feature_names), len(feature_names))
    )
    return encoding, means / divisors, scatter


def _compute_top_eigenvectors(
    encoding: Encoding, gram_matrix: np.ndarray
) -> Decomposition:
    """Compute the top eigenvectors over non-constant features, each with its largest-magnitude entry positive."""
    non_constant = np.flatnonzero(np.isfinite(encoding.divisors))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_matrix[np.ix_(non_constant, non_constant)]
    )
    axes = np.zeros((len(gram_matrix), len(AXES)))
    shares = np.zeros(len(AXES))
    for i, eigenvalue, eigenvector in zip(
        range(len(AXES)), eigenvalues[::-1], eigenvectors.T[::-1]
    ):
        magnitudes = np.abs(eigenvector)
        max_index = np.flatnonzero(
            np.isclose(magnitudes, magnitudes.max(), rtol=1e-12, atol=0)
        )[0]
        axes[non_constant, i] = eigenvector * np.sign(eigenvector[max_index])
        shares[i] = max(eigenvalue, 0.0) / eigenvalues.sum()
    return Decomposition(encoding, axes, shares)


class ClusterPlot(NamedTuple):
    """Sampled records with `cluster`, `hue` and coordinates, plus each cluster's sample count, `n_sampled`."""

    points: DataFrame
    sampled_sizes: DataFrame


def build_cluster_plot(
    records: DataFrame,
    model: ClusterModel,
    projection: Projection,
    fraction: float,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
) -> ClusterPlot:
    """Sample and project records for a plot coloured by cluster. Hues lie in [0, 1), so no colour repeats.

    The sample is deterministic for a given seed, regardless of partitioning. Passing `key` avoids a shuffle.
    """
    sample_df = (
        hash_sample_by_key(records, key, fraction, seed)
        if key
        else hash_sample_without_key(records, fraction, seed)
    )
    assigned_df = checkpoint_dataframe(model.assign(sample_df))
    sizes_df = assigned_df.groupBy("cluster").agg(F.count("*").alias("n_sampled"))
    hue = F.col("cluster") / assigned_df.agg(F.max("cluster") + 1).scalar()
    return ClusterPlot(projection.apply(assigned_df).withColumn("hue", hue), sizes_df)


def build_anomaly_plot(
    records: DataFrame,
    model: ClusterModel,
    projection: Projection,
    key: str,
    fraction: float,
    rank: int = DEFAULT_RANK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all anomalies and a background sample hashed on `key`, with `cluster`, `is_flagged` and coordinates."""
    is_flagged = calibrate(records, model, rank).flags()
    plot_df = model.assign(records).filter(
        is_flagged | in_hash_sample(key, fraction, seed)
    )
    return projection.apply(plot_df).withColumn("is_flagged", is_flagged)
