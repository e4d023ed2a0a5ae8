"""Tests for 3D projections."""

import numpy as np
import pytest
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pytest import approx

from farpoint import ClusterModel, Encoding, Features
from farpoint.functions.geometry import Centers
from farpoint.operators.projection import (
    AXES,
    build_cluster_plot,
    compute_principal_components,
    build_random_projection,
)
from farpoint.operators.sampling import hash_sample_without_key
from tests.comparison import assert_plausible_sample, assert_same_rows, collect_rows

WEIGHTS_SCHEMA = "feature string, wx double, wy double, wz double"


@pytest.mark.parametrize(
    ("unit_length", "expected"),
    [("features", (6.0, 8.0, 5.0)), ("axes", (10.0, 10.0, 5.0))],
)
def test_supplied_weights_are_matched_by_name_and_normalised(
    table, unit_length, expected
):
    weights_df = table(
        WEIGHTS_SCHEMA,
        [("b", 0.0, 0.0, 2.0), ("unused", 1.0, 1.0, 1.0), ("a", 3.0, 4.0, 0.0)],
    )
    projection = build_random_projection(
        ["a", "b"], weights_df, unit_length=unit_length
    )
    assert_same_rows(
        projection.apply(table("a int, b int", [(10, 5), (None, 1)])).select(*AXES),
        [expected],
    )


def test_weights_must_cover_every_feature(table):
    with pytest.raises(ValueError, match="one row for every feature"):
        build_random_projection(
            ["a", "b"], table(WEIGHTS_SCHEMA, [("a", 3.0, 4.0, 0.0)])
        )


def test_random_matrix_depends_only_on_seed():
    first, same_seed, other_seed = (
        build_random_projection(["a", "b"], seed=seed).matrix for seed in (1, 1, 2)
    )
    assert (first == same_seed).all() and (first != other_seed).all()
    assert np.linalg.norm(first, axis=1) == approx([1, 1])


def test_principal_axes_match_mllib_up_to_sign(table):
    rng = np.random.default_rng(5)
    correlated = rng.normal(3, 1, (200, 4)) @ rng.normal(size=(4, 4))
    df = table("a double, b double, c double, d double", correlated)
    components = compute_principal_components(df, df.columns)
    mllib_model = PCA(k=3, inputCol="vector").fit(
        df.select(array_to_vector(components.encoding.vector()).alias("vector"))
    )
    assert np.abs(components.axes) == approx(np.abs(mllib_model.pc.toArray()))
    assert components.shares == approx(mllib_model.explainedVariance.toArray())


def test_axes_beyond_non_constant_feature_count_are_zero(table):
    df = table("a double, same double", [(1.0, 5.0), (3.0, 5.0), (5.0, 5.0)])
    projected_df = compute_principal_components(df, df.columns).projection().apply(df)
    assert_same_rows(
        projected_df.select(*AXES), [(a / 2, 0.0, 0.0) for a in (1.0, 3.0, 5.0)]
    )


@pytest.mark.parametrize("key", ["a", None])
def test_plot_sample_is_independent_of_partitioning(spark, key):
    encoding = Encoding.raw(Features(["a"]))
    model = ClusterModel(encoding, Centers(encoding.space, np.zeros((1, 1))))
    projection = build_random_projection(["a"])
    baseline, partitioned = (
        build_cluster_plot(
            spark.range(0, 900, 1, n).toDF("a"), model, projection, 0.1, key
        )
        for n in (1, 7)
    )
    assert_plausible_sample(baseline.points.count(), 900, 0.1)
    assert_same_rows(baseline.points, collect_rows(partitioned.points))


def test_duplicate_rows_without_key_are_sampled_independently(spark):
    sample_counts = dict(
        collect_rows(
            hash_sample_without_key(
                spark.range(330_000).selectExpr("id < 3e4 AS a"), 0.1
            )
            .groupBy("a")
            .count()
        )
    )
    assert_plausible_sample(sample_counts[True], 30_000, 0.1)
    assert_plausible_sample(sample_counts[False], 300_000, 0.1)
