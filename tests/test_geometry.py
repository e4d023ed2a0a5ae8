"""Tests that executor-side distance computations match a dense brute-force reference at any scale."""

from itertools import product

import numpy as np
import pytest
from pytest import approx

from farpoint.functions.geometry import PointBatch, Centers, FeatureSpace
from tests.brute_force import nearest

MIXED_SPACE = FeatureSpace([2.0, np.inf, 0.5], [[1.5, 3.0], [], [0.7, 0.9, 40.0]])


def generate_mixed_points(rng, n_points):
    codes = [
        rng.integers(0, len(levels) + 1, n_points) for levels in MIXED_SPACE.levels
    ]
    return np.column_stack([rng.normal(size=(n_points, 3)), *codes])


@pytest.mark.parametrize("scale", [2.0**-90, 2.0**-62, 1.0, 2.0**20, 2.0**62, 2.0**200])
def test_exact_ties_resolve_to_lowest_cluster_id_at_any_scale(scale):
    rng = np.random.default_rng(0)
    space = FeatureSpace([1.0] * 3)
    for offsets in [*product([0.0, 2.0**12, 2.0**32], repeat=3)] * 3:
        points, centers = (
            rng.integers(-3, 4, (n_rows, 3)).astype(float) for n_rows in (40, 9)
        )
        points[::3] += offsets
        centers[::2] += offsets
        actual = Centers(space, centers * scale).nearest(
            PointBatch(space, points * scale)
        )
        expected = nearest(points * scale, centers * scale)
        assert [array.tolist() for array in actual] == [
            array.tolist() for array in expected
        ]


@pytest.mark.parametrize("k", [1, 2, 300])
def test_category_codes_are_equivalent_to_one_hot_vectors(k):
    rng = np.random.default_rng(k)
    points = generate_mixed_points(rng, 3_000)
    weights = rng.integers(1, 9, 3_000).astype(float)
    vectors = MIXED_SPACE.vectors(points)
    centers = rng.random((k, MIXED_SPACE.width)) * 3
    batch = PointBatch(MIXED_SPACE, points, weights)
    cluster, sq_dist = Centers(MIXED_SPACE, centers).nearest(batch)
    assert cluster.tolist() == nearest(vectors, centers)[0].tolist()
    assert sq_dist == approx(nearest(vectors, centers)[1], rel=1e-12)
    expected_sums = [
        (vectors * weights[:, None])[cluster == cluster_id].sum(axis=0)
        for cluster_id in range(k)
    ]
    assert batch.vector_sums(cluster, k) == approx(np.array(expected_sums))


def test_vectors_scale_numeric_features_and_one_hot_encode_categories():
    assert MIXED_SPACE.vectors(np.array([[4.0, 9.0, 1.0, 2, 0, 0]])).tolist() == [
        [2.0, 0.0, 2.0, 0.0, 3.0, 0.0, 0.0, 0.0]
    ]


def test_point_equal_to_center_has_zero_distance():
    points = generate_mixed_points(np.random.default_rng(0), 50)
    cluster, sq_dist = Centers(MIXED_SPACE, MIXED_SPACE.vectors(points)).nearest(
        PointBatch(MIXED_SPACE, points)
    )
    assert cluster.tolist() == list(range(50)) and not sq_dist.any()


def test_distances_are_bitwise_identical_across_batch_sizes_and_memory_layouts():
    rng = np.random.default_rng(1)
    space = FeatureSpace(np.linspace(0.1, 7, 38))
    points = rng.lognormal(0, 3, (2_000, 38))
    centers = Centers(space, rng.lognormal(0, 3, (30, 38)))
    expected = centers.nearest(PointBatch(space, points))[1]
    batch_sq_dists = [
        centers.nearest(PointBatch(space, batch))[1]
        for batch in np.split(points, [1, 2, 5, 700])
    ]
    assert expected.tolist() == np.concatenate(batch_sq_dists).tolist()
    assert (
        expected.tolist()
        == centers.nearest(PointBatch(space, np.asfortranarray(points)))[1].tolist()
    )


def test_assign_handles_high_cardinality_category_combinations():
    rng = np.random.default_rng(2)
    space = FeatureSpace([], [np.ones(900), np.ones(700)])
    points = np.column_stack(
        [rng.integers(0, 901, 600), rng.integers(0, 701, 600)]
    ).astype(float)
    centers = rng.random((5, space.width))
    cluster = Centers(space, centers).assign(PointBatch(space, points))
    assert cluster.tolist() == nearest(space.vectors(points), centers)[0].tolist()


def test_distance_overflow_returns_infinity():
    space = FeatureSpace([1.0])
    cluster, sq_dist = Centers(space, np.array([[0.0], [5.0]])).nearest(
        PointBatch(space, np.array([[1e300], [4.0], [1.0]]))
    )
    assert cluster.tolist() == [0, 1, 0] and sq_dist.tolist() == [np.inf, 1.0, 1.0]


def test_many_outliers_or_ties_avoid_per_row_exact_distances(monkeypatch):
    space, call_sizes = FeatureSpace([1.0, 1.0]), []
    exact_distances = Centers._distances
    monkeypatch.setattr(
        Centers,
        "_distances",
        lambda *args: call_sizes.append(len(args[2])) or exact_distances(*args),
    )
    outliers = np.column_stack([np.linspace(1.1, 3, 5_000), np.full(5_000, 1e5)])
    points = np.vstack([outliers, np.tile([1.0, 0.0], (5_000, 1))])
    cluster = Centers(space, np.array([[0.0, 0.0], [2.0, 0.0]])).assign(
        PointBatch(space, points)
    )
    assert cluster.tolist() == [1] * 5_000 + [0] * 5_000 and call_sizes == [1]
