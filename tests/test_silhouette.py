"""Silhouette scores match a pairwise brute-force reference, using few data passes and distance computations."""

import math

import numpy as np
import pytest

from farpoint import ClusterModel, Encoding, Features, fit_encoding
from farpoint.functions.geometry import Centers
from farpoint.operators.points import PointSet
from farpoint.operators.silhouette import _BoxMeanDistances, compute_silhouette_scores
from tests.brute_force import nearest
from tests.comparison import assert_same_rows

ENCODING_2D = Encoding.raw(Features(("x", "y")))
POINTS_SCHEMA = "x double, y double"


def make_models(*center_sets, encoding=ENCODING_2D) -> dict[int, ClusterModel]:
    return {
        len(vectors): ClusterModel(encoding, Centers(encoding.space, vectors))
        for vectors in center_sets
    }


def brute_force_silhouettes(points, models) -> list[tuple]:
    rows = []
    for k, model in models.items():
        vectors = model.centers.space.vectors(np.array(points, dtype=float))
        sq_dists = np.array(
            [((vectors - vector) ** 2).sum(axis=1) for vector in vectors]
        )
        cluster_ids, labels = np.unique(
            nearest(vectors, model.centers.vectors)[0], return_inverse=True
        )
        is_member = labels[:, None] == np.arange(len(cluster_ids))
        sizes, dist_sums = is_member.sum(axis=0), sq_dists @ is_member
        intra_dists = dist_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
        inter_dists = np.where(is_member, np.inf, dist_sums / sizes).min(axis=1)
        score_sums = np.bincount(
            labels,
            (sizes[labels] > 1)
            * (inter_dists - intra_dists)
            / np.maximum(inter_dists, intra_dists),
        )
        rows += [
            (k, *row, score_sums.sum() / sizes.sum())
            for row in zip(cluster_ids, sizes, score_sums / sizes)
        ]
    return rows


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per pass over the points (`PointSet.sum_by_task` call)."""
    calls = []
    original_sum_by_task = PointSet.sum_by_task
    monkeypatch.setattr(
        PointSet,
        "sum_by_task",
        lambda *args: calls.append(1) or original_sum_by_task(*args),
    )
    return calls


def test_scores_all_models_in_two_passes(table, passes):
    duplicates = [(40.1, 0.3)] * 50
    outlier = [(-70.0, 5.0)]
    points = [
        *np.random.default_rng(0).normal(size=(200, 2)).tolist(),
        *duplicates,
        *outlier,
    ]
    models = make_models(
        [(-1, 0), (1, 0)], [(0, -1), (0, 1), (0, 1), (30, 0), (-50, 0), (0, 900)]
    )
    assert_same_rows(
        compute_silhouette_scores(table(POINTS_SCHEMA, points), models),
        brute_force_silhouettes(points, models),
    )
    assert len(passes) == 2


def test_prunes_distant_centers_and_means(spark, table, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)
    original_assign = Centers.assign
    original_within_reach = _BoxMeanDistances._within_reach

    def counting_assign(centers, batch):
        n_comparisons.add(batch.n_points * centers.k)
        return original_assign(centers, batch)

    def counting_within_reach(mean_distances, shared):
        candidates = original_within_reach(mean_distances, shared)
        n_comparisons.add(mean_distances._box.values.shape[1] * len(candidates))
        return candidates

    monkeypatch.setattr(Centers, "assign", counting_assign)
    monkeypatch.setattr(_BoxMeanDistances, "_within_reach", counting_within_reach)
    dense_points = np.random.default_rng(1).uniform(size=(2_000, 2)).tolist()
    outliers = [(100.0 * i, 50.0) for i in range(1, 47)]
    points = dense_points + outliers
    models = make_models(dense_points[:4] + outliers)
    assert_same_rows(
        compute_silhouette_scores(table(POINTS_SCHEMA, points), models),
        brute_force_silhouettes(points, models),
    )
    assert 0 < n_comparisons.value < len(points) * 50 / 4


@pytest.mark.parametrize("n_kinds", [1, 3, 60])
def test_scores_models_with_different_encodings_together(table, n_kinds):
    rng = np.random.default_rng(n_kinds)
    rows = [
        (x, 7.0, str(rng.integers(n_kinds))) for x in rng.lognormal(size=900).tolist()
    ]
    records_df = table(
        f"{POINTS_SCHEMA}, kind string", [*rows, *rows[:100], (1.0, 7.0, None)]
    )
    full_encoding = fit_encoding(records_df, Features(("x", "y"), ("kind",)))
    models = {}
    points = np.array(
        [
            point
            for (point,) in full_encoding.features.usable(records_df)
            .select(full_encoding.point())
            .collect()
        ]
    )
    for k, encoding in {
        5: full_encoding,
        8: full_encoding.without_categories(),
        12: full_encoding.without_scaling(),
        30: full_encoding,
    }.items():
        centers = encoding.space.vectors(points[:k]) + rng.normal(
            0, 0.1, (k, encoding.space.width)
        )
        models |= make_models(centers, encoding=encoding)
    assert_same_rows(
        compute_silhouette_scores(records_df, models),
        brute_force_silhouettes(points, models),
    )


def test_preserves_precision_when_centers_are_far_from_points(table):
    points = [(x, y) for x in (-0.3, -0.1, 0.1, 0.4) for y in (0.0, 0.1)]
    models = make_models([(-1e8, 0), (1e8, 0)])
    assert_same_rows(
        compute_silhouette_scores(table(POINTS_SCHEMA, points), models),
        brute_force_silhouettes(points, models),
    )


def test_points_far_from_origin_trigger_extra_variance_pass(table, passes):
    points = [(1e5 + x, y) for x in (-0.3, -0.1, 0.1, 0.4) for y in (0.0, 0.1, 0.3)]
    models = make_models([(1e5 - 9, 0), (1e5 + 9, 0)])
    assert_same_rows(
        compute_silhouette_scores(table(POINTS_SCHEMA, points), models),
        brute_force_silhouettes(points, models),
    )
    assert len(passes) == 3


def test_skips_invalid_rows_and_counts_duplicates(table):
    points = [(0.0, 0.0), (0.0, 0.0), (1.0, 2.0), (9.0, 9.0), (9.0, 9.0)]
    invalid_rows = [(None, 1.0), (math.nan, 1.0), (1.0, math.inf), (None, None)]
    models = make_models([(0, 1), (8, 8)])
    assert_same_rows(
        compute_silhouette_scores(table(POINTS_SCHEMA, points + invalid_rows), models),
        brute_force_silhouettes(points, models),
    )
    for rows in (invalid_rows, []):
        assert (
            compute_silhouette_scores(table(POINTS_SCHEMA, rows), models).count() == 0
        )


def test_single_non_empty_cluster_scores_zero(table):
    records_df = table(POINTS_SCHEMA, [(0.0, 0.0), (1.0, 2.0)])
    scores_df = compute_silhouette_scores(
        records_df, make_models([(1e200, 0)], [(50, 50), (0, 0)])
    )
    assert_same_rows(scores_df, [(1, 0, 2, 0.0, 0.0), (2, 1, 2, 0.0, 0.0)])
