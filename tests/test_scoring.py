"""Scoring multiple models matches brute-force results with far fewer comparisons."""

import numpy as np
from pytest import approx

from farpoint.functions.geometry import Centers, FeatureSpace
from farpoint.functions.scoring import Scorer
from tests.brute_force import nearest


def test_few_scored_points_are_compared_with_all_centers(monkeypatch):
    rng = np.random.default_rng(0)
    space = FeatureSpace([1.0, 2.0], [[64.0]])
    points = rng.integers(0, [500, 1_000, 2], (50_000, 3)).astype(float)
    vectors = space.vectors(points)
    batch_sizes = []
    assign = Centers.assign
    monkeypatch.setattr(
        Centers,
        "assign",
        lambda self, batch: batch_sizes.append(batch.n_points) or assign(self, batch),
    )
    center_sets = [vectors[:300], np.vstack([vectors[300:420]] * 2)]
    actual = Scorer([Centers(space, centers) for centers in center_sets]).nearest(
        points
    )
    for centers, (cluster, sq_dist) in zip(center_sets, actual, strict=True):
        expected = nearest(vectors, centers)
        assert cluster.tolist() == expected[0].tolist() and sq_dist == approx(
            expected[1], rel=1e-12, abs=0
        )
    assert sum(batch_sizes) < 5_000
