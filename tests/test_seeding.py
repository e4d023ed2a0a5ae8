"""Center initialisation computes distances only for points that could be sampled."""

import numpy as np

from farpoint.functions.geometry import PointBatch, Centers, FeatureSpace
from farpoint.functions.neighbourhoods import CenterStack, nearest_distances


def test_only_distances_below_their_threshold_are_skipped():
    rng = np.random.default_rng(0)
    space = FeatureSpace([1.0, 1.0])
    points = rng.random((2_000, 2)) + 10
    pool = Centers(space, rng.random((500, 2)) * 20)
    expected = pool.nearest(PointBatch(space, points))[1]
    thresholds = rng.exponential(5.0, 2_000)
    thresholds[:10] = expected[:10]
    actual = nearest_distances({pool: CenterStack([pool])}, points, {pool: thresholds})[
        pool
    ]
    assert (
        (actual == expected) | (actual == 0) & (expected < thresholds)
    ).all() and np.count_nonzero(actual) < 400
