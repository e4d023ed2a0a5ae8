"""Test that cluster costs in a sweep over k are computed from the centers near each block."""

import numpy as np
import pytest
from pytest import approx

from farpoint.functions.geometry import Centers, FeatureSpace
from farpoint.operators.lloyd import AggregationSpec, cluster_totals
from tests.brute_force import nearest
from tests.test_neighbourhoods import partition_into_blocks


@pytest.mark.parametrize("offset", [0.0, 2.0**32])
def test_costs_are_exact_with_few_full_center_scans(monkeypatch, offset):
    rng = np.random.default_rng(0)
    space = FeatureSpace([3.0, 0.5, np.inf])
    points = rng.random((40_000, 3)) * [600, 100, 1] + offset
    weights = rng.integers(1, 9, 40_000) * 1.0
    vectors = space.vectors(points)
    batch_sizes = []
    original_assign = Centers.assign
    monkeypatch.setattr(
        Centers,
        "assign",
        lambda self, batch: batch_sizes.append(batch.n_points)
        or original_assign(self, batch),
    )
    specs = [AggregationSpec(Centers(space, vectors[:k])) for k in (20, 90)]
    for spec, totals in zip(
        specs, cluster_totals(partition_into_blocks(space, points, weights), specs)
    ):
        cluster_ids, sq_dist = nearest(vectors, spec.centers.vectors)
        assert totals.costs == approx(
            np.bincount(cluster_ids, weights * sq_dist), rel=1e-11, abs=0
        )
    assert sum(batch_sizes) < 2_000
