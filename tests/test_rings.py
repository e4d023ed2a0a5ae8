"""Ring pruning skips most of a block's candidate centers and still matches brute-force assignments."""

import numpy as np
import pytest

from farpoint.functions.geometry import Centers, FeatureSpace
from farpoint.functions.neighbourhoods import Box, CenterStack
from farpoint.operators.points import Block
from tests.test_neighbourhoods import FakePointSet, assert_brute_force_totals


def assert_single_block_totals(space, points, center_sets):
    weights = np.arange(len(points)) % 5 + 1.0
    assert_brute_force_totals(
        FakePointSet([Block(points, weights)]), space, points, weights, center_sets
    )


def test_candidates_nearest_only_to_box_corners_are_not_scored_for_all_points(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    space = FeatureSpace([1.0] * 12)
    score_counts = []
    points = rng.normal(size=(8_000, 12))
    directions = rng.normal(size=(400, 12))
    radii = np.concatenate(
        [np.linspace(0, 2, 5), np.linspace(10, 16, 145), np.full(250, 100.0)]
    )
    centers = directions * (radii / np.linalg.norm(directions, axis=1))[:, None]
    assert (
        len(
            CenterStack([Centers(space, centers)]).contenders(
                Box.around(space, points)
            )[0]
        )
        > 140
    )

    class CountingTerms(np.ndarray):
        def __matmul__(self, columns):
            scores = np.asarray(self) @ columns
            score_counts.append(scores.size)
            return scores

    def spy_contenders(stack, box, original_contenders=CenterStack.contenders):
        candidates, terms = original_contenders(stack, box)
        return candidates, terms.view(CountingTerms)

    monkeypatch.setattr(CenterStack, "contenders", spy_contenders)
    assert_single_block_totals(space, points, [centers])
    assert 0 < sum(score_counts) < 20 * len(points)


@pytest.mark.parametrize("scale", [2.0**-500, 2.0**-70, 1.0, 2.0**58, 2.0**200])
def test_ties_on_ring_boundary_resolve_to_lowest_cluster_id(scale):
    rng = np.random.default_rng(1)
    grid = np.indices((61, 61)).reshape(2, -1).T * scale
    coarse_centers = rng.permutation(np.indices((16, 16)).reshape(2, -1).T * 4 * scale)
    distant_centers = grid[:900] + 10_000 * scale
    center_sets = [
        np.vstack([coarse_centers, grid[::59], distant_centers]),
        coarse_centers[:40],
        coarse_centers[:1],
    ]
    assert_single_block_totals(FeatureSpace([1.0, 1.0]), grid, center_sets)


@pytest.fixture
def compared_with_all(monkeypatch):
    """Record the size of each batch that is compared with a full set of centers."""
    batch_sizes, assign = [], Centers.assign
    monkeypatch.setattr(
        Centers,
        "assign",
        lambda self, batch: batch_sizes.append(batch.n_points) or assign(self, batch),
    )
    return batch_sizes


def test_rare_category_points_are_assigned_from_candidate_centers(compared_with_all):
    rng = np.random.default_rng(2)
    space = FeatureSpace([1.0, 1.0], [[300.0]])
    points = np.column_stack([rng.random((4_000, 2)), np.ones(4_000)])
    centers = rng.random((600, 3)) * [5, 5, 0]
    assert_single_block_totals(space, points, [centers[:200], centers[200:]])
    assert sum(compared_with_all) < 40


def test_ring_pruning_applies_to_unscaled_block_with_wide_value_range(
    compared_with_all,
):
    points = np.random.default_rng(3).lognormal([6, 8, 0], 1.5, (8_000, 3))
    assert_single_block_totals(FeatureSpace([1.0] * 3), points, [points[:100]])
    assert sum(compared_with_all) < 80
