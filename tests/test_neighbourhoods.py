"""Aggregating over blocks of nearby points matches dense brute-force totals with far fewer comparisons."""

import numpy as np
import pytest
from pytest import approx

from farpoint import Encoding, Features
from farpoint.functions import neighbourhoods
from farpoint.functions.geometry import PointBatch, Centers, FeatureSpace
from farpoint.operators import points as point_sets
from farpoint.operators.clustering import cache_training_points
from farpoint.operators.lloyd import AggregationSpec, cluster_totals
from farpoint.operators.points import Block, read_blocks
from tests.brute_force import nearest

MIXED_SPACE = FeatureSpace([2.0, np.inf, 0.5], [[1.5, 3.0], [], [0.75, 1.0, 40.0]])
ENCODING_2D = Encoding.raw(Features(("x", "y")))


class FakePointSet:
    """Test double for `PointSet` that runs aggregations in the test process."""

    def __init__(self, blocks):
        self.blocks = list(blocks)

    def sum_by_task(self, aggregate_fn, size):
        return aggregate_fn(iter(self.blocks))


def partition_into_blocks(space, points, weights):
    return FakePointSet(
        Block(points[indices], weights[indices])
        for indices in neighbourhoods.split_into_neighbourhoods(space, points)
    )


def assert_brute_force_totals(point_set, space, points, weights, center_sets):
    vectors = space.vectors(points)
    specs = [AggregationSpec(Centers(space, centers), False) for centers in center_sets]
    for centers, totals in zip(
        center_sets, cluster_totals(point_set, specs), strict=True
    ):
        member_weights = (
            nearest(vectors, centers)[0] == np.arange(len(centers))[:, None]
        ) * weights
        assert (
            totals.sizes.tolist()
            == totals.newcomers.tolist()
            == member_weights.sum(axis=1).tolist()
        )
        assert totals.vector_sums == approx(member_weights @ vectors, rel=1e-11, abs=0)


@pytest.mark.parametrize("scale", [2.0**-90, 1.0, 2.0**62, 2.0**200])
@pytest.mark.parametrize("offset", [0.0, 2.0**32])
def test_ties_and_duplicate_centers_resolve_to_lowest_cluster_id_at_any_scale(
    scale, offset
):
    rng = np.random.default_rng(0)
    space = FeatureSpace([1.0] * 3)
    points = (rng.integers(0, 30, (20_000, 3)) + offset) * scale
    weights = rng.integers(1, 9, 20_000) * 1.0
    center_sets = [points[:2], np.vstack([points[:40]] * 2), points[100:400]]
    assert_brute_force_totals(
        partition_into_blocks(space, points, weights),
        space,
        points,
        weights,
        center_sets,
    )


def test_totals_with_categories_constant_features_and_outliers():
    rng = np.random.default_rng(1)
    codes = [
        rng.geometric(0.7, 30_000) % (len(levels) + 1) for levels in MIXED_SPACE.levels
    ]
    points = np.column_stack([rng.lognormal(0, 2, (30_000, 3)), *codes])
    weights = np.ones(30_000)
    center_sets = [
        MIXED_SPACE.vectors(points[:90]),
        rng.random((40, MIXED_SPACE.width)) * 3,
    ]
    assert_brute_force_totals(
        partition_into_blocks(MIXED_SPACE, points, weights),
        MIXED_SPACE,
        points,
        weights,
        center_sets,
    )


@pytest.mark.parametrize(
    "space",
    [
        FeatureSpace([np.inf]),
        FeatureSpace([1e-305]),
        FeatureSpace([], [np.ones(20_000)]),
    ],
)
def test_degenerate_splits_assign_each_point_to_one_size_limited_block(space):
    blocks = list(
        neighbourhoods.split_into_neighbourhoods(space, np.arange(20_000.0)[:, None])
    )
    assert sorted(np.concatenate(blocks)) == list(range(20_000))
    assert all(0 < len(indices) <= neighbourhoods.MAX_POINTS for indices in blocks)


def test_fits_with_identical_centers_reuse_assignments(monkeypatch):
    center_counts, assign = [], Centers.assign
    monkeypatch.setattr(
        Centers,
        "assign",
        lambda self, batch: center_counts.append(self.k) or assign(self, batch),
    )
    points = np.arange(12.0).reshape(6, 2)
    specs = [
        AggregationSpec(Centers(ENCODING_2D.space, points[:k].copy()))
        for k in (2, 3, 2)
    ]
    totals = cluster_totals(FakePointSet([Block(points, np.ones(6))]), specs)
    assert [result.sizes.tolist() for result in totals] == [
        [1, 5],
        [1, 1, 4],
        [1, 5],
    ] and center_counts == [2, 3]


def test_nearest_distances_prunes_distant_candidates_and_stays_exact(monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.random((1_000, 2)) + 10
    pool = Centers(ENCODING_2D.space, rng.random((500, 2)) * 20)
    expected = pool.nearest(PointBatch(ENCODING_2D.space, points))[1]
    center_counts, assign = [], Centers.assign
    monkeypatch.setattr(
        Centers,
        "assign",
        lambda self, batch: center_counts.append(self.k) or assign(self, batch),
    )
    actual = neighbourhoods.nearest_distances(
        {pool: neighbourhoods.CenterStack([pool])}, points
    )
    assert actual[pool].tolist() == expected.tolist() and sum(center_counts) < 25


def test_few_cached_points_are_compared_with_all_centers(spark, monkeypatch):
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id % 20 * 100 + sin(id) + 1 AS x", "cos(id * 7) + 1 AS y"
    )
    with cache_training_points(df, [ENCODING_2D]) as cached:
        point_set = FakePointSet(read_blocks(cached.rows.toArrow().to_batches()))
    batch_sizes = []
    assign = Centers.assign
    points = df.toPandas().to_numpy()
    monkeypatch.setattr(
        Centers,
        "assign",
        lambda self, batch: batch_sizes.append(batch.n_points) or assign(self, batch),
    )
    assert_brute_force_totals(
        point_set,
        ENCODING_2D.space,
        points,
        np.ones(60_000),
        [points[:20], points[:100]],
    )
    assert sum(batch_sizes) < 3_000


def test_small_partition_count_is_rounded_to_multiple_of_cores(spark, monkeypatch):
    monkeypatch.setattr(point_sets, "INPUT_BYTES_PER_PARTITION", 8_000)
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 3 * cores + 1)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1")
    with cache_training_points(
        session.range(1_000 * (cores + 1)).selectExpr("id AS x", "id AS y"),
        [ENCODING_2D],
    ) as cached:
        assert cached.n_partitions == 2 * cores
