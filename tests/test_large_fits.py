"""Large tables are partitioned by region to prune candidate centers, and results match brute force."""

import numpy as np
import pytest
from pytest import approx

from farpoint import Convergence, Encoding, Features, fit_encoding, fit_kmeans, sweep_k
from farpoint.functions.geometry import FeatureSpace
from farpoint.functions.neighbourhoods import RegionPartitioner
from farpoint.functions.packing import PackedPoints, packed, read_packed_rows
from farpoint.operators.clustering import cache_training_points
from farpoint.operators.points import find_distinct_points, read_blocks

ENCODING_1D = Encoding.raw(Features(["x"]))


def make_filtered_large_scan(spark, n_rows):
    return spark.range(0, 3_000_000, 1, 4).where(f"id % 750000 < {n_rows // 4}")


def test_nearby_points_are_colocated_across_input_partitions(spark, many_partitions):
    df = make_filtered_large_scan(spark, 60_000).selectExpr(
        "if(id % 3 = 0, sin(id) * 0D, sin(id)) AS x"
    )
    with cache_training_points(df, [ENCODING_1D]) as cached:
        blocks = [
            (block.points[:].ravel(), block.weights)
            for block in read_blocks(cached.rows.toArrow().to_batches())
        ]
    values, weights = map(np.concatenate, zip(*blocks))
    assert sorted(zip(values, weights)) == list(
        zip(*np.unique(df.toPandas().x, return_counts=True))
    )
    assert (
        sum(np.ptp(block_values) * len(block_values) for block_values, _ in blocks)
        / len(values)
        < 0.25
    )


def test_region_partitioning_does_not_change_fit_results(spark):
    columns = [
        "pow(sin(id), 5) AS x",
        "id % 50 AS y",
        "string(int(log2(id % 999 + 1))) AS c",
    ]
    large_df = make_filtered_large_scan(spark, 40_000).selectExpr(*columns)
    small_df = spark.createDataFrame(large_df.toArrow())
    encoding = fit_encoding(large_df, Features(("x", "y"), ("c",)))
    expected, actual = (
        sweep_k(df, encoding, [5, 40], Convergence(3, 0)) for df in (small_df, large_df)
    )
    for k, fit in actual.items():
        assert fit.totals.sizes.tolist() == expected[k].totals.sizes.tolist()
        assert fit.totals.costs == approx(expected[k].totals.costs, rel=1e-10)
        assert fit.model.centers.vectors == approx(
            expected[k].model.centers.vectors, rel=1e-10
        )


def test_large_table_without_usable_rows_raises(spark):
    with pytest.raises(ValueError, match="no usable rows"):
        fit_kmeans(
            make_filtered_large_scan(spark, 40).selectExpr("sqrt(-1 - id) AS x"),
            ENCODING_1D,
            k=2,
        )


def test_unsplittable_points_are_distributed_evenly_across_regions():
    points = np.arange(8_000.0)[:, None]
    partitions = dict(
        RegionPartitioner(FeatureSpace([np.inf], []), np.zeros((800, 1)), 100).divide(
            points, np.arange(-4_000, 4_000)
        )
    )
    assert [len(partitions[region]) for region in range(8)] == [1_000] * 8


def test_deduplication_keeps_distinct_points_on_hash_collision():
    columns = np.array([[1, 1, 2, 3], [1, 1, 1, 1], [5, 5, 7, 7]])
    distinct_indices, inverse_indices = find_distinct_points(columns)
    assert len(distinct_indices) == 3 and columns[
        0, distinct_indices[inverse_indices]
    ].tolist() == [1, 1, 2, 3]


@pytest.mark.parametrize("n_points", [1, 2, 4, 256, 3_000])
def test_packing_round_trip_is_lossless(n_points):
    bits = np.vstack(
        [np.arange(n_points) % n_values - 2 for n_values in (1, 2, 256, 257, n_points)]
    )
    points = PackedPoints(read_packed_rows(packed(bits), bits.shape), n_points)
    indices = np.arange(n_points)[::-3]
    assert (points[:].T.view(np.int64) == bits).all() and (
        points[indices].T.view(np.int64) == bits[:, indices]
    ).all()
