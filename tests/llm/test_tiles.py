"""Test that splitting buckets into tiles preserves all candidate pairs and bounds task size."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from farpoint.llm.tiles import find_candidate_buckets, map_tiles, slice_buckets


def test_skewed_bucket_splits_into_bounded_tiles_covering_each_pair_once(spark):
    def count_pairs(tiles) -> pa.RecordBatch:
        n_left = np.diff(tiles.offsets)[tiles.left]
        n_right = np.diff(tiles.offsets)[tiles.right]
        pair_counts = np.where(
            tiles.left == tiles.right, n_left * (n_left - 1) // 2, n_left * n_right
        )
        return pa.record_batch(
            {"pairs": pair_counts, "rows": np.maximum(n_left, n_right)}
        )

    # Simulate skew: one bucket holds a third of the rows, and all other buckets hold two rows each.
    sliced_df = slice_buckets(
        spark.range(60_000), "id", F.expr("array(if(id % 3 = 0, -1, id div 3))"), 2_000
    )
    tile_stats_df = map_tiles(sliced_df, "id", count_pairs, "pairs bigint, rows bigint")
    n_pairs, max_slice_rows = tile_stats_df.agg(F.sum("pairs"), F.max("rows")).first()
    assert n_pairs == 20_000 * 19_999 // 2 + 20_000 and max_slice_rows < 1.2 * 2_000


def test_drops_singleton_and_duplicate_buckets_without_losing_pairs(table):
    members = {
        10: {1},
        11: {1, 2},
        12: {1, 2},
        13: {1, 2, 3},
        14: {1, 2, 3},
        15: {9},
        16: set(range(3, 9)),
    }
    rows = [
        (row_id, [bucket for bucket in members if row_id in members[bucket]])
        for row_id in range(10)
    ]
    sliced_df = slice_buckets(
        table("id bigint, buckets array<bigint>", rows), "id", F.col("buckets"), 3
    )
    buckets_by_id = {
        row.id: {assignment.bucket for assignment in row.places}
        for row in find_candidate_buckets(sliced_df, "id").collect()
    }
    assert set().union(*buckets_by_id.values()) == {11, 13, 16}
    assert all(
        buckets_by_id[a] & buckets_by_id[b]
        for bucket in members.values()
        for a, b in combinations(bucket, 2)
    )
