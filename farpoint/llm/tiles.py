"""All-pairs comparison within buckets, using tiles of bounded size.

An oversized bucket is hash-partitioned into slices, and each pair of slices is a tile that any task can process. Each pair of
bucket members is compared in exactly one tile, so no bucket is truncated and a task holds at most two of its slices at once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.columns import uniform
from farpoint.operators.joins import sized_join
from farpoint.sources.storage import checkpoint_dataframe

_TILE_KEY_COLUMNS = ("bucket", "low_slice", "high_slice")
_SAMPLED_PER_SLICE = 128


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. Slice `i` is `rows[offsets[i]:offsets[i + 1]]`; tile `t` pairs slices `left[t]` and `right[t]`."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    left: np.ndarray
    right: np.ndarray


def slice_buckets(
    df: DataFrame, member_col: str, buckets: Column, rows_per_slice: int
) -> DataFrame:
    """Explode a materialised DataFrame on `buckets`, adding the `bucket`, its `n_slices` and the row's assigned `slice`.

    Slices hold at most about `rows_per_slice` rows. The slice count is estimated from a hash-based sample of members,
    which avoids shuffling all buckets and only affects how the work is partitioned.
    """

    def explode_buckets(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("bucket", buckets).withColumn(
            "bucket", F.explode("bucket")
        )

    samples_per_slice = min(rows_per_slice, _SAMPLED_PER_SLICE)
    sample_df = explode_buckets(
        df.filter(
            uniform(F.lit("crowds"), F.col(member_col))
            < samples_per_slice / rows_per_slice
        )
    )
    slice_counts_df = sample_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / samples_per_slice).alias("n_slices")
    )
    joined_df = sized_join(
        explode_buckets(df),
        checkpoint_dataframe(slice_counts_df.filter("n_slices > 1")),
        "bucket",
        F.col(member_col),
        "left",
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    return joined_df.withColumns(
        {"n_slices": n_slices, "slice": F.pmod(F.xxhash64(member_col), n_slices)}
    )


def find_candidate_buckets(sliced_df: DataFrame, member_col: str) -> DataFrame:
    """For each member that shares a bucket, return `places`: one (`bucket`, `n_slices`, `slice`) struct per bucket.

    Singleton buckets are dropped, and single-slice buckets with identical members are deduplicated to the lowest bucket key.
    Any two members that shared a bucket still share at least one.
    """
    slice_window = Window.partitionBy("bucket", "slice")
    is_split = F.col("n_slices") > 1
    bucket_signature = F.when(is_split, F.col("bucket")).otherwise(
        F.bit_xor(F.xxhash64(member_col)).over(slice_window)
    )
    memberships_df = sliced_df.select(
        member_col,
        F.struct("bucket", "n_slices", "slice").alias("place"),
        bucket_signature.alias("company"),
        (is_split | (F.count("*").over(slice_window) > 1)).alias("shared"),
    )
    by_signature = (
        memberships_df.filter("shared")
        .repartition(member_col)
        .groupBy(member_col, "company")
    )
    return (
        by_signature.agg(F.min("place").alias("place"))
        .groupBy(member_col)
        .agg(F.collect_list("place").alias("places"))
    )


def _run_start_mask(rows: pa.RecordBatch, key_cols: tuple[str, ...]) -> np.ndarray:
    keys = np.stack([rows[col_name].to_numpy() for col_name in key_cols])
    return np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])


def _as_tiles(rows: pa.RecordBatch) -> Tiles:
    slice_starts = np.flatnonzero(_run_start_mask(rows, (*_TILE_KEY_COLUMNS, "slice")))
    self_paired = np.flatnonzero(
        rows["low_slice"].to_numpy()[slice_starts]
        == rows["high_slice"].to_numpy()[slice_starts]
    )
    right_slices = np.flatnonzero(
        ~_run_start_mask(rows, _TILE_KEY_COLUMNS)[slice_starts]
    )
    return Tiles(
        rows,
        np.append(slice_starts, len(rows)),
        np.r_[self_paired, right_slices - 1],
        np.r_[self_paired, right_slices],
    )


def map_tiles(
    sliced_df: DataFrame,
    member_col: str,
    compare: Callable[[Tiles], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compare` to the tiles from `slice_buckets`, batching small tiles and sorting each slice by `member_col`."""

    def compare_complete_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*buffer, batch])
            last_tile_start = np.flatnonzero(_run_start_mask(rows, _TILE_KEY_COLUMNS))[
                -1
            ]
            if last_tile_start:
                yield compare(_as_tiles(rows[:last_tile_start]))
            buffer = [rows[last_tile_start:]]
        for rows in buffer:
            yield compare(_as_tiles(rows))

    replicated_df = sliced_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    slice_pair_cols = {
        "low_slice": F.least("slice", "partner"),
        "high_slice": F.greatest("slice", "partner"),
    }
    tiled_df = replicated_df.withColumns(slice_pair_cols).drop("partner", "n_slices")
    sorted_df = tiled_df.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "slice", member_col
    )
    return sorted_df.mapInArrow(compare_complete_tiles, schema)
