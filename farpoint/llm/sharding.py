"""Size-balanced sharding using range partitioning with sampled split points.

Each record gets a hash key that keeps its group contiguous and spreads groups across the key space. Keys are sampled
with probability proportional to record size, and the sample's quantiles split the key space into many small ranges. Range
sizes are computed exactly, oversized ranges are split using a new sample, and consecutive ranges are packed into shards.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.columns import column, uniform, unique_column_name
from farpoint.llm.texts import lengths_to_offsets
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.sources.storage import checkpoint_dataframe

RECORD_OVERHEAD_BYTES = 16
MAX_SHARDS = 30_000
_MAX_PLANNED_RANGES = 250_000
_RANGES_PER_SHARD = 64
_RANGE_BYTES = 512 * 1024 * 1024
_SAMPLES_PER_RANGE = 16
_OVERSIZE_FACTOR = 2.0
# The low bits of a key distinguish records within a group.
_MEMBER_BITS = 22


@dataclass(frozen=True)
class KeyRanges:
    """Statistics for each non-empty key range, in key order: min key, max key, size in bytes and record count."""

    low: np.ndarray
    high: np.ndarray
    n_bytes: np.ndarray
    n_records: np.ndarray


def stored_size(text: Column) -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus a fixed per-record overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


def _lookup_by_range(
    key: Column, split_points: np.ndarray, values: np.ndarray
) -> Column:
    """Map each key in the range starting at `split_points[i]` to `values[i]`."""

    @F.arrow_udf("bigint")
    def lookup_values(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(split_points, keys.to_numpy(), "right") - 1],
            pa.int64(),
        )

    return lookup_values(key)


def _compute_range_stats(
    key_stats_df: DataFrame, split_points: np.ndarray
) -> KeyRanges:
    grouped = key_stats_df.groupBy(
        _lookup_by_range(F.col("key"), split_points, split_points).alias("range")
    )
    stats = (
        grouped.agg(F.min("key"), F.max("key"), F.sum("size"), F.sum("n_records"))
        .toArrow()
        .sort_by("range")
    )
    return KeyRanges(*(values.to_numpy() for values in stats.columns[1:]))


def _split_oversized_ranges(
    key_stats_df: DataFrame,
    ranges: KeyRanges,
    oversized: np.ndarray,
    target_bytes: float,
    seed: int,
) -> np.ndarray:
    """Return split points about `target_bytes` apart in oversized ranges. A group is split only if alone in its range."""
    stride = target_bytes / _SAMPLES_PER_RANGE
    sample = key_stats_df.filter(
        uniform(F.lit(seed), F.col("key")) * stride < F.col("size")
    ).toArrow()
    keys = sample["key"].to_numpy()
    weights = np.maximum(sample["size"].to_numpy(), stride)
    range_ids = np.searchsorted(ranges.low, keys, "right") - 1
    keys = keys[oversized[range_ids]]
    weights = weights[oversized[range_ids]]
    range_ids = range_ids[oversized[range_ids]]

    is_single_group = ranges.low >> _MEMBER_BITS == ranges.high >> _MEMBER_BITS
    bin_widths = np.where(is_single_group[range_ids], 1, 1 << _MEMBER_BITS)
    bin_starts, first_idx, bin_ids = np.unique(
        keys // bin_widths * bin_widths, return_index=True, return_inverse=True
    )
    bin_bytes = np.bincount(bin_ids, weights)
    at_quantile = (
        np.diff((np.cumsum(bin_bytes) - bin_bytes) // target_bytes, prepend=0) > 0
    )
    is_large = bin_bytes >= target_bytes
    return np.concatenate(
        [
            bin_starts[at_quantile | is_large],
            (bin_starts + bin_widths[first_idx])[is_large],
        ]
    )


def find_ranges(key_stats_df: DataFrame, n_shards: int) -> KeyRanges:
    """Split materialised (`key`, `size`, `n_records`) rows into ranges that are much smaller than a shard or hold one key."""
    ranges = _compute_range_stats(key_stats_df, np.zeros(1, np.int64))
    total_bytes = int(ranges.n_bytes.sum())
    target_bytes = total_bytes / min(
        max(n_shards * _RANGES_PER_SHARD, math.ceil(total_bytes / _RANGE_BYTES)),
        _MAX_PLANNED_RANGES,
    )
    seeds = count()
    while (
        oversized := (ranges.n_bytes > _OVERSIZE_FACTOR * target_bytes)
        & (ranges.low < ranges.high)
    ).any():
        ranges = _compute_range_stats(
            key_stats_df,
            np.union1d(
                ranges.low,
                _split_oversized_ranges(
                    key_stats_df, ranges, oversized, target_bytes, next(seeds)
                ),
            ),
        )
    return ranges


def pack_ranges(n_bytes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each range's shard id. Each shard targets an equal share of the remaining bytes and is non-empty if possible."""
    offsets = lengths_to_offsets(n_bytes)
    shard_ids = np.zeros(len(n_bytes), np.int64)
    start = 0
    midpoints = offsets[:-1] + n_bytes / 2
    for shard_id in range(min(n_shards, len(n_bytes))):
        remaining_shards = n_shards - shard_id
        ideal_stop = np.searchsorted(
            midpoints,
            offsets[start] + (offsets[-1] - offsets[start]) / remaining_shards,
            "right",
        )
        stop = max(start + 1, min(ideal_stop, len(n_bytes) - remaining_shards + 1))
        shard_ids[start:stop], start = shard_id, stop
    return shard_ids


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: str = "text",
    record_id: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `shard`, from 0 to `n_shards` - 1, and `slot`, a contiguous zero-based row index within each shard.

    Total `size` varies between shards by a few percent, or by the largest record if that is greater. Records with the same
    `group` are contiguous, and share a shard unless they exceed about 3% of its size. The result depends on the rows
    and the seed, not on row order or partitioning. Each task sorts at most one small range at a time.

    Null groups and ids are treated as ordinary values; a size that is null or below 1 counts as 1. Rows with the same group
    and id get consecutive slots in one shard. With fewer records than shards, trailing shards are empty. Empty input
    gives empty output. `df` is read twice and should be a scan or a checkpoint.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}")
    group_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column(group)), _MEMBER_BITS + 2
    )
    member_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column(record_id)), 64 - _MEMBER_BITS
    )
    key = F.shiftleft(group_bits, _MEMBER_BITS) + member_bits
    agg_exprs = F.sum(F.greatest(size.cast("bigint"), F.lit(1))).alias("size"), F.count(
        "*"
    ).alias("n_records")
    ranges = find_ranges(
        checkpoint_dataframe(df.groupBy(key.alias("key")).agg(*agg_exprs)), n_shards
    )

    shard_ids = pack_ranges(ranges.n_bytes, n_shards)
    record_offsets = lengths_to_offsets(ranges.n_records)[:-1]
    first_slots = record_offsets - record_offsets[np.searchsorted(shard_ids, shard_ids)]
    sort_col = unique_column_name(df, "sort_key")
    range_col = unique_column_name(df, "origin")
    # Encode each range's first slot and shard id in one integer, which also uniquely identifies the range.
    range_key = _lookup_by_range(
        F.col(sort_col), ranges.low, first_slots * n_shards + shard_ids
    )
    row_idx = (
        F.row_number().over(
            Window.partitionBy(range_col).orderBy(sort_col, column(record_id))
        )
        - 1
    )
    shard_cols = {
        "shard": (F.col(range_col) % n_shards).cast("int"),
        "slot": F.expr(f"{range_col} div {n_shards}") + row_idx,
    }
    return (
        df.withColumn(sort_col, key)
        .withColumn(range_col, range_key)
        .withColumns(shard_cols)
        .drop(sort_col, range_col)
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, records_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory as `shard=<n>/part=<m>` partitions sorted by slot."""
    part_col = unique_column_name(sharded_df, "part")
    partitioned_df = sharded_df.withColumn(
        part_col, F.expr(f"slot div {int(records_per_file)}")
    ).repartition("shard", part_col)
    partitioned_df.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(output_dir)
