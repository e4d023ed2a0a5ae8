"""Caching and distributed aggregation of weighted points for iterative fitting."""

import gc
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import FeatureSpace, as_matrix
from farpoint.functions.neighbourhoods import (
    MAX_POINTS,
    RegionPartitioner,
    split_into_neighbourhoods,
)
from farpoint.functions.packing import (
    PackedPoints,
    compressed,
    decompress_matrix,
    packed,
    read_packed_rows,
)
from farpoint.session import OWNS_WORKERS_ENV_VAR, default_settings
from farpoint.sources.storage import checkpoint_dataframe
from farpoint.sources.tables import estimate_scan_bytes

# Per-task results are collected directly up to this many values in total; above that, Spark merges them first.
MAX_UNMERGED_VALUES = 4_000_000
# Target input size per partition, which is about a million compressed records.
INPUT_BYTES_PER_PARTITION = 16 * 1024 * 1024
_MAX_PARTITIONS = 100_000
# Per-task buffer size for grouping nearby points into blocks.
_GROUP_BUFFER_BYTES = 96 * 1024 * 1024
# Smaller buffers for deduplicating and splitting points before the shuffle by region.
_DEDUP_BUFFER_BYTES = 4 * 1024 * 1024
_SPLIT_BUFFER_BYTES = 64 * 1024 * 1024
# Minimum input size for shuffling by region, which costs two extra jobs but speeds up every pass.
_MIN_BYTES_FOR_REGIONS = 16 * 1024 * 1024
_MAX_POINTS_PER_REGION = 16 * MAX_POINTS
# A region holds every point within its bounds, so its blocks can be larger and still be spatially compact.
_MAX_POINTS_PER_DENSE_BLOCK = 4 * MAX_POINTS
_REGIONS_PER_PARTITION = 48
_SAMPLED_VALUES = 4_000_000
_MIN_SAMPLE_PER_REGION = 32
_COMPRESSED_BYTES_PER_PARTITION = 96 * 1024 * 1024
_BLOCK_SCHEMA = "n_points int, width int, data binary"
# Each row holds thousands of points, so a batch of Spark's default size would span a whole partition.
_SMALL_ARROW_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024)
}
_SMALL_CACHED_BATCHES = {"spark.sql.inMemoryColumnarStorage.batchSize": "8"}


class Block(NamedTuple):
    """A few thousand points with their weights (record counts) and, if they were packed, their hashes."""

    points: np.ndarray | PackedPoints
    weights: np.ndarray
    hashes: np.ndarray | None = None

    def expanded(self) -> "Block":
        """Return this block with its points unpacked into a dense matrix."""
        return self._replace(points=self.points[:])


@dataclass(frozen=True)
class PointSet:
    """Weighted points, either one per row (`point`, `weight`) or packed by `cached_points`."""

    rows: DataFrame
    n_partitions: int

    @classmethod
    def of(cls, rows: DataFrame) -> "PointSet":
        """Create a point set from a DataFrame that is read without a shuffle."""
        return cls(rows, rows.rdd.getNumPartitions())

    def sum(self, block_fn: Callable[[Block], np.ndarray], size: int) -> np.ndarray:
        """Sum `block_fn(block)`, a flat array of length `size`, over all blocks."""
        return self.sum_by_task(
            lambda blocks: sum(
                map(block_fn, map(Block.expanded, blocks)), np.zeros(size)
            ),
            size,
        )

    def sum_by_task(
        self, partition_fn: Callable[[Iterator[Block]], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum `partition_fn(blocks)`, a flat array of length `size`, over all partitions.

        Each task emits only the non-zero entries of its partial sum. With many tasks, these are first
        aggregated by position in a shuffle, so the result collected to the driver stays bounded.
        """

        def compute_partial_sum(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = partition_fn(read_blocks(batches))
            positions = np.flatnonzero(partial_sum).astype(np.int32)
            yield pa.record_batch(
                {"positions": [positions], "values": [partial_sum[positions]]}
            )

        sums_df = self.rows.mapInArrow(
            compute_partial_sum, "positions array<int>, values array<double>"
        )
        if self.n_partitions * size > MAX_UNMERGED_VALUES:
            sums_df = (
                sums_df.select(
                    F.inline(F.arrays_zip("positions", "values")).alias(
                        "position", "value"
                    )
                )
                .groupBy("position")
                .agg(F.array(F.sum("value")).alias("values"))
                .select(F.array("position").alias("positions"), "values")
            )
        positions, values = (
            arrays.combine_chunks().flatten().to_numpy()
            for arrays in sums_df.toArrow().columns
        )
        return np.bincount(positions, values, size).astype(float)


@contextmanager
def cached_points(
    records: DataFrame, point: Column, space: FeatureSpace
) -> Iterator[PointSet]:
    """Cache the records' distinct points and their weights for the duration of the `with` block.

    Duplicate records are reduced to a few rows per task before the shuffle, so they neither
    skew a partition nor add work to later passes. The points are then packed into blocks, which
    use a sixth of the memory and are passed to Python without row-by-row conversion.
    Each block holds points that are close in `space`, so a pass compares it with only a few centers.
    The blocks are checkpointed, so losing an executor only requires rereading its partitions.
    The shuffle partition count scales with the scan size, so a larger table gets more tasks, not larger ones.
    """
    build_blocks = (
        _blocks_by_region
        if estimate_scan_bytes(records) >= _MIN_BYTES_FOR_REGIONS
        else _blocks_by_hash
    )
    with default_settings(records.sparkSession, _SMALL_ARROW_BATCHES):
        with default_settings(records.sparkSession, _SMALL_CACHED_BATCHES):
            blocks_df = build_blocks(records.select(point.alias("point")), space)
            points = PointSet.of(blocks_df)
            blocks_df.persist()
        try:
            yield points
        finally:
            blocks_df.unpersist()


def _blocks_by_hash(records: DataFrame, space: FeatureSpace) -> DataFrame:
    """Hash-partition the distinct points and pack nearby points into blocks within each partition."""
    hashed_df = (
        records.groupBy("point")
        .agg(F.count("*").alias("weight"))
        .withColumn("hash", F.xxhash64("point"))
    )
    blocks_df = hashed_df.mapInArrow(
        lambda batches: _pack_blocks(space, _coalesce_chunks(map(as_columns, batches))),
        _BLOCK_SCHEMA,
    )
    spark = records.sparkSession
    n_partitions = _choose_shuffle_partitions(records)
    with default_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                n_partitions
            )
        },
    ):
        return checkpoint_dataframe(blocks_df)


def _blocks_by_region(records: DataFrame, space: FeatureSpace) -> DataFrame:
    """Partition the points by region and pack them into blocks, which get more compact as the table grows.

    Region boundaries come from a bounded sample. They affect only partitioning, never cluster assignment.
    """
    hashed_df = records.withColumns({"weight": F.lit(1), "hash": F.xxhash64("point")})
    deduped_df = hashed_df.mapInArrow(_deduplicate_batches, _BLOCK_SCHEMA).persist()
    try:
        n_points, width, n_bytes = deduped_df.agg(
            F.sum("n_points"), F.max("width"), F.sum(F.length("data"))
        ).first()
        if not n_points:
            return checkpoint_dataframe(deduped_df)
        n_cores = records.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            n_cores * math.ceil(n_bytes / _COMPRESSED_BYTES_PER_PARTITION / n_cores),
            _MAX_PARTITIONS,
        )
        region_size = min(
            max(n_points // (n_partitions * _REGIONS_PER_PARTITION), MAX_POINTS),
            _MAX_POINTS_PER_REGION,
        )

        step = math.ceil(n_points * (width + 2) / _SAMPLED_VALUES)
        sample_batches = (
            deduped_df.mapInArrow(partial(_sample_every_nth, step), _BLOCK_SCHEMA)
            .toArrow()
            .to_batches()
        )
        sample = as_block(np.hstack([*_decompress_batches(sample_batches)])).points
        regions = RegionPartitioner(
            space, sample, max(region_size // step, _MIN_SAMPLE_PER_REGION)
        )
        return checkpoint_dataframe(
            deduped_df.mapInArrow(
                partial(_split_by_region, regions), f"{_BLOCK_SCHEMA}, region int"
            )
            .repartitionById(n_partitions, "region")
            .sortWithinPartitions("region")
            .mapInArrow(partial(_pack_regions, space), _BLOCK_SCHEMA)
        )
    finally:
        deduped_df.unpersist()


def _choose_shuffle_partitions(records: DataFrame) -> int:
    """Choose a partition count, rounding small ones up to full task waves, as one extra task can double a pass's time."""
    spark = records.sparkSession
    n_bytes = estimate_scan_bytes(records)
    n_cores = spark.sparkContext.defaultParallelism
    n_configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_splits = min(n_bytes // INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    n_rounded = n_cores * math.ceil(max(n_splits, 1) / n_cores)
    return max(n_splits, min(n_rounded, n_configured)) if n_bytes else n_configured


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for columns in _coalesce_chunks(map(as_columns, batches), _DEDUP_BUFFER_BYTES):
        yield _to_record_batch([_merged(columns)])


def _sample_every_nth(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start = 0
    for columns in _decompress_batches(batches):
        if start < columns.shape[1]:
            yield _to_record_batch([columns[:, start::step]])
        start = (start - columns.shape[1]) % step


def _split_by_region(
    regions: RegionPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns in _coalesce_chunks(_decompress_batches(batches), _SPLIT_BUFFER_BYTES):
        region_ids, indices_by_region = zip(
            *regions.divide(as_block(columns).points, columns[-1])
        )
        batch = _to_record_batch(
            columns.take(indices, axis=1) for indices in indices_by_region
        )
        yield batch.append_column("region", pa.array(region_ids, pa.int32()))


def _pack_regions(
    space: FeatureSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["region"].to_pylist(), _decompress_batches([batch]))
    )
    for _, region_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        deduped_chunks = map(
            _merged, _coalesce_chunks(columns for _, columns in region_chunks)
        )
        yield from _pack_blocks(space, deduped_chunks, _MAX_POINTS_PER_DENSE_BLOCK)


def _pack_blocks(
    space: FeatureSpace, chunks: Iterable[np.ndarray], max_points: int = MAX_POINTS
) -> Iterator[pa.RecordBatch]:
    """Pack nearby points into blocks, yielding one row per block."""
    for columns in chunks:
        for indices in split_into_neighbourhoods(
            space, as_block(columns).points, max_points
        ):
            yield _to_record_batch([columns.take(indices, axis=1)], packed)


def _to_record_batch(
    chunks: Iterable[np.ndarray], encode: Callable = compressed
) -> pa.RecordBatch:
    n_points, widths, data = zip(
        *((columns.shape[1], len(columns) - 2, encode(columns)) for columns in chunks)
    )
    return pa.record_batch(
        {"n_points": np.int32(n_points), "width": np.int32(widths), "data": list(data)}
    )


def _iter_buffers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Buffer, tuple[int, int]]]:
    for batch in batches:
        for n_points, width, data in zip(
            batch["n_points"].to_pylist(), batch["width"].to_pylist(), batch["data"]
        ):
            yield data.as_buffer(), (width + 2, n_points)


def _decompress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (decompress_matrix(data, shape) for data, shape in _iter_buffers(batches))


def as_columns(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch to an int64 matrix of raw bits, with one row per feature, then `weight` and `hash` rows."""
    points = as_matrix(batch["point"])
    columns = np.empty((points.shape[1] + 2, len(points)))
    columns[:-2], columns[-2] = points.T, batch["weight"].to_numpy()
    # Normalize -0.0 to 0.0 so that equal points have identical bit patterns.
    columns[:-2] += 0.0
    columns.view(np.int64)[-1] = batch["hash"].to_numpy()
    return columns.view(np.int64)


def as_block(columns: np.ndarray) -> Block:
    """Return a `Block` view of a matrix in the `as_columns` layout."""
    return Block(
        columns[:-2].view(float).T, columns[-2].view(float), columns[-1].view(np.uint64)
    )


def _coalesce_chunks(
    chunks: Iterable[np.ndarray], max_bytes: int = _GROUP_BUFFER_BYTES
) -> Iterator[np.ndarray]:
    """Concatenate consecutive chunks of points into matrices of about `max_bytes` each."""
    buffer, n_bytes = [], 0
    for columns in chunks:
        buffer.append(columns)
        n_bytes += columns.nbytes
        if n_bytes >= max_bytes:
            combined = np.hstack(buffer)
            buffer = []
            n_bytes = 0
            yield combined
    if buffer:
        combined, buffer = np.hstack(buffer), []
        yield combined


def find_distinct_points(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct points' indices and the inverse indices, as in `np.unique`. Hashes are only a sort key."""
    order = np.argsort(columns[-1])
    is_first = np.arange(len(order)) == 0
    for values in columns[:-2]:
        ordered = values.take(order, mode="clip")
        is_first[1:] |= ordered[1:] != ordered[:-1]
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = is_first.cumsum() - 1
    return order[is_first], inverse_indices


def _merged(columns: np.ndarray) -> np.ndarray:
    """Deduplicate points, summing the weights of duplicates."""
    distinct_indices, inverse_indices = find_distinct_points(columns)
    distinct = columns.take(distinct_indices, axis=1, mode="clip")
    as_block(distinct).weights[:] = np.bincount(
        inverse_indices, as_block(columns).weights
    )
    return distinct


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Decode the rows of a `PointSet` into blocks within a task."""
    # A Python worker runs a full garbage collection after every task, which can outlast a short task.
    # Freezing once excludes its imported objects from that. Other applications' workers are left unchanged.
    if os.environ.get(OWNS_WORKERS_ENV_VAR) and gc.get_freeze_count() == 0:
        gc.freeze()
    for batch in batches:
        if "point" in batch.schema.names:
            yield Block(
                as_matrix(batch["point"]), batch["weight"].to_numpy().astype(float)
            )
            continue
        for data, shape in _iter_buffers([batch]):
            rows = read_packed_rows(data, shape)
            weights, hashes = PackedPoints(rows[-2:], shape[1])[:].T
            yield Block(
                PackedPoints(rows[:-2], shape[1]), weights, hashes.view(np.uint64)
            )
