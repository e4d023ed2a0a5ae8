"""Nearest-center column expressions.

These are Arrow UDFs because comparing a row with hundreds of centers is a matrix product, which
built-in array functions would interpret element by element. They are marked non-deterministic only
to prevent the optimizer from re-evaluating them inside a filter on their result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.functions.geometry import (
    PointBatch,
    Centers,
    as_list_array,
    as_matrix,
    build_point_batches,
)


def _build_result_struct(
    cluster: np.ndarray, sq_dist: np.ndarray, **extra_fields: np.ndarray
) -> pa.StructArray:
    fields = {"cluster": cluster.astype(np.int32), "sq_dist": sq_dist, **extra_fields}
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], names=list(fields)
    )


def nearest_center(point: Column, centers: Centers) -> Column:
    """Return `struct(cluster, sq_dist)` for the nearest center, breaking ties by lowest cluster id."""

    @F.arrow_udf("struct<cluster: int, sq_dist: double>")
    def nearest(points: pa.Array) -> pa.Array:
        return _build_result_struct(
            *centers.nearest(PointBatch(centers.space, as_matrix(points)))
        )

    return nearest.asNondeterministic()(point)


def nearest_center_with_tail(point: Column, centers: Centers, rank: int) -> Column:
    """Return `struct(cluster, sq_dist, in_tail)`, so the largest distances can be computed and counted in one pass.

    `in_tail` is false once the task has seen `rank` larger distances. It is therefore true for every
    row at or above the table's `rank`-th largest distance, and for few other distances.
    """

    @F.arrow_udf("struct<cluster: int, sq_dist: double, in_tail: boolean>")
    def nearest_with_tail(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        top_sq_dists = np.empty(0)
        for points in batches:
            cluster, sq_dist = centers.nearest(
                PointBatch(centers.space, as_matrix(points))
            )
            top_sq_dists = np.concatenate([top_sq_dists, sq_dist])
            if len(top_sq_dists) > rank:
                top_sq_dists = np.partition(top_sq_dists, -rank)[-rank:]
            yield _build_result_struct(
                cluster, sq_dist, in_tail=sq_dist >= top_sq_dists.min()
            )

    return nearest_with_tail.asNondeterministic()(point)


def nearest_center_per_set(point: Column, center_sets: Sequence[Centers]) -> Column:
    """Return an array with one `struct(cluster, sq_dist)` per center set, sending each point to Python only once."""

    @F.arrow_udf("array<struct<cluster: int, sq_dist: double>>")
    def nearest_per_set(points: pa.Array) -> pa.Array:
        batches = build_point_batches(center_sets, as_matrix(points))
        clusters, sq_dists = zip(
            *(centers.nearest(batch) for centers, batch in zip(center_sets, batches))
        )
        assignments = _build_result_struct(
            np.column_stack(clusters).ravel(), np.column_stack(sq_dists).ravel()
        )
        return as_list_array(assignments, len(center_sets))

    return nearest_per_set.asNondeterministic()(point)
