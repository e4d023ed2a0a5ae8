"""Distributed connected components over an edge list, without collecting a component on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators.joins import salted_join
from farpoint.sources.storage import checkpoint_dataframe

EDGE_SCHEMA = "node bigint, lower bigint"
_EDGES_PER_CONTRACTION = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. `roots` maps every index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch.column(side).to_numpy() for side in (0, 1) for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(node_indices, 2))
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "lower": nodes[roots[is_leaf]]})


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract the edges within each partition into stars, each centred on its smallest node."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_CONTRACTION:
                yield _build_star_edges(buffer)
                buffer = []
        if buffer:
            yield _build_star_edges(buffer)

    return checkpoint_dataframe(edges.distinct().mapInArrow(contract, EDGE_SCHEMA))


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    """Link each node to its grandparent and move other edges to the endpoints' parents (smallest neighbours)."""
    parents = checkpoint_dataframe(
        edges.groupBy("node").agg(F.min("lower").alias("parent"))
    )
    with_lower_parent = salted_join(
        edges, parents.toDF("lower", "above"), "lower", F.col("node"), "left"
    )
    with_both_parents = salted_join(
        checkpoint_dataframe(with_lower_parent), parents, "node", F.col("lower")
    )
    source = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_both_parents.select(
        source.alias("node"), F.coalesce("above", "lower").alias("lower")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, lower, 0, 1) as (id, leaf, center)"
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("leaf") + F.max("center")).alias("n_roles")
    )
    return role_counts.filter("n_roles > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `edges` must have two non-null bigint columns. Order, duplicate edges and self-loops do not affect the result.
    The edge count never grows between iterations, and each iteration roughly halves the longest path.
    """
    edges = _contract_partitions(edges)
    while not _is_star_forest(edges):
        edges = _contract_partitions(_relink_to_parents(edges))
    return edges.toDF("node", "root")
