"""Find near-duplicate embeddings: assign vectors to cap filters, join on filter id and verify cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import column
from farpoint.llm.cap_filters import MAX_DIMENSIONS, CapFilters
from farpoint.llm.components import EDGE_SCHEMA, connected_components, union_sets
from farpoint.llm.texts import map_slices, lengths_to_offsets
from farpoint.llm.tiles import Tiles, find_candidate_buckets, map_tiles, slice_buckets
from farpoint.operators.joins import salted_join
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.sources.storage import checkpoint_dataframe

DEFAULT_MIN_COSINE = 0.95
DEFAULT_RECALL = 0.999
VECTORS_PER_SLICE = 4096
_ROWS_PER_PRODUCT = 256


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest component first to avoid overflow when squaring extreme values.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _assign_filters(vectors: pa.ListArray, filters: CapFilters) -> pa.ListArray:
    """Return the ids of the filters each vector passes. Vectors of different lengths never share a filter id."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows, filter_ids = [], []
    for length in np.unique(lengths).tolist():
        idx = np.flatnonzero(lengths == length)
        hit_rows, hit_ids = filters.passed(
            _normalise_rows(vectors.take(idx).flatten().to_numpy().reshape(-1, length))
        )
        rows.append(idx[hit_rows])
        filter_ids.append(hit_ids * MAX_DIMENSIONS + length - 1)
    rows = np.concatenate(rows)
    filter_ids = np.concatenate(filter_ids)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
    return pa.ListArray.from_arrays(
        offsets, filter_ids[np.argsort(rows, kind="stable")]
    )


def _build_incidence_matrix(filters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a binary row-by-filter matrix for the rows delimited by `offsets`, keeping filters shared by 2+ rows."""
    row_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, filter_indices, counts = np.unique(
        filters[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = counts[filter_indices] > 1
    matrix = np.zeros((len(offsets) - 1, np.count_nonzero(counts > 1)), np.float32)
    matrix[
        row_indices[is_shared],
        lengths_to_offsets(counts > 1)[filter_indices[is_shared]],
    ] = 1.0
    return matrix


def _find_new_edges(
    unit_vectors: np.ndarray,
    lower_filters: np.ndarray,
    sides: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a tile's pairs that reach `min_cosine`, have different `sides` and share no `lower_filters`.

    Rows in the largest lower-id filter are already compared there, so dense clusters skip most of their dot products.
    """
    is_compared = (
        lower_filters[:, lower_filters.sum(axis=0).argmax()] > 0
        if lower_filters.size
        else np.zeros(len(unit_vectors), bool)
    )
    order = np.argsort(is_compared)
    unit_vectors = unit_vectors[order]
    lower_filters = lower_filters[order]
    sides = sides[order]
    for start in range(0, np.count_nonzero(~is_compared), _ROWS_PER_PRODUCT):
        block = slice(start, start + _ROWS_PER_PRODUCT)
        is_new = (lower_filters[block] @ lower_filters[start:].T == 0) & (
            sides[block, None] != sides[start:]
        )
        a, b = np.nonzero(
            is_new & (unit_vectors[block] @ unit_vectors[start:].T >= min_cosine)
        )
        yield order[start + a[a < b]], order[start + b[a < b]]


def _verify_candidate_pairs(tiles: Tiles, min_cosine: float) -> pa.RecordBatch:
    """Return each linked row's link count within these tiles and one spanning-forest edge.

    A pair is counted only in its lowest shared filter, so the counts can be summed without materialising the pairs.
    """
    rows = tiles.rows
    (values, value_offsets), (filters, filter_offsets) = _flatten_with_offsets(
        rows["vector"]
    ), _flatten_with_offsets(rows["lower_filters"])
    copies = rows["copies"].to_numpy()
    nodes = rows["node"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left, right in zip(tiles.left, tiles.right):
        start = tiles.offsets[left]
        end = tiles.offsets[right + 1]
        unit_vectors = _normalise_rows(
            values[value_offsets[start] : value_offsets[end]].reshape(end - start, -1)
        )
        # When a slice is compared with itself, give each row its own side so that all pairs are candidates.
        sides = (
            np.arange(start, end)
            if left == right
            else np.arange(start, end) < tiles.offsets[right]
        )
        local_roots = np.arange(end - start)
        for a, b in _find_new_edges(
            unit_vectors,
            _build_incidence_matrix(filters, filter_offsets[start : end + 1]),
            sides,
            min_cosine,
        ):
            np.add.at(n_links, start + a, copies[start + b])
            np.add.at(n_links, start + b, copies[start + a])
            union_sets(local_roots, a, b)
        roots[start:end] = start + local_roots
    edges = pa.record_batch(
        {
            "member": rows["member"],
            "n_links": n_links,
            "node": nodes,
            "lower": nodes[roots],
        }
    )
    return edges.filter(pa.array(n_links > 0))


def _join_on_filters(
    distinct_df: DataFrame, filters: CapFilters, min_cosine: float, slice_vectors: int
) -> DataFrame:
    """Self-join checkpointed (`member`, `vector`, `node`, `copies`) rows by filter and run `_verify_candidate_pairs`.

    Most filters contain a single vector, and near-duplicates share dozens of filters. These singleton and redundant
    filters are pruned while the rows are still narrow, before the vectors are joined back in.
    """
    filter_ids = map_slices(
        F.col("vector"), partial(_assign_filters, filters=filters), "array<bigint>"
    )
    candidates = (
        find_candidate_buckets(
            slice_buckets(distinct_df, "member", filter_ids, slice_vectors), "member"
        )
        .join(distinct_df, "member")
        .select("*", F.inline("places"))
        .withColumn(
            "lower_filters",
            F.filter("places.bucket", lambda filter_id: filter_id < F.col("bucket")),
        )
        .drop("places")
    )
    verify = partial(_verify_candidate_pairs, min_cosine=min_cosine)
    return map_tiles(
        candidates, "member", verify, f"member bigint, n_links bigint, {EDGE_SCHEMA}"
    )


def _is_finite_nonzero_vector(vector: Column) -> Column:
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # Spark sorts NaN above infinity.
    return (
        (F.size(F.array_compact(vector)) == F.size(vector))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector."""
    return F.struct(
        F.xxhash64(vector).alias("first"), F.xxhash64(F.lit(1), vector).alias("second")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = DEFAULT_MIN_COSINE,
    recall: float = DEFAULT_RECALL,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    seed: int = DEFAULT_SEED,
    slice_vectors: int = VECTORS_PER_SLICE,
) -> DataFrame:
    """Group near-duplicate vectors into connected components, returning one row per input row.

    The columns are `vec_id`, `n_links`, `component_id` (the smallest id in the component) and `kept` (whether the row
    has that id).

    Every link has a cosine similarity of at least `min_cosine`, computed in double precision. Pairs exactly at the
    threshold are found with a probability of about `recall`, closer pairs with higher probability, and identical
    vectors always. Identical vectors are deduplicated before comparison. Filters with more than about `slice_vectors`
    vectors are split across tasks, which does not affect the result.

    Vectors that are null, empty or all zeros, contain a null or non-finite value, or have a null id are never linked,
    nor are vectors of different lengths. A duplicate row counts as another identical vector. Rows with a null id are
    kept and have a null `component_id`. Empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    df = embeddings.select(
        column(vec_id).cast("bigint").alias("vec_id"), column(vector).alias("vector")
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero_vector(F.col("vector"))
    # A single vector longer than all others cannot match anything, so exclude it when sizing the filters.
    length_counts = (
        df.filter(is_valid)
        .groupBy(F.size("vector").alias("length"))
        .count()
        .filter("count > 1")
    )
    n_vectors, dimensions = (
        value or 0
        for value in length_counts.agg(F.sum("count"), F.max("length")).first()
    )
    is_valid &= F.size("vector") <= dimensions
    filters = CapFilters.design(n_vectors, dimensions, min_cosine, recall, seed)

    grouped = (
        df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    distinct_df = checkpoint_dataframe(
        grouped.withColumn("member", F.monotonically_increasing_id())
    )
    edges = checkpoint_dataframe(
        _join_on_filters(distinct_df, filters, min_cosine, slice_vectors)
    )

    results = (
        distinct_df.select(
            "member", _hash_vector(F.col("vector")).alias("digest"), "node", "copies"
        )
        .join(
            edges.groupBy("member").agg(F.sum("n_links").alias("n_links")),
            "member",
            "left",
        )
        .join(connected_components(edges.select("node", "lower")), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) as n_links",
            "coalesce(root, node) as root",
        )
    )
    digests = checkpoint_dataframe(
        df.select(
            "vec_id", F.when(is_valid, _hash_vector(F.col("vector"))).alias("digest")
        )
    )
    component_id = F.coalesce("root", "vec_id")
    return salted_join(digests, results, "digest", F.col("vec_id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
