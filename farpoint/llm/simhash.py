"""Near-duplicate text detection using SimHash fingerprints and a self-join of binary tries.

Two tries are traversed together from their roots. A node pair is pruned as soon as its prefixes exceed the maximum
Hamming distance, and the remaining leaf pairs become edges in the near-duplicate graph.

To distribute the traversal, the 64 bits are split into `max_distance + 2` blocks. Matching fingerprints are identical in
at least two blocks, so building one small trie per pair of blocks and their values finds every edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import column
from farpoint.llm.components import EDGE_SCHEMA, connected_components, union_sets
from farpoint.llm.document_keys import document_key, filter_by_keys
from farpoint.llm.texts import map_slices
from farpoint.llm.tiles import Tiles, map_tiles, slice_buckets
from farpoint.operators.joins import salted_join
from farpoint.sources.storage import checkpoint_dataframe

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TRIE_LEAVES = 50_000
_HASH_SEED = 42
_SHARED_BLOCKS = 2
_ROWS_PER_STEP = 1 << 16


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _ROWS_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _ROWS_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a bigint, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle; null or blank text gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_slices(
        F.coalesce(text, F.lit("")).cast("binary"), compute_fingerprints, "bigint"
    )


class PatriciaTries:
    """Path-compressed binary tries, one per sorted run of distinct keys.

    Given `n` keys, key `i` is leaf `i`, and node `n + i` is the branch point between keys `i` and `i + 1`.
    """

    def __init__(self, keys: np.ndarray, run_starts: np.ndarray):
        n = len(keys)
        suffix_masks = keys[:-1] ^ keys[1:]
        suffix_masks[run_starts[1:] - 1] = 0
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> np.uint64(shift)
        self.path = np.concatenate([keys, keys[:-1]])
        self.undecided = np.concatenate([np.zeros(n, np.uint64), suffix_masks])
        self.low, self.high = np.zeros((2, 2 * n - 1), np.int64)

        # Merge subtrees bottom-up. The first and last leaves of a subtree point to its root and to each other.
        subtree_root = np.arange(n)
        other_end = np.arange(n)
        for level_mask in np.unique(suffix_masks[suffix_masks > 0]):
            splits = np.flatnonzero(suffix_masks == level_mask)
            self.low[n + splits], self.high[n + splits] = (
                subtree_root[splits],
                subtree_root[splits + 1],
            )
            first = other_end[splits]
            last = other_end[splits + 1]
            other_end[first], other_end[last] = last, first
            subtree_root[first] = subtree_root[last] = n + splits
        self.roots = subtree_root[run_starts]

    def close_leaves(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all leaf pairs under `left[i]` and `right[i]` within Hamming distance `max_distance`."""
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            mask_a = self.undecided[a]
            mask_b = self.undecided[b]
            suffix_mask = mask_a | mask_b
            within_distance = (
                np.bitwise_count((self.path[a] ^ self.path[b]) & ~suffix_mask)
                <= max_distance
            )
            is_match = within_distance & (suffix_mask == 0) & (a != b)
            yield a[is_match], b[is_match]

            # A node paired with itself expands to three child pairs. Otherwise, expand the node closer to the root.
            expandable = within_distance & (suffix_mask > 0)
            self_paired = a[expandable & (a == b)]
            cross_pairs = np.flatnonzero(expandable & (a != b))
            shallower = np.where(
                mask_a[cross_pairs] >= mask_b[cross_pairs],
                a[cross_pairs],
                b[cross_pairs],
            )
            deeper = a[cross_pairs] + b[cross_pairs] - shallower
            a = np.concatenate(
                [
                    self.low[self_paired],
                    self.low[self_paired],
                    self.high[self_paired],
                    self.low[shallower],
                    self.high[shallower],
                ]
            )
            b = np.concatenate(
                [
                    self.low[self_paired],
                    self.high[self_paired],
                    self.high[self_paired],
                    deeper,
                    deeper,
                ]
            )
            for start in range(0, len(a), _ROWS_PER_STEP):
                stack.append(
                    (
                        a[start : start + _ROWS_PER_STEP],
                        b[start : start + _ROWS_PER_STEP],
                    )
                )


def _find_spanning_edges(tiles: Tiles, max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per row, preserving the connected components of all matching pairs in `tiles`."""
    tries = PatriciaTries(
        tiles.rows["fingerprint"].to_numpy().view(np.uint64), tiles.offsets[:-1]
    )
    roots = np.arange(len(tiles.rows))
    for left, right in tries.close_leaves(
        tries.roots[tiles.left], tries.roots[tiles.right], max_distance
    ):
        union_sets(roots, left, right)
    nodes = tiles.rows["node"].to_numpy()
    has_edge = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[has_edge], "lower": nodes[roots[has_edge]]})


def _trie_buckets(max_distance: int) -> Column:
    """Return the bucket key of each trie containing a `fingerprint`. A hash collision harmlessly merges two tries."""
    n_blocks = max_distance + _SHARED_BLOCKS
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, _SHARED_BLOCKS)], np.uint64
    ).view(np.int64)
    return F.expr(
        f"array({', '.join(f'xxhash64({mask}L, fingerprint & {mask}L)' for mask in masks)})"
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    trie_leaves: int = TRIE_LEAVES,
) -> DataFrame:
    """Add `component_id`, the lowest id in each near-duplicate component, to materialised (`doc_id`, `fingerprint`) rows.

    Fingerprints are deduplicated before the join. Tries over `trie_leaves` leaves are split without affecting the result.
    """
    if not 0 <= max_distance <= 30:
        raise ValueError("max_distance must be between 0 and 30 bits")
    with_id_df = fingerprints_df.filter("doc_id is not null")
    distinct_df = checkpoint_dataframe(
        with_id_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    sliced_df = slice_buckets(
        distinct_df, "fingerprint", _trie_buckets(max_distance), trie_leaves
    )
    edges_df = map_tiles(
        sliced_df,
        "fingerprint",
        partial(_find_spanning_edges, max_distance=max_distance),
        EDGE_SCHEMA,
    )
    labels_df = distinct_df.join(connected_components(edges_df), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return salted_join(
        fingerprints_df, labels_df, "fingerprint", F.col("doc_id"), "left"
    ).select(*fingerprints_df.columns, "component_id")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint` and `component_id` for each input row.

    All fingerprints within Hamming distance `max_distance` are matched. Texts are not truncated; null and blank texts
    get fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with a null id adds no
    edges: it gets the component of an identical fingerprint, or null if there is none. Empty input gives empty output.
    """
    key = document_key(doc_id, text)
    simhash = fingerprint(column(text), shingle_words)
    fingerprints_df = documents.select(
        key.alias("key"), simhash.alias("fingerprint")
    ).select("key.*", "fingerprint")
    return group_fingerprints(checkpoint_dataframe(fingerprints_df), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each group from `near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated. A row with a null id is kept unless it belongs to a group.
    """
    groups_df = near_duplicate_groups(
        documents, shingle_words, max_distance, doc_id, text
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    key_counts_df = groups_df.groupBy(
        F.struct("doc_id", "text_hash").alias("key"), is_canonical.alias("stays")
    ).count()
    duplicate_keys_df = checkpoint_dataframe(
        key_counts_df.filter("not stays or count > 1")
    )
    key = document_key(doc_id, text)
    canonical_copies_df = filter_by_keys(
        documents, key, duplicate_keys_df.filter("stays").select("key"), "semi"
    )
    return filter_by_keys(
        documents, key, duplicate_keys_df.select("key"), "anti"
    ).union(canonical_copies_df.dropDuplicates([doc_id, text]))
