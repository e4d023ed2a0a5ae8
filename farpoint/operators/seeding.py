"""Choosing starting centers, after Bahmani et al., "Scalable K-Means++" (VLDB 2012).

Spark draws a pool of a few times k candidates, favouring points far from those drawn before, and
counts the records nearest to each. The start is then picked from that pool.

Each pass draws a fixed number of candidates without replacement (Efraimidis and Spirakis, 2006).
Independent draws, as in MLlib, spend nearly all their probability on a few huge byte counts and
come back with far fewer than k centers. The randomness is a hash of the point and the seed, so
neither the partitioning nor a retried task changes the draw.

The plain `random` start is one such draw of k points, in which every record is equally likely.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from farpoint.functions.geometry import Centers, FeatureSpace, as_list_array, as_matrix
from farpoint.functions.neighbourhoods import CenterStack, nearest_distances
from farpoint.operators.limits import check_model_size
from farpoint.operators.lloyd import AggregationSpec, cluster_totals
from farpoint.operators.points import MAX_UNMERGED_VALUES, PointSet, read_blocks
from farpoint.operators.ranking import get_top_n_per_group
from farpoint.operators.sampling import DEFAULT_SEED

PARALLEL, RANDOM = INIT_MODES = ("k-means||", "random")

_SAMPLING_ROUNDS = 3
_CANDIDATES_PER_CENTER = 2
_MIN_CANDIDATES = 128


class InitConfig(NamedTuple):
    """Settings for one initialization. `PARALLEL` configs with the same space and seed share a candidate pool."""

    space: FeatureSpace
    k: int
    seed: int = DEFAULT_SEED
    mode: str = PARALLEL


def initialize_centers(
    points: PointSet, seedings: Sequence[InitConfig]
) -> list[Centers]:
    """Select k distinct data vectors as initial centers for each config, or all of them if there are fewer."""
    for space, k, _, mode in seedings:
        if k < 2:
            raise ValueError(f"k must be at least 2, got {k}")
        if mode not in INIT_MODES:
            raise ValueError(
                f"a fit starts in one of the modes {INIT_MODES}, not {mode}"
            )
        check_model_size(k, space)
    centers_by_config = {}
    for mode, init_fn in (
        (PARALLEL, _init_parallel_centers),
        (RANDOM, _init_random_centers),
    ):
        if mode_configs := [config for config in seedings if config.mode == mode]:
            centers_by_config.update(zip(mode_configs, init_fn(points, mode_configs)))
    return [centers_by_config[config] for config in seedings]


def _init_random_centers(
    points: PointSet, seedings: Sequence[InitConfig]
) -> list[Centers]:
    pools = [
        Centers(config.space, np.empty((0, config.space.width))) for config in seedings
    ]
    for round_num in itertools.count(1):
        salts = [
            _make_rng(config.seed, 1, round_num).integers(2**64, dtype=np.uint64)
            for config in seedings
        ]
        missing_counts = [config.k - pool.k for config, pool in zip(seedings, pools)]
        prev_pools, pools = pools, _expand_candidate_pools(
            points, pools, salts, missing_counts, by_distance=False
        )
        if not any(
            old.k < new.k < config.k
            for old, new, config in zip(prev_pools, pools, seedings)
        ):
            return pools


def _init_parallel_centers(
    points: PointSet, seedings: Sequence[InitConfig]
) -> list[Centers]:
    max_k_by_pool = {}
    for space, k, seed, _ in seedings:
        max_k_by_pool[space, seed] = max(max_k_by_pool.get((space, seed), 0), k)
    sample_sizes = [
        max(_CANDIDATES_PER_CENTER * k, _MIN_CANDIDATES) for k in max_k_by_pool.values()
    ]

    pools = [Centers(space, np.empty((0, space.width))) for space, _ in max_k_by_pool]
    for round_num in itertools.count(1):
        salts = [
            _make_rng(seed, 0, round_num).integers(2**64, dtype=np.uint64)
            for _, seed in max_k_by_pool
        ]
        prev_pools, pools = pools, _expand_candidate_pools(
            points, pools, salts, sample_sizes, by_distance=True
        )
        # Distinct points can map to the same vector, so a pool may need extra rounds to reach k.
        if round_num >= _SAMPLING_ROUNDS and not any(
            old.k < new.k < k
            for old, new, k in zip(prev_pools, pools, max_k_by_pool.values())
        ):
            break

    pool_totals = cluster_totals(
        points, [AggregationSpec(pool, with_costs=False) for pool in pools]
    )
    weighted_pools = dict(zip(max_k_by_pool, zip(pools, pool_totals)))
    initial_centers = []
    for space, k, seed, _ in seedings:
        pool, totals = weighted_pools[space, seed]
        selected = _select_kmeans_plus_plus(
            pool.vectors, totals.sizes, k, _make_rng(seed, k)
        )
        initial_centers.append(Centers(space, pool.vectors[selected]))
    return initial_centers


def _make_rng(seed: int, *stream_ids: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, *stream_ids])


def _expand_candidate_pools(
    points: PointSet,
    pools: list[Centers],
    salts: list[np.uint64],
    sample_sizes: list[int],
    by_distance: bool,
) -> list[Centers]:
    """Add new points to each pool, up to its entry in `sample_sizes`.

    Points are sampled in proportion to their weight, multiplied by squared distance if `by_distance` is set.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoirs = [[] for _ in pools]
        stacks = {pool: CenterStack([pool]) for pool in pools if pool.k}
        # Once a reservoir is full, points below its lowest priority can be skipped.
        min_priorities = [0.0] * len(pools)
        for block in read_blocks(batches):
            variates = [_hash_to_exponential(block.hashes ^ salt) for salt in salts]
            min_sq_dists = {
                pool: cutoff * variate / block.weights
                for pool, cutoff, variate in zip(pools, min_priorities, variates)
            }
            sq_dists = nearest_distances(
                stacks, block.points, min_sq_dists if by_distance else None
            )
            for pool_idx, pool in enumerate(pools):
                # Taking the largest ratios of weight to exponential variate gives a sample without replacement.
                sq_dist = sq_dists.get(pool, 1.0)
                priority = (
                    block.weights
                    * (sq_dist if by_distance else sq_dist > 0)
                    / variates[pool_idx]
                )
                top_indices = np.flatnonzero(~(priority < min_priorities[pool_idx]))
                if len(top_indices) == 0 or sample_sizes[pool_idx] == 0:
                    continue
                top_indices = top_indices[
                    np.argsort(priority[top_indices])[::-1][: sample_sizes[pool_idx]]
                ]
                top_points = block.points[top_indices]
                point_array = as_list_array(
                    pa.array(top_points.ravel()), top_points.shape[1]
                )
                new_rows = pa.table(
                    {
                        "pool": np.full(len(top_indices), pool_idx),
                        "priority": priority[top_indices],
                        "point": point_array,
                    }
                )
                reservoirs[pool_idx] = [
                    _take_top_by_priority(
                        pa.concat_tables([*reservoirs[pool_idx], new_rows]),
                        sample_sizes[pool_idx],
                    )
                ]
                if len(reservoirs[pool_idx][0]) == sample_sizes[pool_idx]:
                    min_priorities[pool_idx] = reservoirs[pool_idx][0]["priority"][
                        -1
                    ].as_py()
        yield from (
            batch
            for tables in reservoirs
            for table in tables
            for batch in table.to_batches()
        )

    candidates_df = points.rows.mapInArrow(
        sample_partition, "pool bigint, priority double, point array<double>"
    )
    if (
        points.n_partitions
        * sum(size * pool.space.width for pool, size in zip(pools, sample_sizes))
        > MAX_UNMERGED_VALUES
    ):
        candidates_df = get_top_n_per_group(
            candidates_df, "pool", [F.desc("priority")], max(sample_sizes)
        )
    candidates = candidates_df.toArrow()

    expanded_pools = []
    for pool_idx, (pool, size) in enumerate(zip(pools, sample_sizes)):
        sampled = _take_top_by_priority(
            candidates.filter(
                (pc.field("pool") == pool_idx) & (pc.field("priority") > 0)
            ),
            size,
        )
        if len(sampled) > 0:
            vectors = pool.space.vectors(as_matrix(sampled["point"].combine_chunks()))
            pool = Centers(
                pool.space, np.unique(np.vstack([pool.vectors, vectors]), axis=0)
            )
        expanded_pools.append(pool)
    if expanded_pools[0].k == 0:
        raise ValueError("there are no usable rows to fit on")
    return expanded_pools


def _hash_to_exponential(bits: np.ndarray) -> np.ndarray:
    """Map each 64-bit value to a standard exponential variate, mixing its bits with the SplitMix64 constants."""
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return -np.log((((bits ^ (bits >> 31)) >> 12) + 0.5) / 2.0**52)


def _take_top_by_priority(candidates: pa.Table, size: int) -> pa.Table:
    return candidates.take(np.argsort(candidates["priority"].to_numpy())[::-1][:size])


def _select_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Select center indices with greedy weighted k-means++, keeping the lowest-cost of a few candidates per step."""
    if len(vectors) <= k:
        return list(range(len(vectors)))
    vectors = vectors - np.median(vectors, axis=0)
    sq_norms = (vectors**2).sum(axis=1)
    selected = []
    sq_dist = np.full(len(vectors), np.inf)
    sampling_weights = weights.astype(float)
    while len(selected) < k:
        candidates = rng.choice(
            len(vectors),
            size=2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_dists = (
            sq_norms[candidates, None]
            - 2.0 * vectors[candidates] @ vectors.T
            + sq_norms
        )
        nearest_sq_dists = np.clip(candidate_sq_dists, 0.0, sq_dist)
        best = (nearest_sq_dists @ weights).argmin()
        selected.append(int(candidates[best]))
        sq_dist = nearest_sq_dists[best]
        sampling_weights = np.maximum(sq_dist * weights, np.finfo(float).tiny)
        sampling_weights[selected] = 0.0
    return selected
