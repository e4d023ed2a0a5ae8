"""Test spherical cap filters and embedding deduplication against brute-force search."""

from itertools import product

import numpy as np
import pytest

from farpoint.llm import queries
from farpoint.llm.cap_filters import CapFilters, ProductCode
from farpoint.llm.embedding_dedup import find_near_duplicate_vectors
from tests.comparison import assert_same_rows
from tests.llm.support import read_table_rows, reference_connected_components


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_list_decode_returns_exactly_the_directions_above_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode.draw(15, 8, rng)
    vectors = l2_normalize(rng.standard_normal((40, 15)))
    directions = np.zeros((8**3, 15))
    directions[:, code.coordinates.ravel()] = [
        np.concatenate(codewords) for codewords in product(*code.words)
    ]
    actual = sorted(map(list, zip(*code.list_decode(vectors, 0.45))))
    assert (
        actual == np.argwhere(vectors @ directions.T >= 0.45).tolist()
        and len(actual) > 100
    )


@pytest.mark.parametrize(
    ("n_vectors", "dimensions"), [(1_000, 64), (10**8, 64), (10**5, 300)]
)
def test_filters_have_high_recall_at_threshold_and_few_false_positives(
    n_vectors, dimensions
):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(n_vectors, dimensions, 0.95, recall=0.999, seed=3)
    vectors = l2_normalize(rng.standard_normal((600, dimensions)))
    hits, neighbour_hits = (
        set(zip(*filters.passed(batch)))
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert len({row for row, _ in hits & neighbour_hits}) >= 0.99 * 600
    assert len({filter_id for _, filter_id in hits}) >= 0.98 * len(hits)


@pytest.mark.parametrize("slice_vectors", [30, 4_096])
def test_groups_and_neighbour_counts_match_brute_force(cluttered, slice_vectors):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((100, 64)))
    chain = [base[0]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    dense_cluster = make_vectors_at_cosine(np.tile(base[1], (420, 1)), 0.9999, rng)
    loose_cluster = make_vectors_at_cosine(np.tile(base[2], (25, 1)), 0.976, rng)
    near_threshold = [
        make_vectors_at_cosine(base[10:20], 0.950001, rng),
        make_vectors_at_cosine(base[20:30], 0.949999, rng),
    ]
    vectors = np.vstack(
        [
            base,
            chain,
            dense_cluster,
            loose_cluster,
            *near_threshold,
            np.tile(loose_cluster[0], (40, 1)),
            1e3 * base[3:6],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = cluttered(
        "vec_id bigint, embedding array<double>", zip(ids, vectors)
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, slice_vectors=slice_vectors),
        brute_force_dedup(ids, vectors),
    )


def test_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(23, [-1.0, 0.0]), (24, [1.0] * 10_000), (None, [1.0, 0.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, 24, None]]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert_same_rows(
        find_near_duplicate_vectors(
            table("vec_id bigint, embedding array<double>", rows)
        ),
        expected,
    )


def test_empty_input(table):
    assert (
        find_near_duplicate_vectors(
            table("vec_id bigint, embedding array<float>", [])
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert_same_rows(queries.embedding_duplicates(spark, corpus_dir), expected)
