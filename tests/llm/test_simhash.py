"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farpoint.llm import queries
from farpoint.llm.simhash import (
    PatriciaTries,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_table_rows,
    reference_connected_components,
    generate_prose,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    ("n_keys", "budget"), [(1, 4), (2, 0), (2, 12), (150, 1), (150, 4), (600, 7)]
)
def test_trie_traversal_yields_each_pair_within_hamming_distance_once(n_keys, budget):
    rng = random.Random(n_keys + budget)
    base = rng.getrandbits(64)
    keys = sorted(
        {
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            for _ in range(n_keys)
        }
    )
    tries = PatriciaTries(np.array(keys, np.uint64), np.array([0]))
    actual = [
        sorted(pair)
        for batch in tries.close_leaves(tries.roots, tries.roots, budget)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(keys)), 2)
    assert sorted(actual) == [
        [a, b] for a, b in pairs if (keys[a] ^ keys[b]).bit_count() <= budget
    ]


@pytest.mark.parametrize(("budget", "trie_leaves"), [(4, 10), (2, 1_000)])
def test_splitting_oversized_tries_preserves_groups(
    table, no_broadcasts, budget, trie_leaves
):
    rng, fingerprints = random.Random(budget), [-1, 0]
    for _ in range(600):
        bits = rng.sample(range(64), rng.choice([0, budget, budget, budget + 1]))
        fingerprints.append(
            (
                rng.choice(fingerprints[:1] + fingerprints[-5:])
                ^ sum(1 << bit for bit in bits)
            )
            % 2**64
        )
    signed = {
        3 * i % 1_000: (value + 2**63) % 2**64 - 2**63
        for i, value in enumerate(fingerprints)
    }
    groups_df = group_fingerprints(
        table("doc_id bigint, fingerprint bigint", signed.items()), budget, trie_leaves
    )
    assert_same_rows(
        groups_df.drop("fingerprint"), reference_components(signed, budget).items()
    )


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(documents):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "One two THREE",
                "one\ttwo  three\n",
                "É a",
                "é a",
                "ab c " * 40_000,
            ]
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints)
    expected = [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in [*texts, 3]
    ]
    expected += [
        (None, fingerprints[3], 3),
        (None, reference_fingerprint("alone"), None),
    ]
    groups_df = near_duplicate_groups(
        documents([*texts.items(), (3, "a"), (None, "a"), (None, "alone")])
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, root)
            for doc_id, _, fingerprint, root in collect_rows(groups_df)
        ],
        expected,
    )


def test_keeps_one_document_per_group(documents):
    original = generate_prose(1, 3_000)
    other = generate_prose(2, 50)
    rows = [
        (7, original),
        (3, original + " extra"),
        (9, original.upper()),
        (5, other),
        (5, other),
        (7, "reused id"),
    ]
    rows += [(None, other), (None, "no id"), (None, "no id"), (11, None), (12, "")]
    expected = [
        (3, original + " extra"),
        (5, other),
        (7, "reused id"),
        (None, "no id"),
        (11, None),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(rows)),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected],
    )


def test_empty_input(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(corpus_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)
