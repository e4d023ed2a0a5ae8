"""Test the forward algorithm against brute-force segmentation, and language identification on held-out data."""

import zlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from farpoint.llm import queries
from farpoint.llm.language import LanguageModel, fit_language_model
from farpoint.llm.segmentations import CHUNK_BYTES, PieceTrie, Segmentations
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows

PIECES = PieceTrie(
    [b" a", b"ab", b"ba", b"aba", b" ab", b"bab", b"aaaa", "é".encode(), "bé".encode()]
)
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
WORDS = ["a", "ababab", "baaaaab", "abé", "xyz"]
SENTENCES = {
    "en": "the children were walking through the garden while their mother was reading the evening news",
    "de": "die Kinder gingen durch den Garten, während ihre Mutter die Nachrichten des Abends las",
    "ru": "дети гуляли по саду",
}


def segmentations(data: bytes) -> Iterator[list[int]]:
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in PIECES.pieces:
            yield from (
                [PIECES.pieces.index(data[:end]), *rest]
                for rest in segmentations(data[end:])
            )


def brute_force_likelihood(data: bytes) -> np.ndarray:
    return sum(
        PROBABILITIES[piece_ids].prod(axis=0) for piece_ids in segmentations(data)
    )


def test_likelihood_sums_over_all_segmentations():
    model = LanguageModel(PIECES, ["one", "two"], np.array([0.5, 0.5]), PROBABILITIES)
    word_scores = [
        np.log(brute_force_likelihood(f" {word}".encode())) for word in WORDS
    ]
    long_word_score = np.log(brute_force_likelihood(b" ")) + 3 * CHUNK_BYTES * np.log(
        brute_force_likelihood(b"x")
    )
    actual = model.log_likelihoods(
        pa.array([*WORDS, "", "A, 12 xyz-ABABAB\na", "x" * 3 * CHUNK_BYTES])
    )
    assert actual == approx(
        np.array(
            [
                *word_scores,
                [0, 0],
                2 * word_scores[0] + word_scores[1] + word_scores[4],
                long_word_score,
            ]
        )
    )


def test_expected_counts_match_brute_force():
    expected = np.zeros(len(PIECES))
    word_counts = np.arange(1, len(WORDS) + 1)
    for word, count in zip(WORDS, word_counts):
        data = f" {word}".encode()
        for piece_ids in segmentations(data):
            np.add.at(
                expected,
                piece_ids,
                count
                * PROBABILITIES[piece_ids, 0].prod()
                / brute_force_likelihood(data)[0],
            )
    actual = Segmentations(PIECES, pa.array(WORDS)).expected_counts(
        PROBABILITIES[:, 0] * PIECES.scales, word_counts
    )
    assert actual == approx(expected)


def reference_forward_backward(
    trie: PieceTrie, probabilities: np.ndarray, data: bytes
) -> tuple[float, np.ndarray]:
    """Return the log-likelihood and expected piece counts using byte-level forward-backward in log space."""
    candidates = product(range(len(data)), enumerate(trie.pieces))
    edges = [
        (piece_id, start, start + len(piece))
        for start, (piece_id, piece) in candidates
        if data.startswith(piece, start)
    ]
    log_probs = np.log(probabilities)
    counts = np.zeros(len(trie))
    forward, backward = np.full((2, len(data) + 1), -np.inf)
    forward[0] = backward[-1] = 0.0
    for piece_id, start, end in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_probs[piece_id])
    for piece_id, start, end in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], backward[end] + log_probs[piece_id]
        )
        counts[piece_id] += np.exp(
            forward[start] + log_probs[piece_id] + backward[end] - forward[-1]
        )
    return forward[-1], counts


@pytest.mark.parametrize("lattice_cells", [400, 1 << 20])
def test_pieces_can_span_chunk_boundaries_in_long_words(monkeypatch, lattice_cells):
    monkeypatch.setattr("farpoint.llm.segmentations._LATTICE_CELLS", lattice_cells)
    rng = np.random.default_rng(1)
    trie = PieceTrie(
        [*PIECES.pieces, b"a" * CHUNK_BYTES, "你好".encode(), "好".encode()]
    )
    probabilities = rng.dirichlet(np.ones(len(trie)))
    words = [
        "".join(rng.choice(list("aabé"), length)) for length in (1, 30, 31, 75, 900)
    ]
    words += [
        "a" * (CHUNK_BYTES + extra) for extra in (-2, -1, 0, CHUNK_BYTES - 1, 300)
    ] + ["你好" * 70]
    log_likelihoods, piece_counts = zip(
        *(
            reference_forward_backward(trie, probabilities, f" {word}".encode())
            for word in words
        )
    )
    lattice = Segmentations(trie, pa.array(words))
    weights = probabilities * trie.scales
    word_counts = np.arange(11) + 1
    assert lattice.log_likelihoods(weights[:, None])[:, 0] == approx(log_likelihoods)
    assert lattice.expected_counts(weights, word_counts) == approx(
        word_counts @ np.array(piece_counts)
    )


def test_identify_handles_edge_cases_ties_and_long_texts(cluttered, documents):
    examples = [
        *SENTENCES.items(),
        ("ru-twin", SENTENCES["ru"]),
        (None, "ignored"),
        ("en", None),
        ("mute", "123"),
    ]
    model = fit_language_model(
        cluttered("lang string, text string", examples).coalesce(2), iterations=2
    )
    assert model.languages == ["de", "en", "mute", "ru", "ru-twin"]

    mostly_german = (
        "the children were walking " * 2_000 + "durch den Garten ihrer Mutter " * 9_000
    )
    texts = [
        "their garden",
        "DIE MUTTER",
        SENTENCES["ru"],
        mostly_german,
        "their garden",
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        model.identify(
            documents(enumerate(texts)).withColumnRenamed("key", "score").coalesce(2)
        ).collect()
    )
    assert [row.lang_pred for row in rows[:5]] == [
        "en",
        "de",
        "ru",
        "de",
        "en",
    ] and rows[2].score == approx(0.5)
    for row in rows:
        has_letters = any(char.isalpha() for char in row.text or "")
        assert (
            0.2 <= row.score <= 1
            if has_letters
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert model.identify(documents([])).collect() == []


def test_empty_training_set_predicts_undetermined_language(table, documents):
    model = fit_language_model(table("lang string, text string", []))
    assert model.identify(documents([(1, "text")])).first()[-2:] == ("und", 0)


def test_held_out_accuracy(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus_dir, "documents")
    }
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
