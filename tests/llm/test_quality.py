"""Test Bradley-Terry quality ranking: signals, model fitting, quantile threshold and held-out accuracy."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from farpoint.llm import queries
from farpoint.llm.quality import (
    SIGNALS,
    fit_bradley_terry,
    fit_ranker,
    fit_ranker_to_labels,
    with_quality_signals,
    text_signals,
)
from farpoint.sources.storage import checkpoint_dataframe
from tests.comparison import assert_same_rows
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, generate_prose


def add_symbol_noise(text: str, fraction: float) -> str:
    """Simulate low-quality text by appending symbols to the given fraction of words."""
    return text.replace(" ", "### ", round(fraction * text.count(" ")))


def test_signals_count_words_and_are_batch_independent():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "BUY BUY BUY BUY now!! now!! | | | Fine.",
        "now!! x",
        generate_prose(1, 300),
    ]
    batch_signals = text_signals(pa.array(texts)).to_pylist()
    assert batch_signals == [
        text_signals(pa.array([text]))[0].as_py() for text in texts
    ]
    assert (
        not any(batch_signals[0])
        and 0 <= np.min(batch_signals)
        and np.max(batch_signals) <= 1
    )
    counts = {
        name: round(value * 14) + 1 for name, value in zip(SIGNALS, batch_signals[-3])
    }
    expected = {
        "upper_case": 4,
        "symbols_only": 3,
        "symbol_run": 2,
        "echoed_word": 6,
        "repeated_2_gram": 3,
    }
    assert expected.items() <= counts.items()


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ weights))
    assert fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    ) == approx(weights, abs=0.06)


def test_ranker_fit_on_sampled_pairs_orders_documents_and_rejects_bottom_quantile(
    documents, table
):
    texts = [add_symbol_noise(generate_prose(1, 200), i / 40) for i in range(40)]
    signals_df = checkpoint_dataframe(
        with_quality_signals(documents(enumerate(texts))).select("doc_id", "signals")
    )
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 40)] + [
        (0, 999),
        (None, 3),
    ]
    ranker = fit_ranker(
        signals_df,
        table("winner bigint, loser bigint", pairs),
        reject_share=0.25,
        max_pairs=300,
    )
    rows = sorted(ranker.score(signals_df).collect())
    assert [row.accepted for row in rows] == [True] * 30 + [False] * 10
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )


def test_drops_low_quality_documents_and_scores_edge_cases(documents, table):
    clean_docs = [
        (doc_id, generate_prose(doc_id, 20 + 9 * doc_id)) for doc_id in range(30)
    ]
    noisy_docs = [
        (100 + doc_id, add_symbol_noise(text, 1.0)) for doc_id, text in clean_docs[:12]
    ]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in clean_docs[::2] + noisy_docs[::2]
    ] + [(1, None), (None, 1), (555, 0), (0, 1)]
    corpus_df = documents(
        [*clean_docs, clean_docs[0], (None, clean_docs[1][1]), *noisy_docs]
    )
    signals_df = checkpoint_dataframe(
        with_quality_signals(corpus_df).select("doc_id", "signals")
    )
    ranker = fit_ranker_to_labels(
        signals_df, table("doc_id bigint, quality int", labels)
    )
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [*clean_docs, clean_docs[0], (None, clean_docs[1][1])]
    ]
    assert_same_rows(ranker.keep_accepted(corpus_df), expected)
    scores = [
        row.score
        for row in sorted(
            ranker.score(
                with_quality_signals(documents(enumerate(EDGE_CASE_TEXTS)))
            ).collect()
        )
    ]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )


def test_accepts_all_documents_with_single_class_labels(documents, table):
    corpus_df = documents([(1, generate_prose(1, 30)), (2, None)])
    signals_df = checkpoint_dataframe(
        with_quality_signals(corpus_df).select("doc_id", "signals")
    )
    ranker = fit_ranker_to_labels(
        signals_df, table("doc_id bigint, quality int", [(1, 0)])
    )
    assert ranker.keep_accepted(corpus_df).count() == 2


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = sorted(queries.quality_scores(spark, corpus_dir).collect())
    assert {row.doc_id for row in rows if row.held_out} & set(labels) == held_out_ids
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.doc_id in held_out_ids
            ]
        )
        >= 0.97
    )

    flipped_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{corpus_dir}/documents.parquet", tmp_path)
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == rows
