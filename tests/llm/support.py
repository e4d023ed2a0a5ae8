"""Synthetic texts and single-machine test helpers."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 345 !?",
    "nul\0byte and\xa0no-break\u2003spaces\x1c\x85 ",
    "Café cafe\u0301 STRAßE İstanbul ΣΟΦΟΣ \u212a",
    "你好，世界 \U0001f600\U0001f3fd \u0645\u0631\u062d\u0628\u0627",
    "x" * 30_000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate text from random pseudo-words, with occasional stop words and sentence boundaries."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        pseudo_word = "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else pseudo_word
        is_sentence_start = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if is_sentence_start else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
