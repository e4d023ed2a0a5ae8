"""Brute-force, single-machine reference implementations using dense vectors."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np

from farpoint.plans.captures_sql import TYPED_LINES
from farpoint.sources.connections import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def usable(
    rows: Iterable[dict], numeric=NUMERIC_COLUMNS, categorical=CATEGORICAL_COLUMNS
) -> list[dict]:
    return [
        row
        for row in rows
        if all(row[name] is not None and math.isfinite(row[name]) for name in numeric)
        and all(row[name] is not None for name in categorical)
    ]


class DenseEncoder:
    """Encodes numeric features, then one-hot categories (dropping each feature's rarest), with optional scaling."""

    def __init__(
        self,
        rows: list[dict],
        numeric=NUMERIC_COLUMNS,
        categorical=CATEGORICAL_COLUMNS,
        scaled=True,
    ):
        self.numeric = numeric
        self.indicators = []
        for name in categorical:
            counts = Counter(row[name] for row in rows)
            ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
            self.indicators += [(name, value) for value, _ in ranked[:-1]]
        self.divisors = 1.0
        if scaled:
            unscaled = self(rows)
            self.divisors = np.where(
                np.ptp(unscaled, axis=0) == 0, np.inf, unscaled.std(axis=0, ddof=1)
            )

    def __call__(self, rows: list[dict]) -> np.ndarray:
        unscaled = [
            [row[name] for name in self.numeric]
            + [row[name] == value for name, value in self.indicators]
            for row in rows
        ]
        return np.array(unscaled, dtype=float) / self.divisors


RAW_ENCODER = DenseEncoder([], categorical=(), scaled=False)


def nearest(vectors: np.ndarray, centers: Sequence) -> tuple[np.ndarray, np.ndarray]:
    centers = np.asarray(centers, dtype=float)
    sq_distances = np.array(
        [((centers - vector) ** 2).sum(axis=1) for vector in vectors]
    )
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def compute_cluster_means(
    vectors: np.ndarray, assignments: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    new_centers = np.array(centers, dtype=float)
    for cluster_id in set(assignments):
        new_centers[cluster_id] = vectors[assignments == cluster_id].mean(axis=0)
    return new_centers


class LloydResult(NamedTuple):
    centers: np.ndarray
    cluster: np.ndarray
    sq_dist: np.ndarray
    trace: list[tuple]


def fit_lloyd(
    vectors: np.ndarray,
    centers: np.ndarray,
    max_iterations: int = 40,
    tolerance: float = 1e-5,
) -> LloydResult:
    trace = []
    previous_assignments = np.full(len(vectors), -1)
    for iteration in range(1, max_iterations + 1):
        assignments, sq_dist = nearest(vectors, centers)
        new_centers = compute_cluster_means(vectors, assignments, centers)
        max_shift = float(np.linalg.norm(new_centers - centers, axis=1).max())
        n_changed = int((assignments != previous_assignments).sum())
        n_empty = len(centers) - len(set(assignments))
        trace.append(
            (
                iteration,
                float(sq_dist.sum()),
                n_changed,
                n_empty,
                max_shift if max_shift > tolerance else 0.0,
            )
        )
        centers = new_centers
        previous_assignments = assignments
        if max_shift <= tolerance:
            break
    return LloydResult(centers, *nearest(vectors, centers), trace)


def threshold(sq_dist: np.ndarray, rank: int = 100) -> float:
    return float(np.sort(sq_dist)[::-1][:rank][-1])


def mean_entropy(assignments: Sequence[int], rows: list[dict]) -> float:
    cluster_sizes = Counter(assignments)
    label_counts = Counter(zip(assignments, (row["label"] for row in rows)))
    return sum(
        -n * math.log(n / cluster_sizes[cluster_id])
        for (cluster_id, _), n in label_counts.items()
    ) / len(rows)


class Tables:
    """Loads the tables in a data directory as lists of rows."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def query(self, sql: str) -> list[dict]:
        with connect(self.data_dir) as connection:
            result = connection.sql(sql)
            return [dict(zip(result.columns, values)) for values in result.fetchall()]

    @cached_property
    def all_history(self) -> list[dict]:
        return self.query("SELECT * FROM conn_history")

    @cached_property
    def history(self) -> list[dict]:
        return usable(self.all_history)

    @cached_property
    def numeric_history(self) -> list[dict]:
        return usable(self.all_history, categorical=())

    @cached_property
    def feed(self) -> list[dict]:
        return usable(self.query("SELECT DISTINCT * FROM conn_feed ORDER BY conn_id"))

    @cached_property
    def typed_lines(self) -> list[dict]:
        return self.query(TYPED_LINES)

    @cached_property
    def encode(self) -> DenseEncoder:
        return DenseEncoder(self.history)

    @cached_property
    def vectors(self) -> np.ndarray:
        return self.encode(self.history)

    @cached_property
    def raw_vectors(self) -> np.ndarray:
        return RAW_ENCODER(self.numeric_history)

    @cached_property
    def scaled_vectors(self) -> np.ndarray:
        return DenseEncoder(self.numeric_history, categorical=())(self.numeric_history)

    @cached_property
    def fitted(self) -> LloydResult:
        """The k-means result when initialized from the 180 supplied centers."""
        return fit_lloyd(self.vectors, self.encode(self.centers(180)))

    @cached_property
    def projection(self) -> np.ndarray:
        weights = {
            row["feature"]: row
            for row in self.query("SELECT * FROM projection_weights")
        }
        matrix = np.array(
            [
                [weights[name][axis] for axis in ("wx", "wy", "wz")]
                for name in NUMERIC_COLUMNS
            ]
        )
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def centers(self, k: int) -> list[dict]:
        return self.query(f"SELECT * FROM center_sets WHERE k = {k} ORDER BY cluster")

    def daily_centers(self) -> tuple[np.ndarray, np.ndarray]:
        """Update the supplied centers from the feed one date at a time, and return the centers and cluster sizes."""
        centers = self.encode(self.centers(180))
        vectors = self.encode(self.feed)
        arrival_dates = np.array([row["arrived_at"].date() for row in self.feed])
        assignments = np.zeros(len(vectors), dtype=int)
        for day in sorted(set(arrival_dates)):
            assignments[arrival_dates == day] = nearest(
                vectors[arrival_dates == day], centers
            )[0]
            centers = compute_cluster_means(
                vectors[arrival_dates <= day],
                assignments[arrival_dates <= day],
                centers,
            )
        return centers, np.bincount(assignments, minlength=len(centers))
