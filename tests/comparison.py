"""Assertion helpers for comparing query results."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tests.brute_force import connect, compute_cluster_means, nearest

# Maps the DuckDB types that the queries return to Spark type names.
_SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def _normalize_and_sort(rows: Iterable[Sequence]) -> list[list]:
    """Convert rows to native Python values and sort on non-float values first, so rounding error cannot reorder them."""
    normalized_rows = [
        [
            value.tolist() if isinstance(value, np.generic | np.ndarray) else value
            for value in row
        ]
        for row in rows
    ]
    return sorted(
        normalized_rows,
        key=lambda row: (
            [repr(value) for value in row if not isinstance(value, float | list)],
            [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        ),
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = _normalize_and_sort(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _normalize_and_sort(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running `sql` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        expected_rows = expected.fetchall()
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual, expected_rows)


def assert_converged(
    vectors: np.ndarray, centers: Sequence, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assert that there are min(k, distinct vectors) centers and another iteration would reduce the cost by at most 5%."""
    assert len(centers) == min(
        k, len(np.unique(vectors, axis=0))
    ), f"{len(centers)} centers for k={k}"
    assignments, sq_dist = nearest(vectors, centers)
    next_cost = (
        (vectors - compute_cluster_means(vectors, assignments, centers)[assignments])
        ** 2
    ).sum()
    assert (
        next_cost >= 0.95 * sq_dist.sum() - 1e-9
    ), f"the cost could fall from {sq_dist.sum()} to {next_cost}"
    return assignments, sq_dist


def assert_plausible_sample(
    n_sampled: int, n_rows: int, fraction: float = 0.01
) -> None:
    expected = fraction * n_rows
    assert (
        n_sampled <= n_rows and abs(n_sampled - expected) <= 5 * math.sqrt(expected) + 3
    ), f"{n_sampled} of {n_rows}"
