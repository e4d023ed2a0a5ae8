"""Tests for exact ranking and top-N selection with skewed groups and many ties."""

import random

import pytest
from pyspark.sql import functions as F

from farpoint.operators.ranking import (
    get_nth_largest,
    add_group_row_numbers,
    get_top_n_per_group,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def grouped_rows():
    rng = random.Random(0)
    return [
        (rng.choice(["hot"] * 20 + ["warm"] * 3 + ["cold"]), rng.randrange(30), key)
        for key in range(600)
    ]


def reference_row_numbers(rows):
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    groups = {
        group: [row for row in sorted_rows if row[0] == group] for group, _, _ in rows
    }
    return [
        (*row, row_number)
        for group_rows in groups.values()
        for row_number, row in enumerate(group_rows, 1)
    ]


def test_top_n_per_group(table, grouped_rows):
    df = table("group string, value int, key int", grouped_rows)
    expected = [row for row in reference_row_numbers(grouped_rows) if row[-1] <= 40]
    assert_same_rows(
        get_top_n_per_group(df, "group", [F.desc("value"), F.asc("key")], 40), expected
    )


def test_group_row_numbers_are_consecutive_across_partitions(
    table, grouped_rows, many_partitions
):
    df = table("group string, value int, key int", grouped_rows)
    assert_same_rows(
        add_group_row_numbers(df, "group", [F.desc("value"), F.asc("key")]),
        reference_row_numbers(grouped_rows),
    )


@pytest.mark.parametrize(
    "ranks", [(1, 2, 3, 50, 1_000), (1, 2, 700, 1_001, 4_000, 9_000, 10**9)]
)
def test_nth_largest_counts_duplicates(table, ranks):
    rng = random.Random(1)
    entries = [(rng.lognormvariate(0, 5), rng.randint(1, 3)) for _ in range(1_500)]
    entries += [(1.0 + step * 2.0**-52, 1) for step in range(900)]
    entries += [
        (0.0, 500),
        (5e-324, 1),
        (0.25, 5_000),
        (float("inf"), 1),
        (1.7e308, 1),
        (None, 7),
    ]
    values = sorted(
        (
            value
            for value, weight in entries
            if value is not None
            for _ in range(weight)
        ),
        reverse=True,
    )
    actual = get_nth_largest(
        table("value double, weight int", entries), "value", F.col("weight"), ranks
    )
    assert actual == [values[:rank][-1] for rank in ranks]


@pytest.mark.parametrize("rank", [1, 5_000])
def test_nth_largest_returns_none_for_empty_input(table, rank):
    assert get_nth_largest(table("value double", []), "value", F.lit(1), [rank]) == [
        None
    ]
