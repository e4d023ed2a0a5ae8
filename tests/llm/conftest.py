"""Fixtures for small test corpora. All text is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.data import get_test_data_dir

# The operators' internal column names, in mixed case, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "Fields",
    "listed",
    "node",
    "bucket",
    "row",
    "origin",
    "sort_key",
    "url_key",
    "a.b",
    "c`d",
)


@pytest.fixture
def cluttered(table):
    """Like `table`, but adds columns likely to cause name collisions. Each holds its own name as its value."""
    return lambda ddl, rows: table(ddl, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture
def documents(cluttered):
    """Build a DataFrame from `(doc_id, text)` pairs, with the conflicting columns added."""
    return lambda rows: cluttered("doc_id bigint, text string", rows)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return get_test_data_dir("sf0.01")
