"""Shared fixtures for the Spark session and test data directories."""

from functools import partial

import pytest
from pyspark.sql import SparkSession

from farpoint import Detector
from farpoint.operators import joins
from farpoint.plans.inputs import QueryInputs
from farpoint.session import OWNS_WORKERS_ENV_VAR
from farpoint.sources.local import local_table
from tests.awkward_tables import write_edge_case_tables
from tests.brute_force import Tables
from tests.data import get_test_data_dir

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help=f"comma-separated folders of TEST_DATA_DIR, or '{EDGE_CASE_DATASET}', on which to check every ready-made query",
    )


def pytest_generate_tests(metafunc):
    selected_datasets = metafunc.config.getoption("--tables", None)
    for fixture, default_datasets in {
        "data_dir": [EDGE_CASE_DATASET, "sf0.001"],
        "fit_dir": [EDGE_CASE_DATASET],
    }.items():
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(
                fixture,
                selected_datasets.split(",") if selected_datasets else default_datasets,
                indirect=True,
                scope="session",
            )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(f"spark.executorEnv.{OWNS_WORKERS_ENV_VAR}", "1")
        # A time zone with DST and a half-hour offset exposes unintended conversions of timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_edge_case_tables(output_dir)
    return str(output_dir)


def _resolve_data_dir(request) -> str:
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_dir")
    return get_test_data_dir(request.param)


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the data directory for queries that are quick to check."""
    return _resolve_data_dir(request)


@pytest.fixture(scope="session")
def fit_dir(request) -> str:
    """Return the data directory for iterative queries."""
    return _resolve_data_dir(request)


@pytest.fixture(scope="session")
def tables(fit_dir) -> Tables:
    """Provide the `fit_dir` tables in memory for brute-force checks."""
    return Tables(fit_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> QueryInputs:
    return QueryInputs(spark, awkward_dir)


@pytest.fixture(scope="session")
def awkward_detector(awkward) -> Detector:
    return awkward.supplied_detector()


@pytest.fixture
def table(spark):
    """Build a DataFrame from a DDL schema and rows."""
    return partial(local_table, spark)


@pytest.fixture
def squares(table):
    """Return the corners of two well-separated squares. Only the smaller square has mixed labels."""
    small_square = [(0, 0, "a"), (0, 2, "a"), (2, 0, "b"), (2, 2, "b")]
    return table(
        "x double, y double, label string",
        small_square + [(x, y, "c") for x in (100, 104) for y in (100, 104)],
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join uses the code path for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
