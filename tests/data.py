"""Path resolution for the supplied test datasets."""

import os
from pathlib import Path

import pytest


def get_test_data_dir(dataset_name: str) -> str:
    """Return the path of a dataset, such as sf0.001, under TEST_DATA_DIR."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)
