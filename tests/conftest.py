"""Shared test fixtures. Sample tables are read from the directory set in TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from hoopmart.plans.refresh import refresh
from tests.support.compare import connect_duckdb
from tests.support.dirt import write_dirty_copy
from tests.support.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_folder(samples, tmp_path_factory) -> str:
    return write_dirty_copy(samples / "sf0.01", tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def dirty_sql(dirty_folder):
    return connect_duckdb(dirty_folder).sql


@pytest.fixture(scope="session")
def warehouse(spark, dirty_folder, tmp_path_factory) -> str:
    """Publish a warehouse from the dirty tables. Tests must not modify its data."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    refresh(spark, dirty_folder, root, full=True)
    return root
