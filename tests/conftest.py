"""Fixtures for the shared Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from etalage.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.helpers import disable_partition_coalescing


@pytest.fixture(scope="session")
def spark():
    quiet_config = {
        "spark.log.level": "ERROR",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            **quiet_config,
        }
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    """Return the path of the standard dataset or, if present, its 'odd' variant with extra nulls and duplicates.

    Tests can also parametrize this fixture with 'awkward' to use the synthetic edge-case tables.
    """
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    path = data_root / request.param
    if request.param == "odd" and not path.exists():
        pytest.skip("there is no 'odd' copy of the tables")
    return str(path)


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def many_partitions(spark):
    with disable_partition_coalescing(spark):
        yield
