import os
from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.support")

from tests.datasets import FIVE_SALES, generate_edge_case_tables
from tests.support import write_tables
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with DST exposes any step that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Skip checksum files, which only add overhead across thousands of tiny jobs.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(_test_data_path("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Path to a copy of the sample data with extra nulls, duplicate rows and duplicate keys."""
    if not _test_data_path("odd").exists():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(_test_data_path("odd"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def five_sales_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("five_sales"), FIVE_SALES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(tmp_path_factory):
    """Factory that writes source tables passed as keyword arguments and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )
