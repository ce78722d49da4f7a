import os
from pathlib import Path

import pytest

from feedloom.session import build_session
from feedloom.sources.folder import DataFolder
from tests.dirty_tables import generate_dirty_tables
from tests.samples import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR that queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables_dir(request, data_root) -> str:
    return str(data_root / request.config.getoption("--tables", "sf0.01"))


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=1))


@pytest.fixture(scope="module", params=["stored", "dirty"])
def each_dir(request, tables_dir, dirty_dir) -> str:
    """Parametrize a test over the stored tables and the small tables of dirty data."""
    return tables_dir if request.param == "stored" else dirty_dir


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    return DataFolder(spark, str(tmp_path / "data folder"))
