from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adtrove.jobs.setup import set_up_store
from adtrove.session import build_session
from adtrove.sources import schemas
from adtrove.sources.store import Store
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import LARGE_DATASET_CONF, append_parquet_file, settings

pytest.register_assert_rewrite("tests.support.expectations")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Test inputs are tiny, so query planning and compilation dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATASET_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder with the sample exports")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in schemas.INPUTS:
        append_parquet_file(data_dir, table_name)
    return str(data_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return an initialized, empty store."""
    root = str(tmp_path / "store")
    set_up_store(spark, root)
    return Store(spark, root)
