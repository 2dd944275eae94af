from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session, temporary_conf
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.helpers import CLUSTER_LIKE_CONF
from tests.small_source import small_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
    }
    return build_session("tests", "local[*]", conf)


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def source(spark) -> Callable[..., dict]:
    return partial(small_source, spark)


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    with temporary_conf(spark, CLUSTER_LIKE_CONF):
        yield
