"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from cohortkit import build_session
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
    }
    return build_session("cohortkit tests", "local[*]", spark_conf)


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_folder():
    """Path to a dataset with 200 training devices."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_folder():
    """Path to a dataset with 2,000 training devices, enough for the models to learn a signal."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["tiny_folder", "awkward_folder"])
def any_folder(request):
    return request.getfixturevalue(request.param)
