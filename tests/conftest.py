"""Fixtures for the shared Spark session and the test datasets."""

import os

import pytest

from starload.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_CLUSTER_SETTINGS, session_settings, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


class Datasets(dict):
    """Dataset paths by name. Datasets that the tests do not generate are resolved lazily under `TEST_DATA_DIR`."""

    def __missing__(self, name):
        return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return a mapping from dataset name to directory."""
    generated = {
        "awkward": generate_edge_case_tables(seed=7, tricky_json=False),
        "tricky_json": generate_edge_case_tables(seed=11, tricky_json=True),
        "empty": {},
    }
    return Datasets(
        {
            name: write_dataset(tmp_path_factory.mktemp(name), tables)
            for name, tables in generated.items()
        }
    )


@pytest.fixture
def without_broadcasts(spark):
    with session_settings(spark, LARGE_CLUSTER_SETTINGS):
        yield


@pytest.fixture
def data_dir(request, datasets):
    """Return the directory of the dataset named by an indirect parameter. "awkward" also disables broadcast joins."""
    if request.param == "awkward":
        request.getfixturevalue("without_broadcasts")
    return datasets[request.param]
