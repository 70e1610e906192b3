import os
from pathlib import Path

import pytest

from siftwork import runtime
from tests import awkward_tables


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = runtime.build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(folder)
    return str(folder)


@pytest.fixture
def tiny_tasks(spark):
    """Lower the size thresholds so that small inputs exercise salting, tiling and the distributed code paths."""
    settings = {
        runtime.ROWS_PER_TASK_CONF: 7,
        runtime.TILE_SIDE_CONF: 4,
        runtime.IN_MEMORY_ROWS_CONF: 30,
        runtime.SMALL_BYTES_CONF: 0,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize over the sample tables with default thresholds and the edge-case tables with ``tiny_tasks``."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_folder")
