import os

import pytest

from tests import awkward_data
from tillmark.session import build_session, session_settings


def sample_data_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data set {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.write_all_tables(folder)
    return str(folder)


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
