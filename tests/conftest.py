import os

import pytest

from areacast.models.design import build_model_rows
from areacast.panel.master import lagged_panel, read_master_panel
from areacast.runtime import build_session
from areacast.sources.workspace import Workspace
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    """A directory of the smallest raw tables, extended with edge-case rows."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    made_up.write_edge_case_tables(tiny_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def small_master(spark, small_dir):
    """A master panel of almost 200 areas, large enough to evaluate model accuracy."""
    return read_master_panel(spark, small_dir)


@pytest.fixture(scope="session")
def small_rows(small_master):
    return build_model_rows(lagged_panel(small_master))


@pytest.fixture(scope="session")
def odd_master(spark):
    """A small panel with nulls, gaps, late-starting areas, and constant and collinear columns."""
    return made_up.to_spark_panel(spark, made_up.edge_case_panel())


@pytest.fixture(scope="session")
def odd_rows(odd_master):
    return build_model_rows(lagged_panel(odd_master))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark config values, and unset them after the test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def in_pieces(setting):
    """Disable partition coalescing and shrink Arrow batches to simulate large inputs."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
