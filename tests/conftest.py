import os
from pathlib import Path

import pytest

from tests import samples
from tierwise.session import CHECKPOINT_DIR_KEY, build_session, create_small_dataframe


def _get_tables_dir(scale_factor: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(root) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose accidental shifts of local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tierwise-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of input tables at the smallest scale factor."""
    return _get_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return a directory of input tables with enough ambiguous complaints to train the specialist model."""
    return _get_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Return a copy of ``data_dir`` with edge-case rows added to the tables."""
    return samples.write_with_edge_cases(Path(data_dir), tmp_path_factory.mktemp("odd"))
