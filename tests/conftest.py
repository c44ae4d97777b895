"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from larder.plans.scoring import train_scoring_model
from larder.runtime.session import build_session
from larder.runtime.small_data import create_local_dataframe
from larder.sources.tables import read_star
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tables are tiny, so fast JVM warm-up matters more than peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow task retries, as on a cluster.
    session = build_session("larder-tests", "local[*, 4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case tables with nulls, duplicates, extreme values and unusual strings."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    """Return a directory of synthetic tables whose orders follow a known rule, including some unusable rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), made_up.make_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def model(spark, learnable_dir):
    """Return the random forest scoring model, trained on the tables in ``learnable_dir``."""
    return train_scoring_model(read_star(spark, learnable_dir))
