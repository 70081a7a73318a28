"""Shared pytest fixtures for local Spark sessions and test input data."""

import uuid
from itertools import count

import pytest

from pricepanel.operators.skew import MAX_GROUP_ROWS_KEY
from pricepanel.session import build_session
from tests.messy_tables import generate_messy_tables
from tests.support import write_tables

# On tiny datasets, code generation and adaptive replanning take far longer than query execution.
_SMALL_DATA_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def standard_spark(tmp_path_factory):
    """Yield a session with production-like query planning and execution."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark(standard_spark):
    """Return a session tuned for small, handwritten datasets."""
    return _new_session_with_config(
        standard_spark, {**_SMALL_DATA_CONFIG, "spark.sql.shuffle.partitions": "2"}
    )


@pytest.fixture(scope="session")
def slicing_spark(standard_spark):
    """Return a session that treats groups of ten or more rows as skewed, in a time zone with DST."""
    config = {MAX_GROUP_ROWS_KEY: "9", "spark.sql.session.timeZone": "America/New_York"}
    return _new_session_with_config(standard_spark, {**_SMALL_DATA_CONFIG, **config})


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a folder of generated input tables with data quality issues."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a folder in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(tmp_path):
    """Return a factory that writes the given tables to a new folder and returns its path."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"inputs-{next(counter)}", **tables)


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path for a job's tables."""
    return str(tmp_path / "output")


def _new_session_with_config(base_session, config):
    session = base_session.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    # Sessions run jobs concurrently, so each one writes to its own database.
    database = f"test_{uuid.uuid4().hex}"
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    return session
