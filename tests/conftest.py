import os
from pathlib import Path

import pytest

from creditweir import build_session
from creditweir.sources.inputs import INPUT_SCHEMAS
from tests.made_up import EdgeCaseTables
from tests.support import append_input_rows, assert_same_rows, collect_rows

JVM_OPTIONS_FOR_SHORT_JOBS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.extraJavaOptions": JVM_OPTIONS_FOR_SHORT_JOBS,
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory for the middle of the three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a function asserting that a query produces the expected rows from the input tables."""

    def assert_query_result(query, tables, expected_values):
        result_df = query(spark, append_input_rows(tmp_path, **tables))
        expected_rows = [
            dict(zip(result_df.columns, row, strict=True)) for row in expected_values
        ]
        assert_same_rows(collect_rows(result_df), expected_rows)

    return assert_query_result


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseTables(seed=1).tables


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    return append_input_rows(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return append_input_rows(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )
