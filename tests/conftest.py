import os
from pathlib import Path

import pytest

from marginbook.session import start_session
from marginbook.sources.sinks import write_table
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of distinct queries compile more code than the default JVM code cache holds.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Shanghai",
    }
    session = start_session("marginbook-tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def interim_sizes(monkeypatch):
    """Record the row count of each intermediate table written during a test."""
    row_counts = []

    def write_and_count(*args, **kwargs):
        written_df = write_table(*args, **kwargs)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr("marginbook.sources.scratch.write_table", write_and_count)
    return row_counts


@pytest.fixture(scope="session")
def sample():
    """Return a data directory with realistic sample data for a few offices."""
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(data_root, "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a small data directory of edge cases: nulls, ties, duplicates and unusual text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a data directory in which every table except salaries is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows to a new data directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
