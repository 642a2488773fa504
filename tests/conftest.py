import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tailmark.runtime import build_session
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic task retries on a cluster."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.hadoop.fs.viewfs.mounttable.remote.link./files": tmp_path_factory.getbasetemp().as_uri(),
    }
    session = build_session("local[*, 2]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return a directory containing a small edge-case version of every input table."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing every input table at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def remote(tmp_path) -> str:
    """Return the test's temporary directory as a ViewFS URI that only Spark can resolve."""
    return f"viewfs://remote/files/{tmp_path.name}"


@pytest.fixture
def small_splits(session_options):
    """Configure Spark to read files in input splits of a few kilobytes."""
    with session_options(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "512",
        }
    ):
        yield


@pytest.fixture
def session_options(spark):
    """Return a context manager that temporarily overrides Spark configuration options."""

    @contextmanager
    def override_conf(options: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in options}
        for key, value in options.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf
