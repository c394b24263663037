import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from roomtally.sources import commits, stored_table
from tests import awkward

# Each example runs a Spark job over many generated rows, so a few suffice and shrinking is too slow.
settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch code that converts wall-clock times via the session zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # I/O metrics come from the stage history, which evicts skipped stages first when full.
        .config("spark.ui.retainedStages", "100000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {name: table[:0] for name, table in awkward.tables().items()}
    return awkward.write(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def setting(spark):
    """Override Spark configuration values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a failure after a job writes the named table's files, just before the commit."""

    @contextmanager
    def fail_before_commit(table_name: str):
        def failing_commit(spark, table_dir, *args):
            if table_dir.endswith(f"/{table_name}"):
                raise OSError("stopped by the test")
            commits.commit(spark, table_dir, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(stored_table, "commit", failing_commit)
            yield

    return fail_before_commit
