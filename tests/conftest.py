import os

import pytest

from reelspark.session import build_session
from tests.awkward import generate_edge_case_inputs
from tests.support import assert_scalable_plan, write_inputs


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to catch jobs that let the session zone shift timestamps.
    session = build_session(
        "reelspark-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            # Full JIT optimisation and checksum files are not worth the overhead on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "root")


@pytest.fixture
def scalable_writes(spark, monkeypatch) -> None:
    """Assert that every DataFrame written or staged during a test has a scalable query plan."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget

    def get_checked_writer(df):
        assert_scalable_plan(df)
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(get_checked_writer))
