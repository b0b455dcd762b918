import pytest

from emberdesk.jobs import JOBS
from emberdesk.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, data_folder, settings, write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # A zone with a DST gap at midnight exposes conversions through the session time zone.
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    # The inputs are tiny, so full JIT optimization would cost more than it saves.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    """Write synthetic tables with nulls, ties, boundary values and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def run(spark, tmp_path):
    """Run a job by name on tables given as lists of rows."""
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path / job_name, **tables)
    )
