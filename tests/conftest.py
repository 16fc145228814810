import os

import pytest

from tallyseal.cli import main
from tallyseal.session import start_session
from tests.clean_tables import CLEAN_TABLES
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with a DST transition in the reporting period to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
            # The suite runs many small jobs, so compilation time dominates execution time.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.01"
    )
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def clean_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("clean"), CLEAN_TABLES)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = {
        name: rows if name == "metric_registry" else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def tallyseal(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code, stdout and stderr."""

    def run(command):
        exit_code = main(command.split(), spark)
        return exit_code, *capsys.readouterr()

    return run
