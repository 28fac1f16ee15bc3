import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from cartlake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, append_rows, settings


@pytest.fixture(scope="session")
def spark():
    """Create a session with a non-UTC time zone, since results must not depend on the session time zone."""
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    session = build_session("cartlake-tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def shuffles(spark, monkeypatch, like_a_cluster) -> list[tuple[set[str], str]]:
    """Capture the input columns and arguments of each shuffle in the query plan of every Parquet write."""
    exchanges = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        for columns, arguments in re.findall(
            r"\) Exchange\nInput (.*)\nArguments: (.*)", plan
        ):
            exchanges.append((set(re.findall(r"(\w+)#", columns)), arguments))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return exchanges


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return append_rows(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return append_rows(tmp_path_factory.mktemp("empty"))
