import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests.compare import duck_views


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ingestkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ingestkit-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    duck_views(con, tables)
    return con


@pytest.fixture(scope="session")
def duck_odd(odd_tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    duck_views(con, odd_tables)
    return con
