from __future__ import annotations

import os

import duckdb
import pytest
from pyspark import cloudpickle

from tideline import build_session
from tideline.operators import intervals, ranges, rescues, sessions
from tideline.sources.tables import SCHEMAS

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tideline-tests", "local[8, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module", autouse=True)
def shipped_by_value(request):
    """Pickle the test module's functions and classes by value, since workers cannot import it."""
    cloudpickle.register_pickle_by_value(request.module)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def finely_split(monkeypatch):
    """Lower the size thresholds so small inputs split into many ranges and blocks, like large ones."""
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 1)
    monkeypatch.setattr(sessions, "BLOCK_GAPS", 3)
    monkeypatch.setattr(intervals, "TILE_RUN", 2)
    monkeypatch.setattr(rescues, "QUEUE_ROWS", 3)
