import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marketlake.operators import joins
from marketlake.session import build_session
from marketlake.sources import parquet
from marketlake.workspace import SHARED_FOLDER_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": warehouse,
        "spark.driver.memory": "4g",
    }
    session = build_session("tests", "local[4]", settings=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def at_scale(spark, monkeypatch) -> Iterator[None]:
    """Force large-table code paths on small data: no broadcast joins, salted hot keys and monthly partitions."""
    monkeypatch.setattr(parquet, "MONTHLY_FROM_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield
