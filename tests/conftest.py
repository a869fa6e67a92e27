"""Shared fixtures for the Spark session, input directories and sinks."""

import os
import uuid
from pathlib import Path

import pytest

from formhouse.session import build_session
from formhouse.sinks.catalog import Warehouse
from formhouse.sinks.lake import Lake
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, so that timestamp shifts fail tests."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # The tables are tiny, so AQE would otherwise coalesce each write into a single task.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory that contains the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of small tables in which nearly every value is an edge case."""
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory in which every input table is empty."""
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path):
    """Create an empty data lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))
