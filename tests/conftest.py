"""Shared fixtures. All tests use one local SparkSession that writes to pytest's temp directory."""

import os
from pathlib import Path

import pytest

from sparkmart.operators.relations import new_schema
from sparkmart.plans.inputs import input_path, read_input
from sparkmart.session import BROADCAST_BYTES, BUCKETS, GROUP_ROWS, build_session
from sparkmart.workspace import create_local_dataframe
from tests.awkward_tables import write_tables
from tests.support import settings

# Tests run many small plans once each, so full JIT optimization never pays off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            BUCKETS: "2",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class InputFolders(dict):
    """Input directories by name. Looking up "given" skips the test if `TEST_DATA_DIR` is unset."""

    def __missing__(self, name: str) -> str:
        if name != "given":
            raise KeyError(name)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def inputs(spark, tmp_path_factory) -> dict[str, str]:
    """Return the input directories: sample data ("given"), edge cases ("awkward") and "empty"."""
    return InputFolders(
        awkward=write_tables(tmp_path_factory.mktemp("awkward")),
        empty=write_tables(tmp_path_factory.mktemp("empty"), empty=True),
    )


@pytest.fixture(scope="session")
def earlier_input(spark, inputs, tmp_path_factory) -> str:
    """Write a snapshot of the edge-case ledger without its later batches and return its path."""
    snapshot_dir = str(tmp_path_factory.mktemp("earlier"))
    filters_by_table = {
        "postings": "batch_no < 10",
        "account_extracts": "month(extracted_at) < 3",
        "branches": "true",
    }
    for table, condition in filters_by_table.items():
        df = read_input(spark, inputs["awkward"], table).where(condition)
        df.write.parquet(input_path(snapshot_dir, table))
    return snapshot_dir


@pytest.fixture
def schema(spark) -> str:
    """Create an empty, isolated database schema for the test."""
    return new_schema(spark, "test")


@pytest.fixture(params=["as_small", "as_large"])
def any_size(request, spark):
    """Run a test twice: with default settings, and with the large-input code paths forced.

    The second run lowers the thresholds so nothing is small enough to broadcast or sort whole.
    """
    large_input_conf = {
        BROADCAST_BYTES: "0",
        GROUP_ROWS: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_input_conf if request.param == "as_large" else {}):
        yield


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda ddl, *rows: create_local_dataframe(spark, rows, ddl)
