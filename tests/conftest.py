"""Shared fixtures. `TEST_DATA_DIR` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tests.odd_rows import edge_case_tables
from tests.rows import write_tables
from wattlake.session import create_session

# On small tables the JVM's optimizing compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn600m -XX:MetaspaceSize=512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session with a half-hour UTC offset and an April DST change to expose time zone dependencies."""
    session = create_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            # Local storage needs neither checksum files nor a Spark job to list a few hundred directories.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            # Split even small test tables across multiple tasks.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(sample_data, tmp_path_factory) -> str:
    """Write the smallest sample dataset with handcrafted edge-case rows added, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        on_top_of=sample_data / "sf0.001",
        **edge_case_tables(sample_data)
    )
