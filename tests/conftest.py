"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from patronage.session import build_session

pytest.register_assert_rewrite("tests.support")

# The suite runs thousands of tiny jobs, so startup overhead dominates the runtime.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn400m"
)
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.leafNodeDefaultParallelism": "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "patronage-tests",
        master="local[*]",
        settings={
            **FAST_STARTUP_CONF,
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss: drop all shuffle output and cached blocks after each Parquet write."""
    jsc = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet

    def write_and_simulate_executor_loss(writer, path):
        original_write(writer, path)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs().keySet():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not (path := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(path)


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")
