from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from skyledger.session import CHECKPOINT_SETTING, build_session
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "skyledger tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Create a data directory with two stations and otherwise empty tables for the test to fill."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def listed_folders(monkeypatch) -> list[str]:
    """Record every path passed to ``DataFrameReader.parquet`` during the test."""
    recorded_paths = []
    original_parquet = DataFrameReader.parquet

    def record_and_read(reader, *paths, **options):
        recorded_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", record_and_read)
    return recorded_paths


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
