"""Queries over host heartbeat metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import hosts
from skyledger.sources.tables import InputReader


def host_warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hourly warnings into one incident per continuous period of high resource usage."""
    return hosts.sessionize_warnings(InputReader(spark, data_dir).table("host_samples"))
