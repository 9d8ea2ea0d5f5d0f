"""Reference tables for streaming jobs, cached in the job directory across batches.

Each table is refreshed only when the listing of its input files changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from skyledger.operators import signals
from skyledger.plans.forecasts import load_valid_replies
from skyledger.plans.markets import station_contracts
from skyledger.sources.arrivals import load_or_rebuild_table
from skyledger.sources.observed import RiseStore, TemperatureStore
from skyledger.streaming.runner import StreamJob

_MARKET_TABLES = ("market_events", "market_history", "stations")


def catalog(job: StreamJob) -> DataFrame:
    """Load the contract catalog."""
    build = partial(station_contracts, job.spark, job.static.data_dir)
    return load_or_rebuild_table(
        job.static.files_of(*_MARKET_TABLES), f"{job.root}/catalog", build
    )


def fair_values(job: StreamJob) -> DataFrame:
    """Load the fair value of each contract in each forecast that passes validation."""

    def build() -> DataFrame:
        return signals.fair_values(load_valid_replies(job.spark, job.static.data_dir))

    input_files = job.static.files_of(
        "forecast_replies", *_MARKET_TABLES, areas=["bulletin"]
    )
    return load_or_rebuild_table(input_files, f"{job.root}/fair_values", build)


def load_rise_model(job: StreamJob) -> DataFrame:
    """Load the blended rise model built from all observations."""

    def build() -> DataFrame:
        rise_store = RiseStore(job.spark, f"{job.root}/rises")
        rise_store.catch_up_with_observations(job.static)
        return rise_store.current_model()

    input_files = job.static.files_of("observations", "stations")
    return load_or_rebuild_table(input_files, f"{job.root}/model", build)


def load_temperatures(job: StreamJob, days: DataFrame) -> DataFrame:
    """Load observed temperatures and their first arrival times per ``local_date`` in ``days``."""
    store = TemperatureStore(job.spark, f"{job.root}/temperatures")
    store.catch_up_with_observations(job.static)
    return store.on_days_of(days)
