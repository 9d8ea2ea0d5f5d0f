"""Access to stored sensor files, filtered by path before any file is opened.

A day has up to 288 cumulative snapshots, and most jobs need only the latest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.operators import snapshots
from skyledger.session import materialize
from skyledger.sources.stores import collect_partition_dates
from skyledger.sources.tables import InputReader


class SensorLake:
    """Sensor files merged across data folders, with later folders taking precedence for a path.

    If ``station_id`` is given, only that station's prefix is listed in each lake.
    """

    def __init__(self, *readers: InputReader, station_id: str | None = None):
        self._folders = readers
        self._area = f"sensor/{station_id}" if station_id else "sensor"

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        """List the snapshot and final files for ``days`` (default: all), without their bodies."""
        layers = (
            reader.lake_listing(self._area, may_be_absent=True, days=days)
            for reader in self._folders
        )
        return _select_sensor_files(layers, days)

    def files_of(self, station_days_df: DataFrame) -> DataFrame:
        """Like :meth:`files`, but limited to the given ``station_id`` and ``day`` pairs."""
        layers = (
            reader.station_day_listing("sensor", station_days_df)
            for reader in self._folders
        )
        files_df = _select_sensor_files(
            layers, collect_partition_dates(station_days_df, "day")
        )
        return files_df.join(station_days_df, snapshots.STATION_DAY, "left_semi")

    def opened(self, files_df: DataFrame) -> DataFrame:
        """Read the file at each row's ``file_path`` and add its contents as ``body``."""
        files_df = materialize(files_df, "chosen-files")
        objects_df = _merge_layers(
            reader.lake(self._area, may_be_absent=True, chosen=files_df)
            for reader in self._folders
        )
        return files_df.join(objects_df.select("file_path", "body"), "file_path")


def _select_sensor_files(
    layers: Iterable[DataFrame], days: Sequence[date] | None
) -> DataFrame:
    listing_df = _merge_layers(layers).drop("body_bytes")
    if days is None:
        return snapshots.filter_sensor_files(listing_df)
    files_df = snapshots.filter_sensor_files(
        listing_df.filter(snapshots.path_may_match_days(days))
    )
    return files_df.filter(files_df["day"].isin(list(days)))


def _merge_layers(layers: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, layer: acc.join(layer, "file_path", "left_anti").unionByName(layer),
        layers,
    )
