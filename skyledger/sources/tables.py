"""Readers for the inputs in a data folder.

A table is ``<data_dir>/<name>.parquet``, either a single file or a folder. Landed files may be
packed into such a table or left as raw files under ``<data_dir>/raw/``; the table takes precedence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from copy import copy
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions import documents
from skyledger.functions.arrays import evaluate_once
from skyledger.functions.text import message
from skyledger.operators import weather_files
from skyledger.schemas import DEPARTURE_PAGE_SCHEMA, TABLE_SCHEMAS
from skyledger.sources import archives, hadoop_objects, layout, objects, paths
from skyledger.sources.stores import Table, no_rows, overwrite_table

# The landing area under ``raw/`` that each table falls back to.
_LANDING_FOLDERS = {
    "observations": "metar",
    "sensor_readings": "sensor_archives",
    "market_events": "markets",
    "departure_pages": "departures",
}


class InputReader:
    """Reads the inputs in ``data_dir`` with their declared schemas, in batch or streaming mode.

    A landed file that cannot be decoded raises an error. If a ``quarantine`` folder is given, the
    file is instead recorded there under its table's name and skipped, so it loads once repaired.
    With ``landed_only``, packed tables are ignored. If set, ``batch_bytes`` is the approximate
    input size limit of each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        streaming: bool = False,
        quarantine: str | None = None,
        landed_only: bool = False,
        batch_bytes: int | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.streaming = streaming
        self.quarantine = quarantine
        self.landed_only = landed_only
        self.batch_bytes = batch_bytes
        self._only_files: DataFrame | None = None
        if not paths.exists(spark, self.data_dir):
            raise FileNotFoundError(f"No data folder at {data_dir}")

    def table(self, name: str) -> DataFrame:
        """Read the table ``name``. Some tables fall back to landed files if they do not exist."""
        fallback_readers = {
            "observations": self._landed_observations,
            "sensor_readings": self._landed_sensor_readings,
            "market_events": self._landed_events,
            "market_history": self._no_history,
            "departure_pages": self._landed_departure_pages,
        }
        if name in fallback_readers and not self._is_packed(name):
            return fallback_readers[name]()
        path = f"{self.data_dir}/{name}.parquet"
        if self.streaming:
            path = paths.to_stream_path(self.spark, path)
        elif self._only_files is not None:
            return self._part_of_table(name)
        return self._reader().schema(TABLE_SCHEMAS[name]).parquet(path)

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, in the order given."""
        return [self.table(name) for name in names]

    def files_of(self, *tables: str, areas: Sequence[str] = ()) -> DataFrame:
        """List the files backing the given tables and lake areas, with their data ``folder``.

        No file is opened, so this is a cheap way to detect changed inputs.
        """
        packed_tables = [name for name in tables if self._is_packed(name)]
        landing_areas = [
            _LANDING_FOLDERS[name]
            for name in _LANDING_FOLDERS.keys() & set(tables) - set(packed_tables)
        ]
        if self._is_packed("lake_files") and (areas or "metar" in landing_areas):
            packed_tables, areas = [*packed_tables, "lake_files"], ()
        table_paths = [f"{name}.parquet" for name in packed_tables]
        table_files_df = hadoop_objects.read_files(
            self.spark, self.data_dir, table_paths
        ).drop("content")
        folders = [
            name
            for area in {*landing_areas, *areas}
            for name in self._folders([area], True)
        ]
        listing_df = self._union(
            [table_files_df, *map(self._listing, folders)], layout.LISTING_SCHEMA
        )
        return listing_df.withColumn("folder", F.lit(self.data_dir))

    def limited_to(self, files_df: DataFrame) -> InputReader:
        """Return a copy of this reader restricted to ``files_df``, a subset of :meth:`files_of`."""
        reader = copy(self)
        reader._only_files = files_df.filter(F.col("folder") == self.data_dir).drop(
            "folder"
        )
        return reader

    def quarantined(self, name: str) -> DataFrame:
        """Return the ``file_path`` of each landed file quarantined by the table's last read."""
        return Table(self.spark, f"{self.quarantine}/{name}", "file_path string").read()

    def lake(
        self, *areas: str, may_be_absent: bool = False, chosen: DataFrame | None = None
    ) -> DataFrame:
        """Read the text objects under ``raw/<area>/`` for the given areas, or all by default.

        Passing a DataFrame of ``chosen`` paths skips the folder listing, and no other object's
        body is read or shuffled.
        """
        if self._is_packed("lake_files"):
            area_filters = [
                F.col("file_path").startswith(f"raw/{area}/") for area in areas
            ]
            return _filter_files(
                chosen,
                self.table("lake_files").filter(reduce(or_, area_filters or ["true"])),
            )
        folder_dfs = [
            self._tree(folder, chosen) for folder in self._folders(areas, may_be_absent)
        ]
        return self._union(folder_dfs, TABLE_SCHEMAS["lake_files"])

    def lake_listing(
        self,
        *areas: str,
        may_be_absent: bool = False,
        days: Iterable[date] | None = None,
    ) -> DataFrame:
        """Like :meth:`lake`, but return ``body_bytes`` instead of each body and open no file.

        If ``days`` is given, all other date folders are pruned. A packed lake has no date folders.
        """
        if self._is_packed("lake_files"):
            return (
                self.lake(*areas)
                .withColumn("body_bytes", F.octet_length("body"))
                .drop("body")
            )
        listings = [
            self._listing(folder, days)
            for folder in self._folders(areas, may_be_absent)
        ]
        return self._union(listings, layout.LISTING_SCHEMA)

    def station_day_listing(self, area: str, station_days_df: DataFrame) -> DataFrame:
        """Like :meth:`lake_listing`, but pruned to the given ``station_id`` and ``day`` pairs."""
        if self._is_packed("lake_files"):
            return self.lake_listing(area)
        folder = F.concat(F.lit(f"raw/{area}/"), "station_id", F.lit("/")).alias(
            "file_path"
        )
        days = F.collect_set(F.col("day").cast("string")).alias("days")
        return objects.list_objects(
            station_days_df.groupBy(folder).agg(days), self.data_dir, levels=1
        )

    def pages(self, product: str) -> DataFrame:
        """Read the scraped web pages for one product."""
        return self.table("scraped_pages").filter(F.col("product") == product)

    def sensor_archives(self) -> DataFrame:
        """Decode ``raw/sensor_archives/<feed>/*.gz``, with an error row per unreadable archive."""
        area, relative_paths = "raw/sensor_archives", [""]
        if self._only_files is not None:
            selected_files = self._listing(f"{area}/").collect()
            relative_paths = [
                row.file_path.removeprefix(f"{area}/") for row in selected_files
            ]
        return archives.decode_archives(
            hadoop_objects.read_files(
                self.spark, f"{self.data_dir}/{area}", relative_paths, self._reader()
            )
            .drop("body_bytes")
            .filter("endswith(file_path, '.gz')")
            .withColumnsRenamed(
                {"file_path": "source_file", "modified_at": "published_at"}
            )
        )

    def _reader(self):
        if not self.streaming:
            return self.spark.read
        options = {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        return self.spark.readStream.options(**options)

    def _part_of_table(self, name: str) -> DataFrame:
        """Read a table's selected files, collecting their paths as any scan's file index does."""
        table_path = f"{name}.parquet"
        table_files_df = self._only_files.filter(
            F.substring_index("file_path", "/", 1) == table_path
        )
        relative_paths = [
            row.file_path for row in table_files_df.select("file_path").collect()
        ]
        if not relative_paths:
            return self._union([], TABLE_SCHEMAS[name])
        options = (
            {}
            if relative_paths == [table_path]
            else {"basePath": f"{self.data_dir}/{table_path}"}
        )
        files = [
            f"{self.data_dir}/{paths.escape_glob(file)}" for file in relative_paths
        ]
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .options(**options)
            .parquet(*files)
        )

    def _is_packed(self, name: str) -> bool:
        return not self.landed_only and paths.exists(
            self.spark, f"{self.data_dir}/{name}.parquet"
        )

    def _folders(self, areas: Sequence[str], may_be_absent: bool) -> list[str]:
        requested = [f"raw/{area}/" for area in areas] or ["raw/"]
        existing = [
            name
            for name in requested
            if paths.exists(self.spark, f"{self.data_dir}/{name}")
        ]
        if not (existing or may_be_absent):
            raise FileNotFoundError(
                f"{self.data_dir} has neither lake_files.parquet nor {requested}"
            )
        return existing

    def _union(self, dfs: list[DataFrame], schema: str) -> DataFrame:
        if not dfs:
            return no_rows(self.spark, StructType.fromDDL(schema))
        return reduce(DataFrame.unionByName, dfs)

    def _listing(self, folder: str, days: Iterable[date] | None = None) -> DataFrame:
        if self._only_files is not None:
            return self._only_files.filter(F.col("file_path").startswith(folder))
        prefix_df = self.spark.range(1, numPartitions=1).withColumn(
            "file_path", F.lit(folder)
        )
        return objects.list_objects(
            _with_days_filter(days, prefix_df),
            self.data_dir,
            layout.get_subfolder_depth(folder),
        )

    def _tree(self, folder: str, chosen: DataFrame | None = None) -> DataFrame:
        if self.streaming:
            return objects.read_object_stream(
                self.spark, self.data_dir, folder, self._reader()
            )
        if chosen is None:
            return objects.with_bodies(self._listing(folder), self.data_dir)
        paths_df = (
            chosen.select("file_path")
            .filter(F.col("file_path").startswith(folder))
            .distinct()
        )
        listing_df = objects.list_objects(
            _with_days_filter(None, paths_df), self.data_dir
        )
        return objects.with_bodies(listing_df, self.data_dir)

    def _readable(self, name: str, decoded_df: DataFrame, path_col: str) -> DataFrame:
        """Return the rows without an ``error``. Quarantine the rest if configured, else raise."""
        if self.quarantine:
            invalid_df = decoded_df.filter("error IS NOT NULL").select(
                path_col, "error"
            )
            overwrite_table(invalid_df, f"{self.quarantine}/{name}")
            return decoded_df.filter("error IS NULL").drop("error")
        read_error = F.raise_error(
            message("Cannot read the landed file %s: %s", path_col, "error")
        )
        return decoded_df.filter(
            F.when(F.isnull("error"), True).otherwise(read_error)
        ).drop("error")

    def _json_documents(self, name: str, area: str, schema: str) -> DataFrame:
        """Parse each JSON file in an area into one row, with ``file_path`` and ``modified_at``."""
        is_malformed = documents.parse_json_object("body", ["_none"]).isNull()
        files_df = self._tree(f"raw/{area}/").filter("endswith(file_path, '.json')")
        validated_df = files_df.withColumn(
            "error", F.when(is_malformed, "not one whole JSON object")
        )
        return (
            self._readable(name, validated_df, "file_path")
            .select(
                "file_path",
                "modified_at",
                evaluate_once(F.from_json("body", schema)).alias("document"),
            )
            .select("file_path", "modified_at", "document.*")
        )

    def _landed_observations(self) -> DataFrame:
        """Parse landed METAR files. A data folder with only polls so far has no observations."""
        files_df = self.lake("metar", may_be_absent=self._is_packed("weather_polls"))
        return weather_files.landed_observations(weather_files.route_files(files_df))

    def _landed_sensor_readings(self) -> DataFrame:
        return self._readable("sensor_readings", self.sensor_archives(), "source_file")

    def _landed_events(self) -> DataFrame:
        """Read landed event documents, treating each as one fetch made at its collection time."""
        events_df = self._json_documents(
            "market_events",
            "markets",
            f"{TABLE_SCHEMAS['market_events']}, collected_at_utc timestamp",
        )
        return events_df.withColumns(
            {
                "fetch_id": F.coalesce("fetch_id", F.xxhash64("file_path")),
                "fetched_at": F.coalesce(
                    "fetched_at", "collected_at_utc", "modified_at"
                ),
            }
        ).drop("file_path", "modified_at", "collected_at_utc")

    def _no_history(self) -> DataFrame:
        """Return an empty market history. The contract archive is only an optional fallback."""
        return no_rows(self.spark, StructType.fromDDL(TABLE_SCHEMAS["market_history"]))

    def _landed_departure_pages(self) -> DataFrame:
        pages_df = self._json_documents(
            "departure_pages", "departures", DEPARTURE_PAGE_SCHEMA
        )
        return pages_df.drop("modified_at")


def _with_days_filter(days: Iterable[date] | None, paths_df: DataFrame) -> DataFrame:
    day_strings = None if days is None else list(map(str, days))
    return paths_df.withColumn("days", F.lit(day_strings).cast("array<string>"))


def _filter_files(chosen: DataFrame | None, files_df: DataFrame) -> DataFrame:
    return (
        files_df if chosen is None else files_df.join(chosen, "file_path", "left_semi")
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition expensive-to-parse documents by ``key`` if the scan would leave most cores idle.

    Text compresses so well that one input split can take minutes to parse. A large table already
    has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, key)


def resolve_current_time(
    now: datetime | None, read_arrivals: Callable[[], DataFrame], time_col: str
) -> Column:
    """Return ``now`` if given, else the latest arrival time, so replays are deterministic."""
    return F.lit(now) if now else read_arrivals().select(F.max(time_col)).scalar()
