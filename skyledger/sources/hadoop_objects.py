"""List, read and write objects on any Hadoop file system using Spark's built-in data sources.

File contents stay on the executors. As with any Spark table, the driver holds the file index
and commits output by renaming.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain, compress
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyledger.session import resolve_path
from skyledger.sources import layout, paths
from skyledger.sources.layout import ListingEntry

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Matches a URI's scheme and authority, which Hadoop does not format consistently.
_URI_PREFIX_PATTERN = r"\A[^:/]+:(//[^/]*)?"
_MAX_CONCURRENT_REQUESTS = 32
_RENAME_BATCH_SIZE = 10_000


def read_files(
    spark: SparkSession,
    root: str,
    relative_paths: Sequence[str],
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read metadata and ``content`` of non-empty files at or below ``relative_paths`` in ``root``.

    Files are opened only if ``content`` is used. A streaming ``reader`` accepts only one path.
    """
    reader = (reader or spark.read).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    load_paths = [f"{root}/{paths.escape_glob(path)}" for path in relative_paths]
    files_df = reader.load(
        load_paths[0] if len(load_paths) == 1 else load_paths, recursiveFileLookup=True
    )
    return files_df.select(
        _relative_path(spark, root),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("body_bytes"),
        "content",
    )


def list_objects(paths_df: DataFrame, root: str) -> DataFrame:
    """Prune ``paths_df`` to the requested date folders, then have Spark list them in parallel."""
    spark = paths_df.sparkSession

    def expand_entry(entry: ListingEntry) -> list[ListingEntry]:
        if entry.days is None:
            return [entry]
        file_system, folder = resolve_path(spark, f"{root}/{entry.file_path}")
        if not file_system.isDirectory(folder):
            return [ListingEntry(entry.file_path, None)]
        return list(
            filter(
                None, map(entry.child, paths.list_children(spark, folder.toString()))
            )
        )

    entries = [
        ListingEntry(*row)
        for row in paths_df.collect()
        if not layout.is_hidden(row.file_path)
    ]
    while any(entry.days is not None for entry in entries):
        entries = list(chain.from_iterable(_map_in_threads(expand_entry, entries)))
    relative_paths = [entry.file_path for entry in entries]
    exists_mask = _map_in_threads(
        lambda path: paths.exists(spark, f"{root}/{path}"), relative_paths
    )
    listing_df = read_files(
        spark, root, list(compress(relative_paths, exists_mask))
    ).drop("content")
    return listing_df.unionByName(_list_empty_files(listing_df, root))


def with_contents(listing_df: DataFrame, root: str) -> DataFrame:
    """Add ``content`` to a listing, opening only the listed files and shuffling no content."""
    relative_paths = (
        listing_df.filter("body_bytes > 0").select("file_path").toArrow()[0].to_pylist()
    )
    empty_files_df = listing_df.filter("body_bytes = 0").withColumn(
        "content", F.lit(b"")
    )
    return read_files(listing_df.sparkSession, root, relative_paths).unionByName(
        empty_files_df
    )


def write_objects(objects_df: DataFrame, root: str) -> None:
    """Write each ``body`` to its own staging file on the executors, then rename to ``file_path``.

    The text writer appends a line separator to every row. To preserve bodies byte for byte, they
    are grouped by their last character, which is stripped and used as that group's separator.
    """
    spark = objects_df.sparkSession
    with paths.scratch_folder(spark, within=root) as staging_dir:
        objects_df.selectExpr(
            "file_path",
            "sha2(file_path, 256) AS draft",
            "left(body, length(body) - 1) AS value",
            "right(body, 1) AS ending",
        ).write.parquet(f"{staging_dir}/rows")
        staged_df = spark.read.parquet(f"{staging_dir}/rows")
        for (last_char,) in (
            staged_df.select("ending").filter("ending != ''").distinct().collect()
        ):
            group_df = staged_df.filter(F.col("ending") == last_char).select(
                "draft", "value"
            )
            writer = group_df.write.mode("append").partitionBy("draft")
            writer.text(f"{staging_dir}/drafts", compression="none", lineSep=last_char)

        def commit_object(row: Row) -> None:
            partition_dir = f"{staging_dir}/drafts/draft={row.draft}"
            if not row.ending:
                file_system, empty_path = resolve_path(
                    spark, f"{partition_dir}/part-empty"
                )
                file_system.create(empty_path).close()
            (part_file,) = [
                name
                for name in paths.list_children(spark, partition_dir)
                if name.startswith("part-")
            ]
            paths.commit_file(
                spark, f"{partition_dir}/{part_file}", f"{root}/{row.file_path}"
            )

        for batch in batched(
            staged_df.drop("value").toLocalIterator(), _RENAME_BATCH_SIZE
        ):
            _map_in_threads(commit_object, batch)


def _relative_path(spark: SparkSession, root: str) -> Column:
    """Return the ``path`` column relative to ``root``, aliased as ``file_path``."""
    prefix = re.sub(_URI_PREFIX_PATTERN, "", paths.qualify_path(spark, root)).rstrip(
        "/"
    )
    absolute_path = F.regexp_replace("path", _URI_PREFIX_PATTERN, "")
    return F.substr(absolute_path, F.lit(len(prefix) + 2)).alias("file_path")


def _list_empty_files(listing_df: DataFrame, root: str) -> DataFrame:
    """List zero-byte files, which appear in a scan's file index but produce no rows."""
    spark = listing_df.sparkSession

    def get_modified_millis(relative_path: str) -> int:
        file_system, path = resolve_path(spark, f"{root}/{relative_path}")
        return file_system.getFileStatus(path).getModificationTime()

    input_files = pa.table(
        {"path": pa.array(map(unquote, listing_df.inputFiles()), pa.string())}
    )
    input_files_df = spark.createDataFrame(input_files).select(
        _relative_path(spark, root)
    )
    empty_paths = [
        path
        for (path,) in input_files_df.join(
            listing_df, "file_path", "left_anti"
        ).collect()
    ]
    rows = list(zip(empty_paths, _map_in_threads(get_modified_millis, empty_paths)))
    return spark.createDataFrame(rows, "file_path string, millis bigint").selectExpr(
        "file_path", "timestamp_millis(millis) AS modified_at", "0L AS body_bytes"
    )


def _map_in_threads(func: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))
