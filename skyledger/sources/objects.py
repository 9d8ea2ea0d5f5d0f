"""Read and write trees of text objects as ``file_path``, ``modified_at`` and ``body`` rows.

Tasks list, read and write objects directly when they can open the file system themselves. This
applies to mounted folders and to any scheme added to ``spark.skyledger.directSchemes``. All other
paths go through Hadoop, using the session's configuration and credentials.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyledger.sources import hadoop_objects, layout, paths
from skyledger.sources.layout import ListingEntry

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(layout)

DIRECT_SCHEMES_CONF_KEY = "spark.skyledger.directSchemes"

_MAX_BATCH_BYTES = 8 << 20
_MAX_BATCH_ENTRIES = 10_000
_ENTRY_ARROW_TYPES = [
    pa.string(),
    pa.list_(pa.string()),
    pa.timestamp("us", "UTC"),
    pa.int64(),
]
_ENTRY_SCHEMA = (
    "file_path string, days array<string>, modified_at timestamp, body_bytes bigint"
)

BatchIterator = Iterator[pa.RecordBatch]


def list_objects(paths_df: DataFrame, root: str, levels: int = 0) -> DataFrame:
    """List ``file_path``, ``modified_at`` and ``body_bytes`` for selected files under ``root``.

    ``paths_df`` has the columns ``file_path`` (a folder if it ends in a slash) and ``days``. Date
    folders not in ``days`` are pruned, unless ``days`` is null. Missing paths are skipped.

    The first ``levels`` of subfolders are listed one level at a time and repartitioned, so no single
    task lists an entire area or station. No files are opened. Zero-byte files are included,
    because a day's latest snapshot can be empty.
    """
    spark = paths_df.sparkSession
    entries_df = paths_df.select("file_path", "days")
    if not _uses_direct_access(spark, root):
        return hadoop_objects.list_objects(entries_df, root)
    root_uri = paths.qualify_path(spark, root)
    num_partitions = spark.sparkContext.defaultParallelism
    for level in range(levels + 1):
        list_fn = partial(_list_entries, root_uri, level == levels)
        entries_df = entries_df.repartition(num_partitions, "file_path").mapInArrow(
            list_fn, _ENTRY_SCHEMA
        )
    return entries_df.drop("days").repartition(num_partitions, "file_path")


def with_bodies(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the ``body`` of each listed file, in batches of a few megabytes."""
    spark = listing_df.sparkSession
    listing_df = listing_df.select("file_path", "modified_at", "body_bytes")
    if not _uses_direct_access(spark, root):
        return _to_object_rows(hadoop_objects.with_contents(listing_df, root))
    read_fn = partial(_read_contents, paths.qualify_path(spark, root))
    return _to_object_rows(
        listing_df.mapInArrow(read_fn, f"{layout.LISTING_SCHEMA}, content binary")
    )


def read_object_stream(
    spark: SparkSession, root: str, folder: str, reader: DataStreamReader
) -> DataFrame:
    """Read the objects under ``root/folder`` as a stream. Zero-byte files are skipped."""
    return _to_object_rows(hadoop_objects.read_files(spark, root, [folder], reader))


def write_objects(objects_df: DataFrame, root: str) -> None:
    """Write each row's ``body`` to ``root/file_path``, overwriting any existing object.

    Tasks write in parallel. Each write is atomic and its path comes from the row, so task
    retries are idempotent. ``file_path`` must be unique.
    """
    spark = objects_df.sparkSession
    path = F.col("file_path")
    traversal_error = F.raise_error(
        F.concat(F.lit("Object path leaves its root: "), path)
    )
    validated_path = F.when(
        F.array_contains(F.split(path, "/"), ".."), traversal_error
    ).otherwise(path)
    objects_df = objects_df.select(validated_path.alias("file_path"), "body")
    if not _uses_direct_access(spark, root):
        hadoop_objects.write_objects(objects_df, root)
        return
    write_fn = partial(_put_objects, paths.qualify_path(spark, root))
    objects_df.mapInArrow(write_fn, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def _uses_direct_access(spark: SparkSession, root: str) -> bool:
    scheme = paths.qualify_path(spark, root).partition(":")[0]
    return scheme in spark.conf.get(DIRECT_SCHEMES_CONF_KEY, "file").split(",")


def _to_object_rows(files_df: DataFrame) -> DataFrame:
    body = F.make_valid_utf8(F.col("content").cast("string"))
    return files_df.select("file_path", "modified_at", body.alias("body"))


def _read_contents(root_uri: str, batches: BatchIterator) -> BatchIterator:
    file_system, base_path = open_root(root_uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), 1):
            with file_system.open_input_file(f"{base_path}/{path}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _MAX_BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents)
                )
                contents, buffered_bytes = [], 0


def open_root(root_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified folder URI to the PyArrow file system and base path tasks use."""
    file_system, base_path = fs.FileSystem.from_uri(
        quote(root_uri.replace("s3a:", "s3:", 1), "/:@")
    )
    return file_system, base_path.rstrip("/")


def _list_entries(
    root_uri: str, to_the_end: bool, batches: BatchIterator
) -> BatchIterator:
    """Expand each folder into its direct children, or recursively into files if ``to_the_end``."""
    file_system, base_path = open_root(root_uri)

    def expand_entry(entry: ListingEntry) -> Iterator[ListingEntry]:
        if entry.body_bytes is not None:
            yield entry
            return
        path = f"{base_path}/{entry.file_path}".rstrip("/")
        selector = (
            fs.FileSelector(path, allow_not_found=True) if entry.is_folder else [path]
        )
        for info in file_system.get_file_info(selector):
            relative_path = info.path[len(base_path) + 1 :]
            if info.is_file and not layout.is_hidden(relative_path):
                yield ListingEntry(relative_path, None, info.mtime, info.size)
            elif (
                entry.is_folder
                and not info.is_file
                and (child := entry.child(info.base_name))
            ):
                yield from expand_entry(child) if to_the_end else [child]

    entries = (ListingEntry(**row) for batch in batches for row in batch.to_pylist())
    for chunk in batched(
        (expanded for e in entries for expanded in expand_entry(e)), _MAX_BATCH_ENTRIES
    ):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), _ENTRY_ARROW_TYPES)),
            list(ListingEntry._fields),
        )


def _put_objects(root_uri: str, batches: BatchIterator) -> BatchIterator:
    file_system, base_path = open_root(root_uri)
    for batch in batches:
        for row in batch.to_pylist():
            with whole_file(file_system, f"{base_path}/{row['file_path']}") as stream:
                stream.write(row["body"].encode())
        yield batch.select(["file_path"])


@contextmanager
def whole_file(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream whose content appears atomically at ``path`` when the block exits.

    Object store uploads are already atomic; local and HDFS writes need a temporary file and rename.
    """
    write_path = path
    if file_system.type_name in ("local", "hdfs"):
        folder = posixpath.dirname(path)
        file_system.create_dir(folder)
        write_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with file_system.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if write_path != path:
        file_system.move(write_path, path)
