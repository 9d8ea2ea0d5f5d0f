"""Detect unprocessed input files by comparing file listings between runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize
from skyledger.sources import layout, paths
from skyledger.sources.stores import Table


class FileChanges(NamedTuple):
    """All ``listed`` files and their differences from the last successful run.

    A file whose size or modification time changed appears in both ``new`` and ``gone``. Detection
    does not use a time watermark, so late-arriving files with old timestamps are still picked up.
    """

    listed: DataFrame
    new: DataFrame
    gone: DataFrame
    is_first_run: bool

    def has_new(self, table: str) -> bool:
        """Return whether any file of the Parquet ``table`` is new or modified."""
        return not self.new.filter(
            F.col("file_path").startswith(f"{table}.parquet")
        ).isEmpty()


@contextmanager
def changes_since_last_run(files: DataFrame, ledger_path: str) -> Iterator[FileChanges]:
    """Diff a file listing against the ledger, and update the ledger only if the block succeeds."""
    ledger = Table(
        files.sparkSession, ledger_path, f"{layout.LISTING_SCHEMA}, folder string"
    )
    current_df = materialize(files, "input-files")
    previous_df = ledger.read()
    join_keys = ledger.schema.names
    yield FileChanges(
        current_df,
        new=current_df.join(previous_df, join_keys, "left_anti"),
        gone=previous_df.join(current_df, join_keys, "left_anti"),
        is_first_run=not paths.exists(files.sparkSession, f"{ledger_path}/_RECORDED"),
    )
    ledger.replace(current_df)
    paths.write_marker(files.sparkSession, f"{ledger_path}/_RECORDED")


def load_or_rebuild_table(
    files: DataFrame, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of ``build_fn``, cached at ``path`` and rebuilt when ``files`` change."""
    spark = files.sparkSession
    fingerprint = "%s files, %s" % tuple(
        files.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    )
    if paths.read_marker(spark, f"{path}/_MADE_FROM") != fingerprint:
        build_fn().write.mode("overwrite").parquet(path)
        paths.write_marker(spark, f"{path}/_MADE_FROM", fingerprint)
    return spark.read.parquet(path)
