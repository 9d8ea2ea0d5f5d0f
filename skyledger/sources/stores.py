"""Parquet output tables, each with an explicit schema and a single writer."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources import paths

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A log partition is compacted after this many consecutive batches without a write to it.
COMPACTION_IDLE_BATCHES = 3
# A log without a partition column is partitioned by batch ID ranges of these sizes instead.
_COMPACTION_SPANS = (4096, 256, 16)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame.

    Unlike with ``createDataFrame([])``, the optimizer can eliminate joins against it.
    """
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, such as a previous run's quarantine, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_partition_dates(rows: DataFrame, day: str) -> list[date]:
    """Collect the distinct partition dates. One row per date is small enough for the driver."""
    return [row[day] for row in rows.select(day).distinct().collect()]


def filter_since_earliest(
    rows: DataFrame, reference_df: DataFrame, time_col: str
) -> DataFrame:
    """Keep rows whose ``time_col`` is null or at least its minimum in ``reference_df``.

    Computing the minimum reads few columns, and pushing it down as a literal lets a wide scan skip
    all older data. If ``reference_df`` is empty, no file is opened.
    """
    count, min_micros = reference_df.agg(
        F.count("*"), F.unix_micros(F.min(time_col))
    ).first()
    if not count:
        return rows.limit(0)
    is_recent = F.col(time_col) >= F.timestamp_micros(F.lit(min_micros).cast("bigint"))
    return rows.filter(is_recent | F.isnull(time_col))


class _Store:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        if paths.escape_glob(path) != path:
            raise ValueError(f"Spark would read this output path as a pattern: {path}")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _scan(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        return no_rows(self.spark, self.schema)


class Table(_Store):
    """An unpartitioned table."""

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first write."""
        return (
            self._scan(self.path)
            if paths.exists(self.spark, self.path)
            else self._no_rows()
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        overwrite_table(self._conform(rows), self.path)

    def insert_if_absent(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose ``keys`` are not in the table yet."""
        new_df = rows.join(self.read(), list(keys), "left_anti")
        self._conform(new_df).write.mode("append").parquet(self.path)


class _PartitionedStore(_Store):
    """A table partitioned by the ``day`` column, with crash-safe partition rewrites.

    Parquet has no transactions, so new data is first staged inside the table folder, and a commit
    marker describing the change is then published by a rename. From that point the change is
    committed: if the writer fails, the next process to open the table rolls it forward.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day: str | None
    ):
        super().__init__(spark, path, schema)
        self.day = day
        self._complete_change()

    def _commit(self, staged: str, **metadata) -> None:
        commit = {"staged": staged.removeprefix(self.path), **metadata}
        paths.write_marker(self.spark, f"{self.path}/_PENDING", json.dumps(commit))
        self._complete_change()

    def _complete_change(self) -> None:
        if marker := paths.read_marker(self.spark, f"{self.path}/_PENDING"):
            metadata = json.loads(marker)
            self._publish(self.path + metadata.pop("staged"), **metadata)
            paths.write_marker(self.spark, f"{self.path}/_PENDING")

    def _publish(self, staged: str, **metadata) -> None:
        """Apply a committed change to the table. Implementations must be idempotent."""
        raise NotImplementedError

    def _folders_of(self, rows: DataFrame) -> list[str]:
        value = F.coalesce(F.col(self.day).cast("string"), F.lit(_NULL_PARTITION))
        return sorted(
            f"{self.day}={day}" for (day,) in rows.select(value).distinct().collect()
        )

    def _scan_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read ``folders`` without listing any others, so cost does not grow with the table."""
        existing = [
            f"{self.path}/{name}"
            for name in paths.filter_existing(self.spark, self.path, folders)
        ]
        if not existing:
            return no_rows(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*existing)
        )


class DayTable(_PartitionedStore):
    """A table partitioned by the ``day`` column, which holds a date, a month or an hour index.

    A write lists, reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day: str,
        order: Sequence[str] = (),
    ):
        self.order = order
        super().__init__(spark, path, schema, day)

    def is_loaded(self) -> bool:
        """Return whether the initial load has completed."""
        return paths.exists(self.spark, f"{self.path}/_LOADED")

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the initial load completes."""
        return (
            self._conform(self._scan(self.path))
            if self.is_loaded()
            else self._no_rows()
        )

    def on_days_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that occur in ``rows``."""
        partitions = self._folders_of(rows) if self.is_loaded() else []
        return self._conform(self._scan_folders(partitions, self.schema))

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the partitions that occur in ``rows``, leaving all others unchanged."""
        writer = self._arranged(rows).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.day)
        if not self.is_loaded():
            paths.write_marker(self.spark, f"{self.path}/_LOADED")

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same partition and ``keys``.

        Existing rows that match ``withdrawn`` on partition and keys are deleted in the same commit.
        """
        if not self.is_loaded():
            self.replace_days(rows)
            return
        keys = [self.day, *keys]
        with paths.scratch_folder(self.spark, within=self.path) as staging_dir:
            self._conform(rows).write.parquet(f"{staging_dir}/new")
            changed_keys_df = self._scan(f"{staging_dir}/new").select(keys)
            if withdrawn is not None:
                changed_keys_df = changed_keys_df.union(withdrawn.select(keys))
            affected = self._folders_of(changed_keys_df)
            if not affected:
                return
            existing_df = self._scan_folders(affected, self.schema)
            existing_df.join(
                changed_keys_df.distinct(), keys, "left_anti"
            ).write.parquet(f"{staging_dir}/kept")
            non_empty = (
                affected
                if withdrawn is None
                else self._folders_of(self._staged_rows(staging_dir))
            )
            self._commit(staging_dir, emptied=sorted(set(affected) - set(non_empty)))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows`` in a single commit."""
        self.upsert(rows, keys=[], withdrawn=self.read())

    def insert_if_absent(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose ``keys`` are not in their partition yet (first write wins)."""
        if not self.is_loaded():
            self.replace_days(rows)
            return
        new_df = rows.join(self.on_days_of(rows), [self.day, *keys], "left_anti")
        self._arranged(new_df).write.mode("append").partitionBy(self.day).parquet(
            self.path
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort, so a small partition gets one file and a large one many tasks."""
        rebalanced_df = self._conform(rows).hint("rebalance", self.day)
        return rebalanced_df.sortWithinPartitions(self.day, *self.order)

    def _staged_rows(self, staged: str) -> DataFrame:
        return self._scan(f"{staged}/new", f"{staged}/kept")

    def _publish(self, staged: str, emptied: Sequence[str]) -> None:
        self.replace_days(self._staged_rows(staged))
        for partition in emptied:
            overwrite_table(self._no_rows().drop(self.day), f"{self.path}/{partition}")


class BatchLog(_PartitionedStore):
    """An append-only streaming sink, partitioned by ``day`` and then by micro-batch.

    Writes are idempotent: a batch replayed after a restart overwrites its own folders. An index
    records the folders written by each of the last few batches. A partition that drops out of the
    index is closed and compacted into its last batch's folder; late data simply reopens it.

    Without a ``day`` column, ranges of 16, 256 and 4,096 batches are compacted as they close. A
    year of five-minute batches then takes fewer than 80 folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day: str | None = None,
    ):
        super().__init__(spark, path, schema, day)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch and record its folders in the index."""
        rows = self._conform(rows)
        if self.day is None:
            partitions = [
                "/".join(
                    f"span_{size}={batch_id // size}" for size in _COMPACTION_SPANS
                )
            ]
            rows.write.mode("overwrite").parquet(
                f"{self.path}/{partitions[0]}/batch_id={batch_id}"
            )
        else:
            partitions = self._append_by_day(rows, batch_id)
        folders = [f"{partition}/batch_id={batch_id}" for partition in partitions]
        paths.write_marker(self.spark, self._index_entry(batch_id), json.dumps(folders))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole log, or one of the last ``COMPACTION_IDLE_BATCHES`` batches."""
        folders = [""] if batch_id is None else self._written_by(batch_id)
        return self._conform(self._with_batch_ids(folders))

    def before(self, batch_id: int, partitions_df: DataFrame) -> DataFrame:
        """Read the rows of earlier batches from the partitions that occur in ``partitions_df``."""
        return self._earlier_in(
            self._folders_of(partitions_df) if batch_id else [], batch_id
        )

    def through(self, batch_id: int, partitions_df: DataFrame) -> DataFrame:
        """Return the result of :meth:`before` plus all rows of this batch."""
        return self.read(batch_id).unionByName(self.before(batch_id, partitions_df))

    def history_of(self, batch_id: int, keys: Sequence[str]) -> DataFrame:
        """Return a batch's rows plus the earlier rows in its partitions with the same ``keys``."""
        batch_df = self.read(batch_id)
        return batch_df.unionByName(
            self.before(batch_id, batch_df).join(batch_df, list(keys), "left_semi")
        )

    def compact(self, batch_id: int) -> None:
        """Compact the partitions that just closed. Call this before the batch reads the log."""
        oldest_id = batch_id - COMPACTION_IDLE_BATCHES - 1
        recent_folders = [
            folder
            for n in range(oldest_id + 1, batch_id)
            for folder in self._written_by(n)
        ]
        open_partitions = {
            parent for folder in recent_folders for parent in _parent_folders(folder)
        }
        for last_folder in self._written_by(oldest_id):
            closed = [
                parent
                for parent in _parent_folders(last_folder)
                if parent not in open_partitions
            ][:1]
            closed_df = self._earlier_in(closed, batch_id)
            if len(set(map(posixpath.dirname, closed_df.inputFiles()))) > 1:
                with paths.scratch_folder(self.spark, within=self.path) as staging_dir:
                    closed_df.hint("rebalance").write.parquet(f"{staging_dir}/merged")
                    self._commit(
                        f"{staging_dir}/merged", closed=closed[0], last=last_folder
                    )

    def _append_by_day(self, rows: DataFrame, batch_id: int) -> list[str]:
        """Write a batch and return its partitions. Staging reveals them without a second pass."""
        with paths.scratch_folder(self.spark, within=self.path) as staging_dir:
            rows.hint("rebalance", self.day).write.parquet(
                f"{staging_dir}/new", partitionBy=self.day
            )
            staged_names = paths.list_children(self.spark, f"{staging_dir}/new")
            partitions = sorted(
                name for name in staged_names if name.startswith(f"{self.day}=")
            )
            source_dir = f"{staging_dir}/new".removeprefix(f"{self.path}/")
            source_by_target = {
                f"{part}/batch_id={batch_id}": f"{source_dir}/{part}"
                for part in partitions
            }
            for target in paths.filter_existing(
                self.spark, self.path, source_by_target
            ):
                replayed_df = self.spark.read.parquet(
                    f"{self.path}/{source_by_target.pop(target)}"
                )
                overwrite_table(replayed_df, f"{self.path}/{target}")
            paths.rename_paths(
                self.spark,
                self.path,
                {src: dst for dst, src in source_by_target.items()},
            )
        return partitions

    def _publish(self, staged: str, closed: str, last: str) -> None:
        """Overwrite partition ``closed`` with the compacted data, all in its subfolder ``last``."""
        partition_spec = dict(
            name.split("=") for name in last.removeprefix(f"{closed}/").split("/")
        )
        columns = [name for name in self.schema.names if name != self.day]
        compacted_df = self._scan(staged).select(
            *columns, *[F.lit(partition_spec[n]).alias(n) for n in partition_spec]
        )
        compacted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(f"{self.path}/{closed}", partitionBy=list(partition_spec))

    def _index_entry(self, batch_id: int) -> str:
        return f"{self.path}/_index/{batch_id % (COMPACTION_IDLE_BATCHES + 1)}"

    def _written_by(self, batch_id: int) -> list[str]:
        folders = json.loads(
            paths.read_marker(self.spark, self._index_entry(batch_id)) or "[]"
        )
        return [
            folder for folder in folders if folder.endswith(f"/batch_id={batch_id}")
        ]

    def _with_batch_ids(self, folders: Sequence[str]) -> DataFrame:
        return self._scan_folders(
            folders, StructType(list(self.schema)).add("batch_id", "long")
        )

    def _earlier_in(self, folders: Sequence[str], batch_id: int) -> DataFrame:
        return self._conform(
            self._with_batch_ids(folders).filter(F.col("batch_id") < batch_id)
        )


def _parent_folders(folder: str) -> list[str]:
    """Return the ancestors of the relative path ``folder``, outermost first."""
    return list(accumulate(folder.split("/")[:-1], posixpath.join))


class BatchStateStore(_Store):
    """Small per-key state carried from one micro-batch to the next.

    Batches alternate between two folders, so a replayed batch can still read the previous state.
    """

    def before(self, batch_id: int) -> DataFrame:
        """Read the state saved by the previous batch."""
        return self._scan(self._slot(batch_id - 1)) if batch_id else self._no_rows()

    def save(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Save the state for the next batch and read it back. Every batch must call this."""
        return overwrite_table(self._conform(rows), self._slot(batch_id))

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/{('even', 'odd')[batch_id % 2]}"
