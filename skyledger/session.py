"""SparkSession configuration and shared storage for intermediate results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each batch runs many small plans, so keep their generated code cached across batches. Artifact
    # isolation makes each stream recompile it, and only matters for sessions that add their own JARs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site per column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Paths to delete when the innermost ``releasing_intermediates`` block exits.
_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "block_tables", default=None
)


def build_session(
    app_name: str = "skyledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If none is set, create a directory under the warehouse that is deleted on application exit.
    On a cluster, this fallback raises ``ValueError`` if the warehouse is a local path (the default).
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    fallback_dir = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/_session-{uuid.uuid4().hex}"
    )
    is_cluster = not re.fullmatch(r"local(\[.*\])?", context.master)
    if (
        is_cluster
        and resolve_path(spark, fallback_dir)[0].getUri().getScheme() == "file"
    ):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(fallback_dir)
    _delete_on_exit(spark, fallback_dir)
    return context.getCheckpointDir()


def make_run_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage and survives executor loss. The result also has size statistics and
    supports column pruning for each consumer. The table is deleted when the enclosing
    :func:`releasing_intermediates` block exits, or on application exit if there is no such block.
    """
    return _write_intermediate(_scoped_temp_paths.get(), rows, purpose)


def create_intermediate_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory for task output, with the same lifetime as a :func:`materialize` table.

    The returned path is fully resolved because tasks cannot access Hadoop's mount tables.
    """
    path = make_run_path(spark, purpose)
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    _register_cleanup(_scoped_temp_paths.get(), spark, path)
    return file_system.resolvePath(hadoop_path).toString()


@contextmanager
def releasing_intermediates(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that :func:`materialize` writes inside the block when the block exits.

    Yields a variant of that function bound to the parent scope, for results needed after the block.
    """
    materialize_in_parent_scope = partial(_write_intermediate, _scoped_temp_paths.get())
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield materialize_in_parent_scope
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def _write_intermediate(
    block_tables: list[str] | None, rows: DataFrame, purpose: str
) -> DataFrame:
    spark = rows.sparkSession
    path = make_run_path(spark, purpose)
    rows.write.parquet(path)
    _register_cleanup(block_tables, spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def _register_cleanup(
    block_tables: list[str] | None, spark: SparkSession, own_path: str
) -> None:
    if block_tables is None:
        _delete_on_exit(spark, own_path)
    else:
        block_tables.append(own_path)


def _delete_on_exit(spark: SparkSession, own_path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, own_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block for reuse across outputs, without truncating the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
