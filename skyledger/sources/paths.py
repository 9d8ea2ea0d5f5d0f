"""Hadoop file system helpers that use the Spark session's configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from skyledger.session import resolve_path, make_run_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def filter_existing(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the ``names`` that exist in ``folder``, without listing the folder."""
    file_system = resolve_path(spark, folder)[0]
    path_cls = _get_hadoop_path_class(spark)
    return [name for name in names if file_system.exists(path_cls(f"{folder}/{name}"))]


def rename_paths(spark: SparkSession, folder: str, moves: Mapping[str, str]) -> None:
    """Rename files or folders within ``folder``. The target paths must not already exist."""
    file_system = resolve_path(spark, folder)[0]
    path_cls = _get_hadoop_path_class(spark)
    for name, new_name in moves.items():
        target = path_cls(f"{folder}/{new_name}")
        file_system.mkdirs(target.getParent())
        if not file_system.rename(path_cls(f"{folder}/{name}"), target):
            raise OSError(f"Cannot rename {name} to {new_name} in {folder}")


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the files and folders directly under ``folder``."""
    file_system, hadoop_path = resolve_path(spark, folder)
    apache = spark._jvm.org.apache
    child_paths = apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Join the paths in the JVM to avoid one Py4J call per element.
    joined_paths = apache.commons.lang3.ArrayUtils.toString(child_paths)[1:-1]
    return [
        path.rpartition("/")[2]
        for path in re.split(r",(?=[\w+.-]+:/)", joined_paths)
        if path
    ]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI with a scheme such as ``file:`` or ``hdfs:``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Adapt ``path`` for a file stream source: a single file becomes a glob, a folder is kept."""
    file_system, hadoop_path = resolve_path(spark, path)
    return (
        re.sub(r"[^/]+\Z", r"{\g<0>}", path)
        if file_system.isFile(hadoop_path)
        else path
    )


def commit_file(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the fully written file ``draft`` to ``path``, overwriting any existing file."""
    (file_system, source), (_, target) = resolve_path(spark, draft), resolve_path(
        spark, path
    )
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_system.mkdirs(target.getParent())
    hadoop_fs.FileUtil.rename(file_system, source, target, options)


def write_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Create or overwrite a single-line marker file by writing and renaming a temporary file."""
    file_system, temp_path = resolve_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write(f"{note}\n".encode())
    commit_file(spark, f"{path}.draft", path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist.

    Renaming over a file is not atomic on some file systems. An interrupted rename is completed here.
    """
    line = _read_text(spark, path)
    if line is None:
        line = _read_text(spark, f"{path}.draft") or ""
        if not line.endswith("\n"):
            return ""
        commit_file(spark, f"{path}.draft", path)
    return line.removesuffix("\n")


def _read_text(spark: SparkSession, path: str) -> str | None:
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def scratch_folder(spark: SparkSession, within: str | None = None) -> Iterator[str]:
    """Create a temporary folder for this run, deleted if the block succeeds and kept if it fails.

    It is created in the shared folder by default, or under ``within`` at a path that readers skip.
    """
    path = (
        f"{within}/_staging/{uuid.uuid4().hex}"
        if within
        else make_run_path(spark, "scratch")
    )
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    yield path
    file_system.delete(hadoop_path, True)
