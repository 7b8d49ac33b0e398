"""Helpers for listings, marker files and renames on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from posixpath import splitext

from pyspark.sql import SparkSession

# Writer option forcing the _SUCCESS marker, which `is_complete` needs, if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of ``column=value`` folders directly under ``path``, which need not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def _iter_data_files(file_system, folder, prefix: str = "") -> Iterator[str]:
    for status in file_system.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory():
            yield from _iter_data_files(
                file_system, status.getPath(), f"{prefix}{name}/"
            )
        elif not name.startswith(("_", ".")):
            yield prefix + name


def _move_data_files(
    spark: SparkSession, folder: str, new_path: Callable[[str], str]
) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for relative_path in _iter_data_files(file_system, hadoop_path):
        target = path_class(new_path(relative_path))
        file_system.mkdirs(target.getParent())
        if not file_system.rename(path_class(f"{folder}/{relative_path}"), target):
            raise OSError(
                f"cannot move {folder}/{relative_path} to {new_path(relative_path)}"
            )


def publish(spark: SparkSession, staged: str, table: str) -> None:
    """Move the data files of a completed write into a table, preserving their relative paths.

    Each file is always in exactly one of the two locations, so this is safe to retry after an
    interruption.
    """
    _move_data_files(spark, staged, lambda name: f"{table}/{name}")


def change_suffix(spark: SparkSession, written: str, suffix: str) -> None:
    """Replace the extension of each data file in a completed write with ``suffix``."""
    _move_data_files(
        spark, written, lambda name: f"{written}/{splitext(name)[0]}{suffix}"
    )
