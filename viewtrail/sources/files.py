"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join_path(root: str, *names: str) -> str:
    """Join ``root`` and ``names`` into a path, ignoring trailing slashes on ``root``."""
    return "/".join([str(root).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_file_metadata(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Return the name, size and modification time of each entry directly in ``folder``, sorted by name."""
    file_system, hadoop_path = resolve_path(spark, folder)
    statuses = file_system.listStatus(hadoop_path)
    return sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)
