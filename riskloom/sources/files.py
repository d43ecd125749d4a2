"""I/O helpers for small files (models, settings, markers) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for ``path``; PySpark has no wrapper for them."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a file, creating parent directories if needed."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` to a JSON file."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def mark(spark: SparkSession, folder: str, marker: str) -> None:
    """Create a marker file in ``folder``. It is empty, so it cannot be partially written."""
    write_bytes(spark, f"{folder}/{marker}", b"")


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str, prefix: str = ""
) -> list[str]:
    """Return the sorted subdirectory names that start with ``prefix`` and contain ``marker``."""
    fs, pattern = hadoop_path(spark, f"{parent}/{prefix}*/{marker}")
    statuses = fs.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories matching a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(jvm_path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, creating the target's parent directories if needed."""
    (fs, source_path), (_, target_path) = hadoop_path(spark, source), hadoop_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")
