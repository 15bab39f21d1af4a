"""File utilities for any file system that Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with the scheme and host that Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        "^file:/+", "file:///", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last entry name in sort order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    sorted_matches = fs.globStatus(hadoop_path)
    return (
        sorted_matches[len(sorted_matches) - 1].getPath().getName()
        if sorted_matches
        else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name}")


def make_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a randomly named directory inside `parent`. The new directory is deleted when the JVM exits."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
