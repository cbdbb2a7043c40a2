"""Helpers to list directories and read and write small text files on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    fs, path = _get_filesystem_and_path(
        spark, f"{as_pattern(str(directory).rstrip('/'))}/{pattern}"
    )
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.makeQualified(path).toString()


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return the modification time of a file or directory, in epoch milliseconds."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_files(spark: SparkSession, location: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the path, size and modification time of every file."""
    fs, path = _get_filesystem_and_path(spark, location)
    statuses = fs.listFiles(path, True)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    fs, path = _get_filesystem_and_path(spark, file_path)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file_path: str) -> str | None:
    """Return the file's contents, or None if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, file_path: str, new_name: str) -> str:
    """Rename a file within its directory, and return its new path."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    new_path = _get_filesystem_and_path(
        spark, f"{file_path.rpartition('/')[0]}/{new_name}"
    )[1]
    if not fs.rename(path, new_path):
        raise OSError(f"{file_path} could not be renamed to {new_name}")
    return new_path.toString()


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
