"""File system helpers for any Hadoop-compatible path: local, HDFS or an object store."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    size: int
    modified_at: datetime


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme or authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def status(spark: SparkSession, path: str) -> FileStatus:
    """Return a file's size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_status = fs.getFileStatus(hadoop_path)
    return FileStatus(
        file_status.getLen(),
        datetime.fromtimestamp(file_status.getModificationTime() / 1000, UTC),
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text`, or return None if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else None
