"""Helpers for accessing small files on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def temporary_area(spark: SparkSession) -> str:
    """Return Hadoop's temporary directory on the default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the path is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_files_recursive(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield files matching a path or glob pattern, recursing into the non-hidden entries of matching directories."""
    for path in glob_paths(spark, pattern):
        yield from (
            [path]
            if is_file(spark, path)
            else list_files_recursive(spark, f"{path}/[^_.]*")
        )


def read_bytes(spark: SparkSession, path: str, length: int | None = None) -> bytes:
    """Read a small file in full, or the first ``length`` bytes of any file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if length is None else stream.readNBytes(length)
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by writing to a hidden temporary file and renaming it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf()).rename(
        temp_path, hadoop_path, rename_options
    )
