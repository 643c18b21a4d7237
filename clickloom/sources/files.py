"""File system helpers for jobs. They work on any Hadoop file system that Spark can resolve a path to."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI of a path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning None if it is missing or empty (e.g. after an interrupted write)."""
    try:
        return read_text(spark, path) or None
    except FileNotFoundError:
        return None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the files and directories in `folder` that match a glob pattern."""
    return len(_glob(spark, folder, pattern))


def list_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the names of directories under `parent` that match a glob pattern."""
    return [
        status.getPath().getName()
        for status in _glob(spark, parent, pattern)
        if status.isDirectory()
    ]


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in `folder` matches a glob pattern."""
    return count_matches(spark, folder, pattern) > 0


def list_marked_folders(spark: SparkSession, parent: str, marker: str) -> Iterator[str]:
    """Yield the names of directories in `parent` with a file at the relative path `marker`, in descending order."""
    statuses = _glob(spark, parent, f"*/{marker}")
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().toString().split("/")[-2 - marker.count("/")]


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    escaped_folder = re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder)
    fs, glob_path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(glob_path) or []
