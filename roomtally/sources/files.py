"""File operations on the Hadoop file system configured for the Spark session.

This is the only module that deletes files, and it does so only within folders that
`create_unique_folder` created in the same process. Pre-existing data from callers or earlier runs
is never removed.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def require_exists(spark: SparkSession, path: str) -> str:
    """Return the path unchanged, or raise `FileNotFoundError` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_matching_files(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield the names of a folder's top-level files that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = fs.listStatus(hadoop_path, glob_filter)
        yield from (
            status.getPath().getName() for status in statuses if status.isFile()
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Fails if it already exists."""
    temp_path = _make_temp_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file atomically. Fails if the target already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if fs.getScheme() == "file":
        # Bypass local checksums: some valid file names have no valid checksum file path.
        fs = fs.getRawFileSystem()
    temp_path = _make_temp_path(target)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        fs,
        hadoop_path,
        *_get_fs_and_path(spark, temp_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    move(spark, temp_path, target)


def _make_temp_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist, without registering it for deletion."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_unique_folder(
    spark: SparkSession, parent: str, prefix: str, *, temporary: bool = False
) -> str:
    """Create an empty, uniquely named folder. If `temporary`, delete it on process exit."""
    folder = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex[:16]}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    _own_folders.add(folder)
    return folder


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a folder from `create_unique_folder`, or a path inside one. Return True if deleted."""
    parts = path.split("/")
    ancestors = enumerate(accumulate(parts, "{}/{}".format))
    if not any(
        ancestor in _own_folders and ".." not in parts[depth:]
        for depth, ancestor in ancestors
    ):
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    _own_folders.discard(path)
    return fs.delete(hadoop_path, True)
