"""Replace stored results safely using a commit log.

Overwriting a folder deletes the old result before the new one exists. Instead, new data is always
written to a new subfolder, and a small numbered commit file in `_commits` then points to the
current version. Partial output from a failed job is never visible to readers. Each folder supports
only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roomtally.sources import files

_COMMIT_LOG_DIR = "_commits"
_VERSION = "version"
_VERSION_MARKER = "_VERSION"


def read_latest_commit(spark: SparkSession, folder: str) -> tuple[int, dict[str, Any]]:
    """Return the number and metadata of the folder's latest commit, or `(0, {})` if there is none.

    Commit numbers are consecutive, so a binary search finds the latest without listing the log.
    """

    def is_unused(commit_number: int) -> bool:
        return not files.exists(spark, _commit_path(folder, commit_number))

    upper_bound = next(2**power for power in count() if is_unused(2**power))
    commit_number = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused)
        - 1
    )
    if not commit_number:
        return 0, {}
    return commit_number, json.loads(
        files.read_text(spark, _commit_path(folder, commit_number))
    )


def commit(
    spark: SparkSession, folder: str, commit_number: int, metadata: dict[str, Any]
) -> None:
    """Write a commit file. Fails if another writer has already used the commit number."""
    files.create_text_atomically(
        spark, _commit_path(folder, commit_number), json.dumps(metadata)
    )


def _commit_path(folder: str, commit_number: int) -> str:
    return posixpath.join(folder, _COMMIT_LOG_DIR, f"{commit_number:010d}.json")


@contextmanager
def new_version(
    spark: SparkSession, folder: str, exposed: str | None = None
) -> Iterator[str]:
    """Yield an empty subfolder that is committed as the current version if the block succeeds.

    After the commit, the version's `exposed` subfolder is moved directly under `folder` to give
    external tools a stable path. The previous version is deleted only if this process wrote it.
    Use `superseded` to list versions from earlier runs.
    """
    commit_number, metadata = read_latest_commit(spark, folder)
    previous_version = metadata.get(_VERSION)
    version_path = files.create_unique_folder(
        spark, folder, f"{_VERSION}-{commit_number + 1:06d}"
    )
    try:
        yield version_path
    except BaseException:
        files.discard(spark, version_path)
        raise
    commit(
        spark, folder, commit_number + 1, {_VERSION: posixpath.basename(version_path)}
    )
    if exposed:
        files.create_text_atomically(
            spark,
            f"{version_path}/{exposed}/{_VERSION_MARKER}",
            posixpath.basename(version_path),
        )
        _unpublish_subfolder(spark, folder, exposed, previous_version)
        files.move(spark, f"{version_path}/{exposed}", posixpath.join(folder, exposed))
    if previous_version:
        files.discard(spark, posixpath.join(folder, previous_version))


def _unpublish_subfolder(
    spark: SparkSession, folder: str, exposed: str, previous_version: str | None
) -> None:
    """Move the exposed subfolder back into the previous version.

    If its version marker is missing or does not match, archive it in a separate folder instead.
    """
    published_path = posixpath.join(folder, exposed)
    if not files.exists(spark, published_path):
        return
    marker_path = f"{published_path}/{_VERSION_MARKER}"
    is_previous = (
        files.is_file(spark, marker_path)
        and files.read_text(spark, marker_path) == previous_version
    )
    archive_folder = posixpath.join(
        folder, previous_version if is_previous else f"{_VERSION}-found-{uuid4().hex}"
    )
    files.ensure_folder(spark, archive_folder)
    files.move(spark, published_path, f"{archive_folder}/{exposed}")


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the folder's current version."""
    _, metadata = read_latest_commit(spark, folder)
    if _VERSION not in metadata:
        raise FileNotFoundError(f"No result or model has been published in {folder}")
    return posixpath.join(folder, metadata[_VERSION])


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """List obsolete versions from earlier runs. They are never read and are safe to delete."""
    names = [
        name
        for name in files.list_names(spark, folder)
        if name.startswith(f"{_VERSION}-")
    ]
    paths = {posixpath.join(folder, name) for name in names}
    return sorted(paths - {get_current_version_path(spark, folder)})


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish a DataFrame as the new version of a Parquet table and return a scan of it."""
    with new_version(df.sparkSession, folder) as version_path:
        df.write.mode("append").parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(version_path))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published version of the table in a folder."""
    return spark.read.parquet(files.literal(get_current_version_path(spark, folder)))
