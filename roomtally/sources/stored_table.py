"""A Parquet table updated in named batches with exactly-once semantics."""

from __future__ import annotations

import hashlib
import json
import math
import posixpath
import time
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    hour,
    isnull,
    lit,
    lpad,
    raise_error,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomtally.functions.columns import quoted
from roomtally.functions.times import DAY, HOUR, epoch_micros, time_literal
from roomtally.operators.sieve import sparse_lookup_join
from roomtally.sources import files
from roomtally.sources.commits import commit, read_latest_commit
from roomtally.sources.spans import Spans, from_micros
from roomtally.sources.workspace import (
    RECORD_CODEC,
    bounded_tasks,
    is_rereadable,
    materialize,
    release,
    create_literal_df,
)

# Retention period for files replaced by a long-running job, since active scans may still need them.
GRACE = HOUR
# Target rows per file. Updating a single row rewrites about this many.
ROWS_PER_FILE = 500_000
# Compact a partition's small files (under a quarter of the target size) once there are this many.
MAX_SMALL_FILES = 32

_DATA = "data"
_PERIOD = "stored_period"
_LISTING = "_files.json"
_DONE = "_batches"
_UNMOVED = "_unmoved"


class _DataFile(NamedTuple):
    """A data file's table-relative path, time range in epoch microseconds, and row count."""

    path: str
    first: int
    last: int
    rows: int

    @property
    def period(self) -> str:
        return self.path.split("/")[1]

    @property
    def is_small(self) -> bool:
        return self.rows < ROWS_PER_FILE / 4


class StoredTable:
    """A copy-on-write table that tracks the `time_column` range of each data file.

    A batch reads only the files that overlap its time range, and rewrites only those containing
    rows it replaces. It writes new files and then a single commit. A failure before the commit
    leaves the table unchanged, and a batch whose name is already recorded is skipped.

    The optional arguments are needed only to create the table. Files are partitioned by `period`,
    and a batch writes a new manifest for the partitions it changes. For rows that span an interval,
    `start_column` names the start time. Without a time column, all rows share one partition.

    Within a file, rows are sorted by the `grouped_by` columns and then by time. Clustering similar
    rows compresses far better than sorting by time alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        time_column: str | None = None,
        period: timedelta = DAY,
        start_column: str | None = None,
        grouped_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.grouped_by = grouped_by
        expected_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.version, committed_state = read_latest_commit(spark, folder)
        if not committed_state and expected_schema is None:
            raise FileNotFoundError(f"There is no table in {folder}")
        self._state = committed_state or _empty_state(
            expected_schema, time_column, period, start_column
        )
        self._replaced: deque[tuple[float, str]] = deque()

        self.schema = StructType.fromJson(self._state["schema"])
        self.time_column = self._state["time_column"]
        self.period = self._state["period_hours"] * HOUR
        if expected_schema is not None and expected_schema.names != self.schema.names:
            raise ValueError(
                f"{folder} holds a table of another job, with other columns"
            )

    @property
    def latest_batch(self) -> str | None:
        """The name of the most recently committed batch."""
        return self._state["batch"]

    @property
    def notes(self) -> dict[str, Any]:
        """Custom metadata that writers have committed with their batches."""
        return dict(self._state["notes"])

    @property
    def newest_time(self) -> datetime | None:
        """The maximum timestamp in the table, or None if it is empty."""
        end_times = [
            from_micros(stats["last"]) for stats in self._state["periods"].values()
        ]
        return max(end_times, default=None)

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch == self.latest_batch or files.exists(
            self.spark, self._marker(batch)
        )

    def read(self, spans: Spans | None = None) -> DataFrame:
        """Read the table, optionally limited to rows that overlap `spans`."""
        df = self._scan(self._files(spans))
        return df if spans is None else df.filter(spans.overlapping(*self._extent()))

    def read_latest(self) -> DataFrame:
        """Read the files written by the latest batch, including any older rows it rewrote."""
        batch_folder = self._state["written"]
        periods = [
            name
            for name, stats in self._state["periods"].items()
            if stats["listed_in"] == batch_folder
        ]
        return self._scan(
            [
                file
                for file in self._listed(periods)
                if file.path.startswith(batch_folder)
            ]
        )

    def append(self, batch: str, df: DataFrame, **notes: Any) -> None:
        """Append rows, unless the batch has already been committed."""
        if not self.has_batch(batch):
            self._commit(batch, df, set(), notes)

    def upsert(self, batch: str, df: DataFrame, stale_keys_df: DataFrame) -> None:
        """Delete rows matching `stale_keys_df` and insert `df`.

        All columns of `stale_keys_df` are join keys, and they must include the time column.
        """
        stale_flags_df = materialize(stale_keys_df.withColumn("is_stale", lit(True)))
        spans = Spans.of(stale_flags_df, self.time_column)
        join_keys = stale_keys_df.columns
        self.replace(
            batch,
            df,
            spans,
            lambda existing_df: sparse_lookup_join(
                existing_df, stale_flags_df, join_keys, _UNMOVED
            ),
        )

    def replace(
        self,
        batch: str,
        df: DataFrame,
        spans: Spans,
        flag_stale: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Insert `df` and delete the rows that `flag_stale` marks as `is_stale`.

        All stale rows must fall within `spans`.
        """
        if self.has_batch(batch):
            return
        affected_files = set()
        if candidate_files := {file.path: file for file in self._files(spans)}:
            flagged_df = flag_stale(
                self._scan(candidate_files.values()).withColumn(
                    "_path", _relative_file_path()
                )
            )
            paths = flagged_df.filter("is_stale").select("_path").distinct().collect()
            affected_files = {candidate_files[path] for (path,) in paths}
        retained_df = (
            flag_stale(self._scan(affected_files)).filter("is_stale IS NOT TRUE")
            if affected_files
            else None
        )
        self._commit(batch, df, affected_files, notes, retained_df)

    def remove_superseded(self) -> list[str]:
        """Delete unreferenced files written by this process, and return those from earlier runs.

        This bypasses the retention period, so it invalidates scans created before the last commit.
        """
        paths = [self.folder]
        for prefix in (f"{_DATA}-", f"{_PERIOD}=", "part-"):
            children = (
                (path, name)
                for path in paths
                for name in files.list_names(self.spark, path)
            )
            paths = [
                posixpath.join(path, name)
                for path, name in children
                if name.startswith(prefix)
            ]
        unreferenced_paths = set(paths) - {
            self._path(file.path) for file in self._files()
        }
        return [
            path
            for path in sorted(unreferenced_paths)
            if not files.discard(self.spark, path)
        ]

    def _commit(
        self,
        batch: str,
        df: DataFrame,
        replaced_files: set[_DataFile],
        notes: dict,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Commit `df`, rewriting `replaced_files` to keep only the rows in `retained_df`."""
        # Range partitioning reads its input twice, so materialize rows that are costly to compute.
        inserts_df = df if is_rereadable(df) else materialize(self._conformed(df))
        output_df = self._conformed(inserts_df)
        unshuffled_df = None
        if retained_df is not None and _UNMOVED in retained_df.columns:
            # Rows read directly from their files are already partitioned by time.
            unshuffled_df = self._conformed(retained_df.filter(_UNMOVED))
            retained_df = retained_df.filter(isnull(_UNMOVED))
        if retained_df is not None:
            output_df = output_df.unionByName(self._conformed(retained_df))
        periods = self._state["periods"]
        periods_to_compact = [
            name
            for name, stats in periods.items()
            if stats["small_files"] >= MAX_SMALL_FILES
        ]
        if (
            compacted_files := {
                file for file in self._listed(periods_to_compact) if file.is_small
            }
            - replaced_files
        ):
            output_df = output_df.unionByName(self._scan(compacted_files))
        removed_files = replaced_files | compacted_files
        reshuffled_rows = (
            sum(file.rows for file in replaced_files)
            if unshuffled_df is None
            else retained_df.count()
        )
        estimated_rows = (
            inserts_df.count()
            + reshuffled_rows
            + sum(file.rows for file in compacted_files)
        )
        batch_folder, added_files = self._write(
            output_df, estimated_rows, unshuffled_df
        )
        if inserts_df is not df:
            release(inserts_df)

        changed_periods = {file.period for file in (*removed_files, *added_files)}
        manifest: dict[str, list[_DataFile]] = {}
        for file in sorted(
            {*self._listed(changed_periods & periods.keys()), *added_files}
            - removed_files
        ):
            manifest.setdefault(file.period, []).append(file)
        files.create_text_atomically(
            self.spark, self._path(batch_folder, _LISTING), json.dumps(manifest)
        )
        # A commit records only its own batch name, so write a marker for the previous batch first.
        previous_batch = self.latest_batch
        if previous_batch is not None and not files.exists(
            self.spark, self._marker(previous_batch)
        ):
            files.create_text_atomically(
                self.spark, self._marker(previous_batch), previous_batch
            )

        state = self._state | {
            "periods": {
                period: stats
                for period, stats in periods.items()
                if period not in changed_periods
            }
            | {
                period: _summarize_files(batch_folder, period_files)
                for period, period_files in manifest.items()
            },
            "batch": batch,
            "written": batch_folder,
            "notes": self._state["notes"] | notes,
        }
        commit(self.spark, self.folder, self.version + 1, state)
        self.version, self._state = self.version + 1, state
        self._retire(removed_files)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(quoted, self.schema.names)).to(self.schema)

    def _write(
        self, df: DataFrame, estimated_rows: int, unshuffled_df: DataFrame | None
    ) -> tuple[str, list[_DataFile]]:
        """Write rows to a new folder, partitioned by time, and return its name and file statistics.

        `estimated_rows` determines the number of range partitions for `df`. Rows in `unshuffled_df`
        are written to the same folder without a shuffle.
        """
        folder = files.create_unique_folder(self.spark, self.folder, _DATA)
        columns = [quoted(name) for name in self.schema.names]
        start_time, end_time = self._extent()
        period_start_hour = hour(end_time) - hour(end_time) % (self.period // HOUR)
        partition_value = concat(
            end_time.cast("date"), lit("T"), lpad(period_start_hour, 2, "0")
        )
        partition_value = coalesce(
            partition_value, raise_error(f"A row has no {self.time_column}")
        )
        # The row hash mitigates skew by spreading rows with the same timestamp across files.
        num_partitions = max(1, math.ceil(estimated_rows / ROWS_PER_FILE))
        partitioned_df = df.repartitionByRange(
            num_partitions, end_time, xxhash64(*columns)
        )
        if unshuffled_df is not None:
            partitioned_df = partitioned_df.unionByName(unshuffled_df)
        sort_keys = _PERIOD, *map(quoted, self.grouped_by), end_time
        sorted_df = partitioned_df.withColumn(
            _PERIOD, partition_value
        ).sortWithinPartitions(*sort_keys)
        writer = sorted_df.write.mode("append").option(
            "maxRecordsPerFile", 2 * ROWS_PER_FILE
        )
        with bounded_tasks(sorted_df.sparkSession):
            writer.partitionBy(_PERIOD).parquet(folder, compression=RECORD_CODEC)

        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        by_file = reader.parquet(files.literal(folder)).groupBy(_relative_file_path())
        file_stats_df = by_file.agg(
            epoch_micros(F.min(start_time)), epoch_micros(F.max(end_time)), count("*")
        )
        return posixpath.basename(folder), [
            _DataFile(*row) for row in file_stats_df.collect()
        ]

    def _retire(self, removed_files: Iterable[_DataFile]) -> None:
        now = time.monotonic()
        expires_at = now + GRACE.total_seconds()
        self._replaced.extend(
            (expires_at, self._path(file.path)) for file in removed_files
        )
        while self._replaced and self._replaced[0][0] <= now:
            files.discard(self.spark, self._replaced.popleft()[1])

    def _extent(self) -> list[Column]:
        """Return column expressions for a row's start and end time."""
        names = self._state["start_column"], self.time_column
        return [
            col(quoted(name)) if name else time_literal(from_micros(0))
            for name in names
        ]

    def _files(self, spans: Spans | None = None) -> list[_DataFile]:
        def overlaps_spans(first: int, last: int) -> bool:
            return spans is None or spans.overlap(first, last)

        periods = self._state["periods"].items()
        matching_periods = [
            name
            for name, stats in periods
            if overlaps_spans(stats["first"], stats["last"])
        ]
        return [
            file
            for file in self._listed(matching_periods)
            if overlaps_spans(file.first, file.last)
        ]

    def _listed(self, periods: Iterable[str]) -> list[_DataFile]:
        """Return the current files of the given partitions, from each one's latest manifest."""
        manifest_folders = {
            period: self._state["periods"][period]["listed_in"] for period in periods
        }
        manifests = {
            name: json.loads(files.read_text(self.spark, self._path(name, _LISTING)))
            for name in set(manifest_folders.values())
        }
        return [
            _DataFile(*entry)
            for period, name in manifest_folders.items()
            for entry in manifests[name][period]
        ]

    def _scan(self, data_files: Collection[_DataFile]) -> DataFrame:
        if not data_files:
            return create_literal_df(self.spark, [], self.schema)
        paths = sorted(files.literal(self._path(file.path)) for file in data_files)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _marker(self, batch: str) -> str:
        return self._path(_DONE, hashlib.sha256(batch.encode()).hexdigest())

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.folder, *parts)


def _relative_file_path() -> Column:
    return substring_index("_metadata.file_path", "/", -3)


def _summarize_files(listed_in: str, own: list[_DataFile]) -> dict[str, Any]:
    return {
        "listed_in": listed_in,
        "first": min(file.first for file in own),
        "last": max(file.last for file in own),
        "small_files": sum(file.is_small for file in own),
    }


def _empty_state(
    schema: StructType,
    time_column: str | None,
    period: timedelta,
    start_column: str | None,
) -> dict[str, Any]:
    if period % HOUR or DAY % period:
        raise ValueError(
            f"A period must be a number of hours that divides a day, not {period}"
        )
    return {
        "schema": schema.toNullable().jsonValue(),
        "time_column": time_column,
        "start_column": start_column or time_column,
        "period_hours": period // HOUR,
        "periods": {},
        "batch": None,
        "written": None,
        "notes": {},
    }
