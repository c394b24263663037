"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtally.sources import files

# Unlike the default codec, zstd compresses hex addresses and fingerprints to half their size.
RECORD_CODEC = "zstd"
# Cap the input per task, since records take about 15 times their compressed size in memory.
TASK_BYTES = 32 * 2**20

_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_frames: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_rereadable_frames: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage, deleted on `scratch_scope` or process exit."""
    parent = _scratch_scope.get() or get_shared_folder(spark)
    return files.create_unique_folder(
        spark, parent, f"roomtally-{purpose}", temporary=True
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Required for long-running jobs."""
    folder = create_scratch_folder(spark, "scope")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for name in files.list_names(spark, folder):
            files.discard(spark, f"{folder}/{name}")
        files.discard(spark, folder)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the scan split size and advisory shuffle partition size at `TASK_BYTES`."""
    original_sizes = {key: spark.conf.get(key) for key in _TASK_SIZES}
    sizes_over_limit = {
        key: size
        for key, size in original_sizes.items()
        if _parse_byte_size(size) > TASK_BYTES
    }
    for key in sizes_over_limit:
        spark.conf.set(key, TASK_BYTES)
    try:
        yield
    finally:
        for key, size in sizes_over_limit.items():
            spark.conf.set(key, size)


def materialize(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a DataFrame once to a scratch Parquet table and return a scan of that table.

    This truncates the lineage like a checkpoint, but also allows column pruning for each consumer
    and gives the optimizer an actual size instead of an estimate.
    """
    if frame in _materialized_frames:
        return frame
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "step")
    frame.write.mode("append").parquet(folder, compression=codec)
    materialized_df = spark.read.schema(frame.schema).parquet(files.literal(folder))
    _materialized_frames[materialized_df] = folder
    return materialized_df


def mark_rereadable(frame: DataFrame) -> DataFrame:
    """Mark a DataFrame as a repeatable file scan that is not worth materializing, and return it."""
    _rereadable_frames.add(frame)
    return frame


def is_rereadable(frame: DataFrame) -> bool:
    """Return whether the DataFrame came from `materialize` or `mark_rereadable`."""
    return frame in _materialized_frames or frame in _rereadable_frames


def release(frame: DataFrame) -> None:
    """Delete the scratch table backing a `materialize` result. No-op for other DataFrames."""
    if folder := _materialized_frames.pop(frame, None):
        files.discard(frame.sparkSession, folder)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
