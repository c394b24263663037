"""Read input tables stored as `<name>.parquet` files or folders in a single data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from roomtally.sources import files
from roomtally.sources.captures import CAPTURE_SCHEMA

# Raw probe schema: source file and line, the sniffer's room, arrival time and the capture fields.
PROBE_SCHEMA = f"file_name string, line_no bigint, room_id bigint, arrived_at timestamp_ntz, {CAPTURE_SCHEMA}"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(files.literal(files.require_exists(spark, path)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table."""
    return read_parquet(spark, table_path(data_dir, name))
