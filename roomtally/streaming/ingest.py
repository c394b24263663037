"""Streaming ingestion of capture files from a directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from roomtally.functions.times import SECOND, parse_duration
from roomtally.sources import files, lines
from roomtally.sources.captures import (
    CAPTURE_SCHEMA,
    SUFFIX,
    CsvFiles,
    with_source_position,
    malformed,
    filter_well_formed,
)
from roomtally.sources.stored_table import StoredTable
from roomtally.streaming.job import StreamJob

_REJECT_SCHEMA = "file_name string, line_no bigint, line_text string"


class CaptureIngest(StreamJob):
    """Append records from new CSV files to a table, and malformed lines to a rejects table.

    Files must be created atomically, e.g. by a rename, and may have previously unseen headers.
    Files with names that Spark cannot read are copied to the job directory and streamed from there.
    """

    def __init__(self, spark: SparkSession, job_dir: str, captures_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.captures = files.qualify_path(
            spark, files.require_exists(spark, captures_dir)
        )
        self.table = StoredTable(
            spark, f"{job_dir}/records", f"file_name string, {CAPTURE_SCHEMA}"
        )
        self.rejects = StoredTable(spark, f"{job_dir}/malformed_lines", _REJECT_SCHEMA)

    def watch(self, trigger_interval: str | None = None) -> None:
        """Ingest the available files, or poll at `trigger_interval` until the query stops."""
        spark = self.spark
        copies_dir = f"{self.folder}/copies"
        files.ensure_folder(spark, copies_dir)
        lines.copy_unsupported_name_files(spark, self.captures, SUFFIX, copies_dir)
        lines_df = lines.read_folder(spark.readStream, self.captures, SUFFIX)
        query = self.start(
            lines_df.unionByName(lines.read_copies(spark.readStream, copies_dir)),
            trigger_interval,
        )
        while trigger_interval and not query.awaitTermination(
            math.ceil(parse_duration(trigger_interval) / SECOND)
        ):
            lines.copy_unsupported_name_files(spark, self.captures, SUFFIX, copies_dir)
        query.awaitTermination()

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        if not self.table.has_batch(batch_id):
            parsed_df = CsvFiles(batch_df).scan()
            self.rejects.append(batch_id, malformed(parsed_df))
            self.table.append(
                batch_id, with_source_position(filter_well_formed(parsed_df))
            )

    def result(self) -> DataFrame:
        return self.table.read()
