"""Queries over the folder of CSV files archived in the `capture_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.jobs.capture import run_capture_job
from roomtally.operators.cleaning import READ_ORDER, REQUIRED_COLUMNS
from roomtally.operators.column_types import infer_types
from roomtally.plans.inputs import load_cleaning_rules
from roomtally.sources.archive import check_headers, filter_safe_paths, restore_folder
from roomtally.sources.captures import (
    CAPTURE_FIELDS,
    CsvFiles,
    with_source_position,
    malformed,
    filter_well_formed,
)
from roomtally.sources.commits import publish_table
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_scratch_folder


def capture_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing columns, extra columns and data line count of each archived file."""
    return check_headers(read_table(spark, data_dir, "capture_lines"), REQUIRED_COLUMNS)


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all captures, matching columns by name. Quarantine malformed lines."""
    scanned_df = CsvFiles.at(
        spark, _restore_capture_folder(spark, data_dir), allow_none=True
    ).scan()
    publish_table(malformed(scanned_df), create_scratch_folder(spark, "malformed"))
    return with_source_position(filter_well_formed(scanned_df)).drop("line_no")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all capture files with a merged schema that includes non-standard columns."""
    csv_files = CsvFiles.at(
        spark, _restore_capture_folder(spark, data_dir), allow_none=True
    )
    fields = CAPTURE_FIELDS | csv_files.other_fields(CAPTURE_FIELDS, READ_ORDER)
    return with_source_position(filter_well_formed(csv_files.scan(fields)))


def infer_capture_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type, both per file and across all files."""
    return infer_types(
        CsvFiles.at(spark, _restore_capture_folder(spark, data_dir), allow_none=True)
    )


def capture_folder_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture job end to end and return the standard columns read back from its export."""
    capture_dir = _restore_capture_folder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "output")
    rules = load_cleaning_rules(spark, data_dir)
    results = run_capture_job(
        spark, capture_dir, output_dir, rules, fields=CAPTURE_FIELDS
    )
    return results.export.select(*CAPTURE_FIELDS, "rssi_norm", "fingerprint")


def _restore_capture_folder(spark: SparkSession, data_dir: str) -> str:
    capture_dir = create_scratch_folder(spark, "captures")
    restore_folder(
        filter_safe_paths(read_table(spark, data_dir, "capture_lines")), capture_dir
    )
    return capture_dir
