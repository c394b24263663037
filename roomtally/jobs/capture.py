"""Batch job that turns a folder of CSV captures into a cleaned export and data profiles."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roomtally.functions.times import parse_duration
from roomtally.operators import signal
from roomtally.operators.cleaning import (
    DEDUP_KEY,
    DEFAULT_RULES,
    REQUIRED_COLUMNS,
    CleaningRules,
    clean_and_fingerprint,
)
from roomtally.operators.windows import (
    INTERVAL,
    hourly_activity,
    labelled_windows,
    preview,
)
from roomtally.sources import files
from roomtally.sources.captures import (
    FLEXIBLE_FIELDS,
    SOURCE_POSITION_COLUMNS,
    CsvFiles,
    Field,
    malformed,
    filter_well_formed,
)
from roomtally.sources.commits import new_version
from roomtally.sources.export import EXPORT, read_export, write_csv
from roomtally.sources.workspace import materialize, scratch_scope

_ADDED_COLUMNS = ("rssi_norm", "fingerprint")


@dataclass(frozen=True)
class CaptureResults:
    """A run's output folder, with DataFrames that read its export and its tables (by name)."""

    folder: str
    export: DataFrame
    tables: dict[str, DataFrame]


def run_capture_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | timedelta = INTERVAL,
    fields: Mapping[str, Field] = FLEXIBLE_FIELDS,
) -> CaptureResults:
    """Clean and fingerprint a capture file or folder, and show the first five windows.

    Overwrites `<output_path>/export` with CSV files sorted by time, containing the union of all
    input columns. Writes the Parquet tables `hourly_activity`, `rssi_histogram`, `rssi_density`,
    `window_features` and `malformed_lines` to a new version of `output_path`. Subfolders are not
    scanned, so an export is never read as input, even if the input and output paths are the same.
    Pass `fields` for sniffers that use different column names or formats.

    Raises `FileNotFoundError` if there are no CSV files, and `ValueError` if a required column is
    missing from every file. Nothing is written in either case.
    """
    interval = parse_duration(interval)
    with scratch_scope(spark):
        csv_files = CsvFiles.at(spark, input_path)
        if missing := csv_files.missing(
            [fields[name].header for name in REQUIRED_COLUMNS]
        ):
            raise ValueError(
                f"No file in {input_path} has these columns: {', '.join(missing)}"
            )
        parsed_df = csv_files.scan(
            {**fields, **csv_files.other_fields(fields, _ADDED_COLUMNS)}
        )
        cleaned_df = clean_and_fingerprint(
            filter_well_formed(parsed_df), replace(rules, order=SOURCE_POSITION_COLUMNS)
        )
        records_df = materialize(cleaned_df.drop(*SOURCE_POSITION_COLUMNS))
        malformed_df = materialize(malformed(parsed_df))
        csv_files.lines.release()

        rssi_counts_df = signal.count_by_rssi(records_df)
        reports = {
            "hourly_activity": hourly_activity(records_df),
            "rssi_histogram": signal.compute_histogram(rssi_counts_df),
            "rssi_density": signal.density(rssi_counts_df),
            "window_features": labelled_windows(records_df, interval),
            "malformed_lines": malformed_df,
        }
        with new_version(spark, output_path, EXPORT) as version_path:
            write_csv(records_df, f"{version_path}/{EXPORT}", DEDUP_KEY)
            for name, report in reports.items():
                report.write.parquet(f"{version_path}/{name}")

    tables = {
        name: spark.read.schema(report.schema).parquet(
            files.literal(f"{version_path}/{name}")
        )
        for name, report in reports.items()
    }
    preview(tables["window_features"], "datetime").show(truncate=False)
    return CaptureResults(
        version_path, read_export(spark, output_path, records_df.schema), tables
    )
