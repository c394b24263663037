"""Capture folders archived as a table with one row per line (`file_name`, `line_no`, `line_text`)."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    raise_error,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from roomtally.functions.delimited import split_fields
from roomtally.functions.fingerprint import FIELDS
from roomtally.sources import files
from roomtally.sources.captures import CAPTURE_FIELDS, is_capture_name

_BYTE_ORDER_MARK = "\ufeff"
_UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)"


def filter_safe_paths(archive: DataFrame) -> DataFrame:
    """Keep rows whose file name is a safe relative path, which includes all capture files."""
    return archive.filter(~col("file_name").rlike(_UNSAFE_PATH_PATTERN))


def restore_folder(archive: DataFrame, folder: str) -> int:
    """Write the archived files to `folder` and return the number of files written.

    Executors stream each file's lines to a hidden temporary file and rename it on completion, so
    readers never see a partial file and task retries are idempotent. A file name that
    `filter_safe_paths` would drop raises an error.
    """
    # Use Arrow's filesystem API because Spark's writers generate their own file names.
    scheme, location = files.qualify_path(archive.sparkSession, folder).split(":", 1)
    target_uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    name_col = col("file_name")
    path_error = raise_error(concat(lit("Not a path inside the folder: "), name_col))

    def iter_file_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_name"])
            lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            for file_name, text in zip(
                runs.values, pc.binary_join(lines, ""), strict=True
            ):
                yield file_name.as_py(), text.as_buffer()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(target_uri)
        for file_name, chunks in groupby(iter_file_chunks(batches), key=itemgetter(0)):
            path = f"{root}/{file_name}"
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            filesystem.create_dir(posixpath.dirname(path))
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                for _, chunk in chunks:
                    file.write(chunk)
            filesystem.move(temp_path, path)
            yield pa.record_batch({"file_name": [file_name]})

    return (
        archive.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select(
            when(name_col.rlike(_UNSAFE_PATH_PATTERN), path_error)
            .otherwise(name_col)
            .alias("file_name"),
            concat("line_text", lit("\n")).alias("line"),
        )
        .mapInArrow(write_partition, "file_name string")
        .count()
    )


def check_headers(archive: DataFrame, required: Iterable[str]) -> DataFrame:
    """Report each file's missing required and fingerprint columns, extra columns and row count.

    Files that a capture scan would skip have `is_capture` set to false and null for every check.
    """
    text = rtrim("line_text", lit("\r"))
    line = struct("line_no", text.alias("text"))
    summaries = archive.groupBy("file_name").agg(
        F.min(line).alias("top"),
        F.min(when(~text.isin("", _BYTE_ORDER_MARK), line)).alias("first"),
        count_if(text != "").alias("filled_lines"),
    )
    header_is_first_line = col("first.line_no") == col("top.line_no")
    header_without_bom = regexp_replace("first.text", rf"\A{_BYTE_ORDER_MARK}", "")
    header = when(header_is_first_line, header_without_bom).otherwise(col("first.text"))
    bom_only_lines = (col("top.text") == _BYTE_ORDER_MARK).cast("int")

    required_headers = list(required)
    fingerprint_headers = [CAPTURE_FIELDS[name].header for name in FIELDS]
    actual_headers = col("names")
    checks = {
        "missing_required": _listed(lit(required_headers), actual_headers),
        "missing_fingerprint": _listed(lit(fingerprint_headers), actual_headers),
        "has_label": array_contains(actual_headers, "occupancy"),
        "extra_columns": _listed(
            actual_headers, lit([*required_headers, *fingerprint_headers, "occupancy"])
        ),
        "data_lines": greatest(col("filled_lines") - bom_only_lines - 1, lit(0)),
    }
    is_capture = is_capture_name(col("file_name"))
    return summaries.withColumn(
        "names", coalesce(split_fields(header), array())
    ).select(
        "file_name",
        is_capture.alias("is_capture"),
        *[when(is_capture, check).alias(name) for name, check in checks.items()],
    )


def _listed(names: Column, excluded: Column) -> Column:
    return array_join(sort_array(array_except(names, excluded)), ",")
