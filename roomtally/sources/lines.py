"""Read text files with a header line using Spark's built-in text source.

The text source splits a large file across tasks, so only one task sees the header, and it does not
provide line numbers. The lines are therefore materialized once in split order, then joined to one
summary row per split to derive each line's number and its file's header.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    rtrim,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from roomtally.operators.joins import lookup_join
from roomtally.sources import files
from roomtally.sources.workspace import materialize, release, create_scratch_folder

# Spark skips file names that start with an underscore, and Hadoop cannot open names with a colon.
_AWKWARD_NAMES = "{_*,:*,[!.]*:*}"
_COPY = "copy-"


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of one optionally compressed file, copying it if its name is unsupported."""
    name = posixpath.basename(path)
    if not name.startswith(("_", ".")) and ":" not in name:
        return _with_file_and_split(spark.read.text(files.literal(path), lineSep="\n"))
    copies = create_scratch_folder(spark, "copies")
    _copy(spark, posixpath.dirname(path), name, copies)
    return read_copies(spark.read, copies)


def read_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, suffix: str
) -> DataFrame:
    """Read the lines of a fully qualified folder's top-level files, skipping unsupported names."""
    text = reader.text(
        files.literal(folder),
        lineSep="\n",
        pathGlobFilter=f"*{suffix}",
        recursiveFileLookup=True,
    )
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    is_top_level = substring_index(path, "/", folder.rstrip("/").count("/") + 2) == path
    return _with_file_and_split(text.filter(is_top_level & ~name.contains(":")))


def copy_unsupported_name_files(
    spark: SparkSession, folder: str, suffix: str, copies: str
) -> int:
    """Copy files whose names `read_folder` cannot handle, and return how many there are.

    Files that were already copied are skipped but still counted.
    """
    names = list(files.iter_matching_files(spark, folder, _AWKWARD_NAMES + suffix))
    for name in names:
        _copy(spark, folder, name, copies)
    return len(names)


def read_copies(reader: DataFrameReader | DataStreamReader, copies: str) -> DataFrame:
    """Read the lines of copied files, restoring the original file names."""
    lines_df = _with_file_and_split(reader.text(files.literal(copies), lineSep="\n"))
    return lines_df.withColumn(
        "file", _decode_file_name(substr("file", lit(len(_COPY) + 1)))
    )


class LinesWithHeaders:
    """Materialized lines from this module's readers, with per-split header metadata.

    `splits` holds the `file_name` and `header` of each split, except leading blank splits. The
    header is a file's first non-empty line.
    """

    def __init__(self, lines_df: DataFrame) -> None:
        self._lines = materialize(
            lines_df.withColumn("number", monotonically_increasing_id())
        )
        split_stats_df = self._lines.groupBy("file", "split").agg(
            count("*").alias("size"),
            F.max("number").alias("last"),
            expr("min(IF(line_text = '', NULL, struct(number, line_text))) AS opening"),
        )
        cumulative_window = Window.partitionBy("file").orderBy("split")
        header = first("opening", ignorenulls=True).over(cumulative_window)
        splits_df = split_stats_df.select(
            "file",
            "split",
            _decode_file_name(col("file")).alias("file_name"),
            (F.sum("size").over(cumulative_window) - col("last")).alias("shift"),
            header["number"].alias("header_number"),
            header["line_text"].alias("header"),
        )
        self.splits = materialize(splits_df.filter("header IS NOT NULL"))

    def bodies(self, **header_exprs: Column) -> DataFrame:
        """Return the non-empty data lines as `file_name`, `line_no` (1-based) and `line_text`.

        Each of `header_exprs` is computed from `header` once per split and joined to its lines.
        """
        split_metadata_df = self.splits.withColumns(header_exprs).drop("header")
        non_empty_df = self._lines.filter("line_text <> ''")
        joined_df = lookup_join(
            non_empty_df,
            split_metadata_df,
            ["file", "split"],
            "inner",
            "number <> header_number",
        )
        line_no = expr("number + shift AS line_no")
        return joined_df.select("file_name", line_no, "line_text", *header_exprs)

    def release(self) -> None:
        """Delete the materialized lines, invalidating any DataFrames derived from them."""
        release(self._lines)


def _with_file_and_split(text: DataFrame) -> DataFrame:
    """Strip trailing carriage returns and add the percent-encoded `file` and `split` offset."""
    line = make_valid_utf8("value")
    trimmed = when(col("value").endswith("\r"), rtrim(line, lit("\r"))).otherwise(line)
    return text.select(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        trimmed.alias("line_text"),
    )


def _decode_file_name(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _copy(spark: SparkSession, folder: str, name: str, copies: str) -> None:
    target = posixpath.join(
        copies, _COPY + name.replace("%", "%25").replace(":", "%3A")
    )
    if not files.exists(spark, target):
        files.copy(spark, posixpath.join(folder, name), target)
