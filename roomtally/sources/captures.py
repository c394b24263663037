"""Read sniffer CSV files whose headers vary from file to file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    transform,
)

from roomtally.functions.columns import evaluate_once
from roomtally.functions.delimited import split_fields, typed_field
from roomtally.sources import files, lines
from roomtally.sources.workspace import create_scratch_folder

SUFFIX = ".csv"
# A record's source file and line. The underscore prefix avoids collisions with CSV column names.
SOURCE_POSITION_COLUMNS = ("_file_name", "_line_no")
_MALFORMED_COLUMN = "_malformed_line"


@dataclass(frozen=True)
class Field:
    """A CSV column, defined by its exact header name and the type to parse it as."""

    header: str
    kind: str = "string"


# Capture file columns, keyed by output column name.
CAPTURE_FIELDS = {
    "idx": Field("idx", "bigint"),
    "datetime": Field("datetime"),
    "src": Field("src"),
    "src_vendor": Field("src_vendor"),
    "oui": Field("oui"),
    "randomized": Field("randomized", "bigint"),
    "ch_freq": Field("ch_freq", "bigint"),
    "seq_num": Field("seq_num", "bigint"),
    "fcfield": Field("FCfield"),
    "dot11elt": Field("dot11elt"),
    "rssi": Field("rssi", "double"),
    "occupancy": Field("occupancy", "double"),
    "ssid": Field("ssid"),
}
CAPTURE_SCHEMA = ", ".join(
    f"{name} {field.kind}" for name, field in CAPTURE_FIELDS.items()
)
# Some sniffers write `randomized` as 0 and 1, and others as False and True.
FLEXIBLE_FIELDS = CAPTURE_FIELDS | {"randomized": Field("randomized", "flag")}


def is_capture_name(name: Column) -> Column:
    """Whether a path inside the folder is read: a `.csv` file, not hidden, not in a subfolder."""
    return name.endswith(SUFFIX) & ~name.startswith(".") & ~name.contains("/")


class CsvFiles:
    """A set of semicolon-delimited files, each with its own header, aligned by column name."""

    def __init__(self, text: DataFrame) -> None:
        self.lines = lines.LinesWithHeaders(text)

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, *, allow_none: bool = False
    ) -> CsvFiles:
        """Load a single file, or the top-level CSV files in a folder."""
        path = files.qualify_path(spark, path)
        if files.is_file(spark, path):
            return cls(lines.read_file(spark, path))
        if not allow_none and not any(
            files.iter_matching_files(spark, path, f"[!.]*{SUFFIX}")
        ):
            raise FileNotFoundError(f"There is no CSV file at {path}")
        text = lines.read_folder(spark.read, path, SUFFIX)
        staging_folder = create_scratch_folder(spark, "copies")
        if lines.copy_unsupported_name_files(spark, path, SUFFIX, staging_folder):
            text = text.unionByName(lines.read_copies(spark.read, staging_folder))
        return cls(text)

    def headers(self) -> DataFrame:
        """Return the `file_name` and column `names` of each non-blank file."""
        headers_df = self.lines.splits.select("file_name", "header").distinct()
        return headers_df.select("file_name", _header_names().alias("names"))

    def missing(self, required_columns: Sequence[str]) -> list[str]:
        """Return the required columns that are absent from every file."""
        present_column = explode(
            array_intersect(_header_names(), lit(list(required_columns)))
        )
        found_columns = {
            name
            for (name,) in self.lines.splits.select(present_column).distinct().collect()
        }
        return [name for name in required_columns if name not in found_columns]

    def other_fields(
        self, known_fields: Mapping[str, Field], reserved_names: Iterable[str]
    ) -> dict[str, Field]:
        """Return string fields for all extra columns. Colliding names get a numeric suffix."""
        header_rows = (
            self.lines.splits.select(explode(_header_names())).distinct().collect()
        )
        used_names = {
            name.lower()
            for name in (
                *known_fields,
                *reserved_names,
                *SOURCE_POSITION_COLUMNS,
                _MALFORMED_COLUMN,
            )
        }
        extra_headers = {name for (name,) in header_rows} - {
            field.header for field in known_fields.values()
        }
        return {
            _reserve_unique_name(header, used_names): Field(header)
            for header in sorted(extra_headers)
        }

    def split(self) -> DataFrame:
        """Return the well-formed data lines as `file_name` and a string array of `fields`."""
        return (
            self._split()
            .filter("array_size(fields) <= width")
            .select("file_name", "fields")
        )

    def scan(self, fields: Mapping[str, Field] = CAPTURE_FIELDS) -> DataFrame:
        """Parse each data line into `SOURCE_POSITION_COLUMNS` and typed fields.

        Missing columns and missing trailing fields are null. If a header name is duplicated, the
        first occurrence is used. Lines with more fields than their header or with an unclosed quote
        are flagged: drop them with `filter_well_formed`, or select them with `malformed`.
        """
        # Resolve each requested column's zero-based index once per file; -1 if it is missing.
        requested_headers = lit([field.header for field in fields.values()])
        column_indexes = transform(
            array(_header_names()),
            lambda names: transform(
                requested_headers, lambda name: array_position(names, name) - 1
            ),
        )
        typed_columns = [
            typed_field(expr(f"get(fields, places[{index}])"), field.kind).alias(name)
            for index, (name, field) in enumerate(fields.items())
        ]
        return self._split(places=column_indexes[0].cast("array<int>")).select(
            col("file_name").alias(SOURCE_POSITION_COLUMNS[0]),
            col("line_no").alias(SOURCE_POSITION_COLUMNS[1]),
            *typed_columns,
            expr(
                f"IF(array_size(fields) <= width, NULL, line_text) AS {_MALFORMED_COLUMN}"
            ),
        )

    def _split(self, **header_exprs: Column) -> DataFrame:
        data_lines_df = self.lines.bodies(
            width=array_size(_header_names()), **header_exprs
        )
        return data_lines_df.withColumn(
            "fields", evaluate_once(split_fields(col("line_text")))
        )


def filter_well_formed(scanned_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records of a scan."""
    return scanned_df.filter(isnull(_MALFORMED_COLUMN)).drop(_MALFORMED_COLUMN)


def malformed(scanned_df: DataFrame) -> DataFrame:
    """Return the malformed lines of a scan as `file_name`, `line_no` and `line_text`."""
    malformed_df = scanned_df.filter(isnotnull(_MALFORMED_COLUMN))
    return with_source_position(
        malformed_df.select(
            *SOURCE_POSITION_COLUMNS, col(_MALFORMED_COLUMN).alias("line_text")
        )
    )


def with_source_position(df: DataFrame) -> DataFrame:
    """Rename `SOURCE_POSITION_COLUMNS` to `file_name` and `line_no`, suffixed on collision."""
    used_names = {name.lower() for name in df.columns}
    return df.withColumnsRenamed(
        {
            name: _reserve_unique_name(name.lstrip("_"), used_names)
            for name in SOURCE_POSITION_COLUMNS
        }
    )


def _header_names() -> Column:
    return split_fields(col("header"))


def _reserve_unique_name(header: str, used_names: set[str]) -> str:
    """Reserve a unique column name. Spark is case-insensitive, so `RSSI` collides with `rssi`."""
    base_name = header or "unnamed"
    candidates = (
        f"{base_name}_{suffix}" if suffix else base_name for suffix in count()
    )
    name = next(name for name in candidates if name.lower() not in used_names)
    used_names.add(name.lower())
    return name
