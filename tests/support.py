"""Shared test data builders and assertion helpers."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from roomtally.ml.features import FEATURES
from tests.awkward import PROBE_ARROW_SCHEMA


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*table.to_pydict().values(), strict=True))


def collect_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a rounding tolerance for floats only."""

    def to_sorted_rows(rows):
        def sort_key(row):
            exact_values = [
                repr(value) for value in row if not isinstance(value, float)
            ]
            return exact_values, [
                round(value, 6) for value in row if isinstance(value, float)
            ]

        return sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=sort_key
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if not all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ):
            pytest.fail(f"{actual_row} differs from {expected_row}")


def at(time_of_day: str, day: int = 5) -> datetime:
    """Return the timestamp for the given time and day in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02d} {time_of_day}")


def probes(spark, *rows: dict) -> DataFrame:
    """Build a DataFrame of synthetic probes, with each row overriding defaults that pass cleaning."""
    defaults = {
        "file_name": "m.csv",
        "room_id": 1,
        "arrived_at": at("12:00"),
        "src": "a",
        "rssi": -50,
    }
    merged_rows = [
        defaults | {"line_no": line_no} | row for line_no, row in enumerate(rows)
    ]
    records = [
        row | {"datetime": str(row.get("datetime", at("10:00")))} for row in merged_rows
    ]
    schema = from_arrow_schema(PROBE_ARROW_SCHEMA, prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, PROBE_ARROW_SCHEMA), schema
    )


def load_filled_table(data_dir: str, table_name: str = "training_rows") -> pd.DataFrame:
    """Load training or scoring rows indexed by `row_id`, add `day` and zero-fill numeric nulls."""
    pdf = (
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        .set_index("row_id")
        .sort_index()
    )
    pdf["day"] = pdf.pop("captured_at").dt.normalize()
    return pdf.fillna(dict.fromkeys([*FEATURES, "occupancy"], 0))


def least_squares(
    train_pdf: pd.DataFrame, scoring_pdf: pd.DataFrame, features=FEATURES
) -> pd.Series:
    """Fit a reference least-squares model with NumPy and return predictions for `scoring_pdf`."""

    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[list(features)]])

    weights = np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf["occupancy"])[0]
    return pd.Series(build_design_matrix(scoring_pdf) @ weights, scoring_pdf.index)


def rmse(y_true, y_pred) -> float:
    return float(np.sqrt(np.mean((y_true - y_pred) ** 2)))


def errors(y_true, y_pred) -> tuple[float, float, float]:
    """Return the mean absolute error, root mean squared error and R-squared."""
    rmse_value = rmse(y_true, y_pred)
    return (
        float(np.mean(np.abs(y_true - y_pred))),
        rmse_value,
        float(1 - rmse_value**2 / np.var(y_true)),
    )
