"""Selection, imputation and scaling of model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roomtally.functions.columns import nan_to_null, quoted, require_columns
from roomtally.ml.moments import Moments, compute_moments

# Training file columns used to predict occupancy, in reporting order.
FEATURES = ("n_devices", "rssi", "ch_freq", "idx", "seq_num")
LABEL = "occupancy"


@dataclass(frozen=True)
class PredictionTask:
    """A model's feature and label columns. `key` identifies a row, making training reproducible."""

    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    key: tuple[str, ...] = ("row_id",)

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns followed by the label column."""
        return (*self.features, self.label)


OCCUPANCY_TASK = PredictionTask()


def select_inputs(df: DataFrame, task: PredictionTask = OCCUPANCY_TASK) -> DataFrame:
    """Select the key, plus features and label as doubles. Raise an error listing any missing columns."""
    require_columns(df, [*task.columns, *task.key])
    cast_exprs = [
        f"CAST({name} AS DOUBLE) AS {name}" for name in map(quoted, task.columns)
    ]
    return nan_to_null(df.selectExpr(*map(quoted, task.key), *cast_exprs))


def fill_missing(df: DataFrame, task: PredictionTask = OCCUPANCY_TASK) -> DataFrame:
    """Cast the features and label to double, replacing null and NaN with 0.

    Note that this treats a missing RSSI as the strongest signal and a missing label as an empty room.
    """
    require_columns(df, task.columns)
    return df.withColumns(
        {name: expr(_fill_missing_sql(name)) for name in task.columns}
    )


def number(value: float) -> str:
    """Format a value as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each feature's fitted mean and population standard deviation."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def of(cls, moments: Moments, features: Sequence[str]) -> Scaler:
        """Create a scaler from precomputed moments."""
        feature_moments = moments.select(features)
        return cls(
            feature_moments.columns,
            tuple(feature_moments.mean),
            tuple(feature_moments.deviation),
        )

    def expressions(self) -> list[str]:
        """Return SQL expressions that impute and scale each feature. Constant features become 0."""
        feature_stats = zip(self.features, self.means, self.deviations, strict=True)
        return [
            (
                f"({_fill_missing_sql(name)} - {number(mean)}) / {number(stddev)}"
                if stddev
                else number(0)
            )
            for name, mean, stddev in feature_stats
        ]


def standardize(df: DataFrame, task: PredictionTask = OCCUPANCY_TASK) -> DataFrame:
    """Return the key, the z-score of each imputed feature as `<name>_z`, and the label."""
    filled_df = fill_missing(select_inputs(df, task), task)
    scaler = Scaler.of(compute_moments(filled_df, task.columns), task.features)
    scaled_columns = [
        expr(expression).alias(f"{name}_z")
        for name, expression in zip(task.features, scaler.expressions(), strict=True)
    ]
    return filled_df.select(*task.key, *scaled_columns, quoted(task.label))


def _fill_missing_sql(name: str) -> str:
    return f"coalesce(nanvl(CAST({quoted(name)} AS DOUBLE), 0D), 0D)"
