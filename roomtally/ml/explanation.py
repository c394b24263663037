"""Per-row feature attribution using Shapley values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from roomtally.functions.columns import quoted, require_columns
from roomtally.ml.features import number
from roomtally.ml.model import Model

# Each additional feature doubles the number of model evaluations.
MAX_FEATURES = 10


def compute_shapley_values(
    df: DataFrame,
    model: Model,
    baseline: Mapping[str, float],
    key_columns: Sequence[str],
) -> DataFrame:
    """Return `estimate`, `base_estimate` and each `<feature>_effect` per unique key.

    An effect is the feature's exact Shapley value: the change in the prediction when the feature goes
    from its `baseline` value to the row's value, averaged over all feature orderings. The effects sum
    to `estimate - base_estimate`. Each row is scored once for every subset of features.
    """
    require_columns(df, [*key_columns, *model.features])
    num_features = len(model.features)
    if num_features > MAX_FEATURES:
        raise ValueError(
            f"Exact effects are too costly for more than {MAX_FEATURES} features"
        )

    masked_features = [
        f"IF(getbit(_subset, {bit}) = 1, {quoted(name)}, {number(baseline[name])}) AS {quoted(name)}"
        for bit, name in enumerate(model.features)
    ]
    subsets_df = df.withColumn(
        "_subset", explode(sequence(lit(0), lit(2**num_features - 1)))
    )
    scored_df = model.predict(
        subsets_df.selectExpr(*map(quoted, key_columns), "_subset", *masked_features)
    )
    subset_estimates = sort_array(collect_list(struct("_subset", "estimate")))[
        "estimate"
    ]

    def build_shapley_sql(feature_mask: int) -> str:
        return " + ".join(
            f"(_by_subset[{subset | feature_mask}] - _by_subset[{subset}])"
            f" / {num_features * math.comb(num_features - 1, subset.bit_count())}"
            for subset in range(2**num_features)
            if not subset & feature_mask
        )

    effect_names = [quoted(f"{feature}_effect") for feature in model.features]
    effect_exprs = [
        f"{build_shapley_sql(1 << bit)} AS {name}"
        for bit, name in enumerate(effect_names)
    ]
    estimate_exprs = [
        f"_by_subset[{2**num_features - 1}] AS estimate",
        "_by_subset[0] AS base_estimate",
    ]
    estimates_df = scored_df.groupBy(*map(quoted, key_columns)).agg(
        subset_estimates.alias("_by_subset")
    )
    return estimates_df.selectExpr(
        *map(quoted, key_columns), *estimate_exprs, *effect_exprs
    )
