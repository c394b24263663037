"""Diagnostics for tuning device counting: the RSSI threshold and the fingerprint recipe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    when,
)

from roomtally.functions.fingerprint import (
    FIELDS,
    STABLE_FIELDS,
    digest,
    get_field_strings,
)
from roomtally.functions.stats import correlation
from roomtally.operators.groups import partition_by_group_size
from roomtally.operators.senders import IS_PERSISTENT_ADDRESS
from roomtally.operators.windows import ROOM_WINDOW_KEYS, with_window

THRESHOLDS = tuple(range(-90, -45, 5))
RECIPES = {
    "all": FIELDS,
    **{
        f"without_{excluded}": tuple(name for name in FIELDS if name != excluded)
        for excluded in FIELDS
    },
    "stable": STABLE_FIELDS,
}
# Maximum number of records whose fingerprints, for all recipes, one task holds in memory.
COMPARED_RECORDS = 100_000


def sweep_rssi_thresholds(
    records: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Correlate window device counts with occupancy labels, per room and minimum RSSI.

    A device counts at every threshold up to its maximum RSSI, so one pass covers all thresholds.
    """
    devices = (
        with_window(records)
        .groupBy(*ROOM_WINDOW_KEYS, "fingerprint")
        .agg(F.max("rssi").alias("strongest"), *_label_aggregates(col("occupancy")))
    )
    count_exprs = {
        threshold: count_if(col("strongest") >= threshold) for threshold in thresholds
    }
    return (
        _get_labelled_counts(devices, "min_rssi", count_exprs)
        .groupBy("room_id", "min_rssi")
        .agg(
            count("*").alias("n_windows"),
            avg("devices").alias("avg_devices"),
            correlation("devices", "occupancy").alias("correlation"),
        )
    )


def compare_recipes(
    records: DataFrame, recipes: Mapping[str, Sequence[str]] = RECIPES
) -> DataFrame:
    """Measure overcounting and label correlation for each fingerprint recipe and the raw address.

    Records are shuffled by window before being exploded into one row per recipe. Only skewed
    windows that are too large for one task are partitioned by value instead.
    """
    used_fields = sorted({field for fields in recipes.values() for field in fields})
    field_strings = get_field_strings(records, used_fields)
    variants = {
        name: digest(col(field) for field in fields if field in field_strings)
        for name, fields in recipes.items()
    } | {"address": col("src")}
    variant_no = col("variant_no")
    count_exprs = {
        name: count(when(variant_no == index, col("value")))
        for index, name in enumerate(variants)
    }

    def count_per_window(df: DataFrame) -> DataFrame:
        distinct_values = (
            df.select(
                "*", posexplode(array(*variants.values())).alias("variant_no", "value")
            )
            .groupBy(*ROOM_WINDOW_KEYS, "variant_no", "value")
            .agg(*_label_aggregates(when(variant_no == 0, col("occupancy"))))
        )
        return _get_labelled_counts(distinct_values, "variant", count_exprs)

    windowed_df = with_window(records).withColumns(field_strings)
    regular_df, skewed_df = partition_by_group_size(
        windowed_df, ROOM_WINDOW_KEYS, COMPARED_RECORDS
    )
    windows = count_per_window(regular_df)
    if skewed_df is not None:
        windows = windows.unionByName(count_per_window(skewed_df))
    return windows.groupBy("variant").agg(
        count("*").alias("n_windows"),
        avg("devices").alias("avg_devices"),
        try_divide(F.sum("devices"), F.sum("occupancy")).alias("devices_per_person"),
        correlation("devices", "occupancy").alias("correlation"),
    )


def find_fingerprint_collisions(records: DataFrame) -> DataFrame:
    """Find fingerprints shared by multiple persistent addresses in the same room and window."""
    return (
        with_window(records.filter(IS_PERSISTENT_ADDRESS))
        .groupBy(*ROOM_WINDOW_KEYS, "fingerprint", "src")
        .count()
        .groupBy(*ROOM_WINDOW_KEYS, "fingerprint")
        .agg(
            count("*").alias("addresses"),
            F.sum("count").alias("requests"),
            F.min("src").alias("first_src"),
        )
        .filter("addresses > 1")
    )


def _label_aggregates(label: Column) -> list[Column]:
    return [F.sum(label).alias("label_sum"), count(label).alias("labels")]


def _get_labelled_counts(
    devices: DataFrame, name: str, count_exprs: Mapping[object, Column]
) -> DataFrame:
    """Return `devices` and `occupancy` for each labelled window and counting method."""
    counts_by_method = map_from_arrays(
        lit(list(count_exprs)), array(*count_exprs.values())
    )
    avg_label = try_divide(F.sum("label_sum"), F.sum("labels"))
    return (
        devices.groupBy(*ROOM_WINDOW_KEYS)
        .agg(avg_label.alias("occupancy"), counts_by_method.alias("by_way"))
        .filter("occupancy IS NOT NULL")
        .select("room_id", "occupancy", explode("by_way").alias(name, "devices"))
    )
