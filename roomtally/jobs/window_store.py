"""A stored table of per-room window aggregates, maintained incrementally from a `CleanStore`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unhex, when

from roomtally.functions.times import DAY
from roomtally.jobs.clean_store import CleanStore
from roomtally.jobs.purge import purge_blocked, get_purged_time_spans
from roomtally.operators.blocklist import Blocklist
from roomtally.operators.cleaning import DEFAULT_RULES, CleaningRules
from roomtally.operators.groups import partition_by_group_size
from roomtally.operators.joins import fits_broadcast, lookup_join
from roomtally.operators.sieve import BloomFilter
from roomtally.operators.windows import (
    INTERVAL,
    ROOM_WINDOW_KEYS,
    window_features,
    window_aggregates,
    with_window,
)
from roomtally.sources.spans import Spans
from roomtally.sources.stored_table import StoredTable
from roomtally.sources.workspace import bounded_tasks, materialize, scratch_scope

MEASURES_SCHEMA = (
    "unique_devices bigint, total_requests bigint, avg_rssi double, std_rssi double, "
    "occupancy double"
)
WINDOW_SCHEMA = f"room_id bigint, window_start timestamp_ntz, {MEASURES_SCHEMA}"
# Maximum number of records whose distinct fingerprints one task can count in memory.
MEASURED_RECORDS = 500_000


def compute_window_metrics(records_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a store's records into metrics for each window identified by `keys`.

    A window that fits in one task is shuffled once, with fingerprints encoded as binary instead of
    hex strings. Larger (skewed) windows are distributed across tasks by fingerprint.
    """
    projected_df = records_df.select(
        *keys, unhex("fingerprint").alias("fingerprint"), "rssi", "occupancy"
    )
    regular_df, skewed_df = partition_by_group_size(
        projected_df, keys, MEASURED_RECORDS
    )
    metrics_df = regular_df.groupBy(*keys).agg(*window_aggregates())
    if skewed_df is None:
        return metrics_df
    return metrics_df.unionByName(skewed_df.groupBy(*keys).agg(*window_aggregates()))


def recompute_affected_windows(
    store: CleanStore, batch: str
) -> tuple[DataFrame, DataFrame]:
    """Return the recomputed rows and the keys of the windows affected by the latest batch.

    Only affected windows are recomputed. A window with no remaining records has a key but no row.
    """
    affected_keys_df = materialize(
        with_window(store.changed_by(batch)).select(*ROOM_WINDOW_KEYS).distinct()
    )
    candidates_df = with_window(
        store.records(Spans.of(affected_keys_df, "window_start", INTERVAL))
    )
    if fits_broadcast(affected_keys_df):
        records_df = lookup_join(
            candidates_df, affected_keys_df, ROOM_WINDOW_KEYS, "left_semi"
        )
        return compute_window_metrics(records_df, ROOM_WINDOW_KEYS), affected_keys_df
    # Use a Bloom filter to avoid an extra shuffle; drop its few false positives after aggregating.
    records_df, _ = BloomFilter(affected_keys_df, ROOM_WINDOW_KEYS).split(candidates_df)
    metrics_df = compute_window_metrics(records_df, ROOM_WINDOW_KEYS)
    return (
        metrics_df.join(affected_keys_df.hint("merge"), list(ROOM_WINDOW_KEYS)),
        affected_keys_df,
    )


class WindowStore:
    """Cleaned records and their per-room window aggregates, stored as two tables in one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CleaningRules = DEFAULT_RULES,
        period: timedelta = DAY,
    ) -> None:
        self.spark = spark
        self.store = CleanStore(spark, f"{folder}/records", rules, period)
        schema = f"{WINDOW_SCHEMA}, batch string, outcome string"
        self.table = StoredTable(
            spark, f"{folder}/windows", schema, "window_start", self.store.table.period
        )

    def merge(self, batch: str, probes: DataFrame) -> None:
        """Merge a batch of probes, first completing any batch left by an interrupted run."""
        self._catch_up()
        self.store.merge(batch, probes)
        self._catch_up()

    def purge(self, blocklist: Blocklist) -> DataFrame:
        """Purge blocked addresses with `purge_blocked` and recompute the affected days' windows."""
        self._catch_up()
        try:
            return purge_blocked(self.store.table, blocklist)
        finally:
            self._catch_up()

    def windows(self) -> DataFrame:
        """Return all windows with the latest batch's `outcome`: `inserted`, `updated` or `kept`."""
        is_latest_batch = col("batch") == self.table.latest_batch
        outcome = when(is_latest_batch, col("outcome")).otherwise("kept")
        return self.table.read().withColumn("outcome", outcome).drop("batch")

    def _catch_up(self) -> None:
        """Sync the windows table with the records table, which is at most one batch ahead."""
        batch = self.store.table.latest_batch
        if batch == self.table.latest_batch:
            return
        with scratch_scope(self.spark), bounded_tasks(self.spark):
            if purged_spans := get_purged_time_spans(self.store.table):
                recomputed_df = window_features(
                    self.store.records(purged_spans), by=["room_id"]
                )
                affected_keys_df = self.table.read(purged_spans).select(
                    *ROOM_WINDOW_KEYS
                )
            else:
                recomputed_df, affected_keys_df = recompute_affected_windows(
                    self.store, batch
                )
            stored_df = self.table.read(Spans.of(affected_keys_df, "window_start"))
            existing_keys_df = stored_df.select(
                *ROOM_WINDOW_KEYS, lit("updated").alias("outcome")
            )
            upserts_df = recomputed_df.join(
                existing_keys_df, list(ROOM_WINDOW_KEYS), "left"
            ).fillna({"outcome": "inserted"})
            self.table.upsert(
                batch, upserts_df.withColumn("batch", lit(batch)), affected_keys_df
            )
