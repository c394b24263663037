"""Table maintenance plans: incremental merges of late-arriving files and blocklist purges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtally.functions.times import HOUR
from roomtally.jobs.clean_store import RECORD_COLUMNS, CleanStore, iter_arrival_batches
from roomtally.jobs.purge import purge_blocked
from roomtally.jobs.window_store import WindowStore
from roomtally.operators.cleaning import parse_capture_time, clean
from roomtally.plans.inputs import CLEANING_SQL, load_cleaning_rules
from roomtally.sources.stored_table import StoredTable
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import mark_rereadable, create_scratch_folder

LATE_ARRIVAL_THRESHOLD = 3 * HOUR


def incremental_clean_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge probes into a stored table, batched by arrival date, and return its records."""
    store = CleanStore(
        spark,
        create_scratch_folder(spark, "records"),
        load_cleaning_rules(spark, data_dir),
    )
    for batch_id, probes in iter_arrival_batches(
        read_table(spark, data_dir, "probes"), num_batches
    ):
        store.merge(batch_id, probes)
    return store.records()


INCREMENTAL_CLEAN_MERGE_SQL = (
    f"{CLEANING_SQL} SELECT {', '.join(RECORD_COLUMNS)} FROM records"
)


def window_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store room windows for on-time probes, upsert late data, and return each window's outcome."""
    probes = read_table(spark, data_dir, "probes")
    is_late = col("arrived_at") - parse_capture_time(probes) > LATE_ARRIVAL_THRESHOLD
    store = WindowStore(
        spark,
        create_scratch_folder(spark, "windows"),
        load_cleaning_rules(spark, data_dir),
    )
    store.merge("on-time", probes.filter(~is_late))
    store.merge("late", probes.filter(is_late))
    return store.windows()


WINDOW_FEATURES_UPSERT_SQL = f"""{CLEANING_SQL}, timely AS (
    SELECT * FROM timed WHERE arrived_at <= datetime + INTERVAL 3 HOUR
    QUALIFY row_number() OVER (PARTITION BY src, datetime ORDER BY file_name, line_no) = 1
), earlier AS (
    SELECT room_id, time_bucket(INTERVAL 10 MINUTE, datetime) AS window_start,
        list_sort(list((file_name, line_no))) AS old_rows
    FROM timely
    WHERE rssi BETWEEN -90 AND 0 AND NOT EXISTS (SELECT 1 FROM blocked_macs WHERE mac = src)
    GROUP BY ALL
), later AS (
    SELECT room_id, window_start, list_sort(list((file_name, line_no))) AS new_rows
    FROM records GROUP BY ALL
)
SELECT room_windows.*,
    CASE WHEN old_rows IS NULL THEN 'inserted' WHEN old_rows = new_rows THEN 'kept'
        ELSE 'updated' END AS outcome
FROM room_windows JOIN later USING (room_id, window_start)
LEFT JOIN earlier USING (room_id, window_start)
"""


def blocklist_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store history cleaned without a blocklist, purge blocked MACs, and return removal counts."""
    history = clean(read_table(spark, data_dir, "probes"), sifted=True)
    table = StoredTable(
        spark, create_scratch_folder(spark, "history"), history.schema, "datetime"
    )
    table.append("history", mark_rereadable(history))
    return purge_blocked(table, read_table(spark, data_dir, "blocked_macs"))


BLOCKLIST_PURGE_SQL = f"""{CLEANING_SQL}
SELECT datetime::DATE AS day, count(*) AS rows_before, count(mac) AS rows_removed,
    count(*) - count(mac) AS rows_after, count(DISTINCT mac) AS addresses_removed
FROM normalized LEFT JOIN (SELECT DISTINCT mac FROM blocked_macs) ON mac = src GROUP BY ALL
"""
