"""Queries that build labelled training data from captures and manual headcounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import headcounts, visits
from roomtally.plans.inputs import (
    CLEANING_SQL,
    VALID_COUNTS_SQL,
    load_clean_records,
    load_fingerprinted_records,
)
from roomtally.sources.export import publish_csv
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_scratch_folder


def build_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled records and their device counts to a training CSV, and read it back."""
    training_df = visits.training_rows(
        load_fingerprinted_records(spark, data_dir, sifted=True)
    )
    return publish_csv(training_df, create_scratch_folder(spark, "training"))


BUILD_TRAINING_ROWS_SQL = f"""{CLEANING_SQL}
SELECT file_name, line_no, room_id, datetime, count(DISTINCT fingerprint) OVER recent AS n_devices,
    rssi, ch_freq, idx, seq_num, occupancy
FROM records
WINDOW recent AS (PARTITION BY room_id ORDER BY epoch_us(datetime) RANGE 599999999 PRECEDING)
QUALIFY occupancy IS NOT NULL
"""


def label_probes_from_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean records, filling null labels from the room's latest unexpired headcount."""
    counts = headcounts.get_latest_valid_counts(
        read_table(spark, data_dir, "headcounts")
    )
    records = load_clean_records(spark, data_dir).select(
        "file_name", "line_no", "room_id", "datetime", "occupancy"
    )
    return headcounts.label_records(records, counts)


LABEL_PROBES_FROM_HEADCOUNTS_SQL = f"""{CLEANING_SQL}{VALID_COUNTS_SQL}, matched AS (
    SELECT r.*, people, count_id,
        occupancy IS NULL AND datetime < counted_at + INTERVAL 60 MINUTE AS used
    FROM cleaned r ASOF LEFT JOIN counts c ON c.room_id = r.room_id AND datetime >= counted_at
)
SELECT file_name, line_no, room_id, datetime, if(used, people, occupancy) AS occupancy,
    CASE WHEN used THEN 'headcount' WHEN matched.occupancy IS NULL THEN 'none' ELSE 'capture' END
        AS label_source,
    if(used, count_id, NULL) AS count_id
FROM matched
"""


def time_weighted_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted window labels from headcounts, alongside request-weighted labels."""
    counts = headcounts.get_latest_valid_counts(
        read_table(spark, data_dir, "headcounts")
    )
    return headcounts.compute_time_weighted_labels(
        load_clean_records(spark, data_dir), counts
    )


TIME_WEIGHTED_OCCUPANCY_SQL = f"""{CLEANING_SQL}{VALID_COUNTS_SQL}, spells AS (
    SELECT *, least(counted_at + INTERVAL 60 MINUTE, lead(counted_at) OVER room) AS ends
    FROM counts WINDOW room AS (PARTITION BY room_id ORDER BY counted_at)
), pieces AS (
    SELECT *, epoch(
        least(ends, window_start + INTERVAL 10 MINUTE) - greatest(counted_at, window_start)
    ) AS held
    FROM (
        SELECT *, unnest(range(
            time_bucket(INTERVAL 10 MINUTE, counted_at), ends, INTERVAL 10 MINUTE)) AS window_start
        FROM spells)
)
SELECT room_id, window_start, sum(held) AS covered_seconds,
    sum(people * held) / sum(held) AS time_weighted, any_value(occupancy) AS request_weighted
FROM pieces LEFT JOIN room_windows USING (room_id, window_start) GROUP BY ALL
"""
