"""Time-window aggregations and room usage patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.ml.patterns import cluster_days, compute_daily_profiles
from roomtally.operators import usage, windows
from roomtally.plans.inputs import (
    CLEANING_SQL,
    MEASURES_SQL,
    load_clean_records,
    load_fingerprinted_records,
    room_windows,
)
from roomtally.sources.workspace import materialize


def occupancy_features(
    spark: SparkSession, data_dir: str, interval: str = "10min"
) -> DataFrame:
    """Aggregate site-wide devices, RSSI and occupancy per labelled window. Print the first five."""
    features = materialize(
        windows.labelled_windows(load_fingerprinted_records(spark, data_dir), interval)
    )
    windows.preview(features, "datetime").show(truncate=False)
    return features


OCCUPANCY_FEATURES_SQL = f"""{CLEANING_SQL}
SELECT window_start AS datetime, {MEASURES_SQL}
FROM records GROUP BY window_start HAVING count(records.occupancy) > 0
"""


def earliest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest labelled windows as a preview."""
    return windows.preview(
        windows.labelled_windows(load_fingerprinted_records(spark, data_dir)),
        "datetime",
    )


EARLIEST_WINDOWS_SQL = f"{OCCUPANCY_FEATURES_SQL} ORDER BY window_start LIMIT 5"


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate site-wide devices, RSSI and occupancy per 10-minute window, labelled or not."""
    return windows.window_features(load_fingerprinted_records(spark, data_dir))


WINDOW_STATS_SQL = (
    f"{CLEANING_SQL} SELECT window_start, {MEASURES_SQL} FROM records GROUP BY ALL"
)


def window_features_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labelled windows of 5, 7, 10 and 60 minutes, aligned to the first day's start."""
    return windows.labelled_windows_by_interval(
        load_fingerprinted_records(spark, data_dir), (5, 7, 10, 60)
    )


WINDOW_FEATURES_BY_INTERVAL_SQL = f"""{CLEANING_SQL}, offsets AS (
    SELECT *, unnest([5, 7, 10, 60]) AS interval_minutes,
        epoch_us(datetime) - epoch_us(date_trunc('day', min(datetime) OVER ())) AS micros
    FROM records
)
SELECT interval_minutes,
    datetime - to_microseconds(micros % (interval_minutes * 60000000::BIGINT)) AS datetime,
    {MEASURES_SQL}
FROM offsets GROUP BY 1, 2 HAVING count(offsets.occupancy) > 0
"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per hour of the capture period, including hours with no records."""
    return windows.hourly_activity(load_fingerprinted_records(spark, data_dir))


HOURLY_ACTIVITY_SQL = f"""{CLEANING_SQL}, hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(datetime)), max(datetime), INTERVAL 1 HOUR)) AS hour_start
    FROM records
)
SELECT hour_start, count(DISTINCT fingerprint) AS unique_devices
FROM hours LEFT JOIN records ON date_trunc('hour', datetime) = hour_start GROUP BY ALL
"""


def room_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate devices, RSSI and occupancy per room and 10-minute window, labelled or not."""
    return room_windows(spark, data_dir)


ROOM_WINDOW_FEATURES_SQL = f"{CLEANING_SQL} SELECT * FROM room_windows"


def sliding_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices, addresses and requests per room in 30-minute windows with a 5-minute slide."""
    return windows.count_sliding_windows(load_fingerprinted_records(spark, data_dir))


SLIDING_DEVICE_COUNTS_SQL = f"""{CLEANING_SQL}
SELECT room_id, time_bucket(INTERVAL 5 MINUTE, datetime) - to_minutes(back) AS window_start,
    count(DISTINCT fingerprint) AS unique_devices, count(DISTINCT src) AS unique_addresses,
    count(*) AS total_requests
FROM (SELECT *, unnest([0, 5, 10, 15, 20, 25]) AS back FROM records) GROUP BY 1, 2
"""


def device_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct devices and addresses per room and day, with subtotals and a total."""
    return windows.count_rollup(load_fingerprinted_records(spark, data_dir))


DEVICE_COUNT_ROLLUP_SQL = f"""{CLEANING_SQL}
SELECT ['room_day', 'room', 'day', 'total'][grouping(room_id, day) + 1] AS grain, room_id, day,
    count(*) AS total_requests, count(DISTINCT fingerprint) AS unique_devices,
    count(DISTINCT src) AS unique_addresses
FROM (SELECT *, datetime::DATE AS day FROM records)
GROUP BY CUBE (room_id, day) HAVING count(*) > 0
"""


def window_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lagged device counts and a trailing one-hour mean to each room window."""
    counts = room_windows(spark, data_dir).select(
        *windows.ROOM_WINDOW_KEYS, "unique_devices"
    )
    return usage.with_lag_features(counts)


WINDOW_LAG_FEATURES_SQL = f"""{CLEANING_SQL}, ages AS (
    SELECT now.room_id, now.window_start, now.unique_devices, age, past.unique_devices AS earlier
    FROM (SELECT *, unnest([0, 10, 20, 30, 40, 50, 1440, 10080]) AS age FROM room_windows) now
    JOIN room_windows past
        ON past.room_id = now.room_id AND past.window_start = now.window_start - to_minutes(age)
)
SELECT room_id, window_start, unique_devices,
    max(earlier) FILTER (age = 10) AS devices_10m_ago,
    max(earlier) FILTER (age = 1440) AS devices_1d_ago,
    max(earlier) FILTER (age = 10080) AS devices_7d_ago,
    sum(earlier) FILTER (age < 60) / 6 AS trailing_hour_mean
FROM ages GROUP BY ALL
"""


def weekly_room_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each room's typical usage by day of week and hour."""
    return usage.get_weekly_profile(room_windows(spark, data_dir))


WEEKLY_ROOM_PROFILE_SQL = f"""{CLEANING_SQL}
SELECT room_id, isodow(window_start)::INT AS day_of_week, hour(window_start)::INT AS hour_of_day,
    count(*) AS n_windows, avg(unique_devices) AS avg_devices,
    count(occupancy) AS labelled_windows, avg(occupancy) AS avg_occupancy,
    max(occupancy) AS max_occupancy, avg((occupancy > 0)::INT) AS occupied_share
FROM room_windows GROUP BY ALL
"""


def daily_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three windows by device count for each room and day."""
    return usage.get_busiest_windows(room_windows(spark, data_dir))


DAILY_PEAK_WINDOWS_SQL = f"""{CLEANING_SQL}
SELECT room_id, window_start::DATE AS day,
    row_number() OVER ranking::INT AS place, window_start, unique_devices, occupancy
FROM room_windows
WINDOW ranking AS (
    PARTITION BY room_id, window_start::DATE ORDER BY unique_devices DESC, window_start)
QUALIFY place <= 3
"""


def unusual_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose device count is an outlier for that room and hour of day."""
    return usage.find_outlier_windows(room_windows(spark, data_dir))


UNUSUAL_WINDOWS_SQL = f"""{CLEANING_SQL}, centred AS (
    SELECT room_id, window_start, unique_devices,
        median(unique_devices) OVER (PARTITION BY room_id, hour(window_start)) AS usual_devices
    FROM room_windows
), scaled AS (
    SELECT *, greatest(1, median(abs(unique_devices - usual_devices)) OVER peers) AS spread
    FROM centred WINDOW peers AS (PARTITION BY room_id, hour(window_start))
)
SELECT *, (unique_devices - usual_devices) / spread AS score FROM scaled WHERE abs(score) > 5
"""


def room_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group room-days into four clusters by their daily activity profile."""
    return cluster_days(compute_daily_profiles(load_clean_records(spark, data_dir)))
