"""Queries for device presence, dwell time and address-to-device resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import linking, resolution, senders, visits
from roomtally.operators.cleaning import clean
from roomtally.plans.inputs import (
    CLEANING_SQL,
    VISITS_SQL,
    load_clean_records,
    load_fingerprinted_records,
    load_cleaning_rules,
    stripped_sql,
)
from roomtally.sources.tables import read_table


def blocklist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixed equipment to block: addresses that keep transmitting while their room is empty."""
    return senders.find_fixed_equipment(load_clean_records(spark, data_dir))


BLOCKLIST_CANDIDATES_SQL = f"""{CLEANING_SQL}
SELECT room_id, src,
    count(DISTINCT date_trunc('hour', datetime)) FILTER (occupancy = 0) AS empty_hours,
    count(DISTINCT datetime::DATE) FILTER (occupancy = 0) AS empty_days, count(*) AS requests,
    avg(rssi) AS avg_rssi, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM cleaned WHERE src IS NOT NULL GROUP BY ALL HAVING empty_hours >= 6 AND empty_days >= 2
"""


def vendor_randomization_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each vendor's weekly requests that use randomized addresses."""
    return senders.randomization_by_vendor(load_clean_records(spark, data_dir))


VENDOR_RANDOMIZATION_SHARE_SQL = f"""{CLEANING_SQL}
SELECT date_trunc('week', datetime)::DATE AS week_start,
    nullif(lower({stripped_sql("src_vendor")}), '') AS vendor, count(*) AS requests,
    count(DISTINCT src) AS addresses, avg((randomized = 1)::INT) AS randomized_share
FROM cleaned GROUP BY ALL
"""


def returning_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, recent and lapsed devices per room and day."""
    return senders.count_new_and_returning(load_clean_records(spark, data_dir))


RETURNING_DEVICES_SQL = f"""{CLEANING_SQL}, heard AS (
    SELECT DISTINCT room_id, src, datetime::DATE AS day
    FROM cleaned WHERE randomized = 0 AND src IS NOT NULL
), absences AS (
    SELECT now.*, now.day - past.day AS away
    FROM heard now ASOF LEFT JOIN heard past
        ON past.room_id = now.room_id AND past.src = now.src AND now.day > past.day
)
SELECT room_id, day, count(*) AS addresses, count(*) FILTER (away IS NULL) AS new_addresses,
    count(*) FILTER (away <= 7) AS recent_addresses, count(*) FILTER (away > 7) AS lapsed_addresses
FROM absences GROUP BY ALL
"""


def device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records per address and room. Over 30 minutes of inactivity ends a visit."""
    return visits.find_visits(load_clean_records(spark, data_dir))


DEVICE_VISITS_SQL = f"{CLEANING_SQL}{VISITS_SQL} SELECT * FROM visits"


def peak_concurrent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently present addresses per room and day."""
    return visits.get_daily_peak_concurrency(device_visits(spark, data_dir))


PEAK_CONCURRENT_DEVICES_SQL = f"""{CLEANING_SQL}{VISITS_SQL}, daily AS (
    SELECT room_id, midnight::DATE AS day, greatest(visit_start, midnight) AS since, visit_end
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('day', visit_start), visit_end, INTERVAL 1 DAY)) AS midnight
        FROM visits)
), present AS (
    SELECT room_id, day, count(*) AS peak_devices, peak_at
    FROM (SELECT DISTINCT room_id, day, since AS peak_at FROM daily) JOIN daily USING (room_id, day)
    WHERE peak_at BETWEEN since AND visit_end GROUP BY ALL
)
SELECT * FROM present
QUALIFY row_number() OVER (PARTITION BY room_id, day ORDER BY peak_devices DESC, peak_at) = 1
"""


def room_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device transitions between rooms."""
    return visits.get_room_transitions(device_visits(spark, data_dir))


ROOM_TRANSITIONS_SQL = f"""{CLEANING_SQL}{VISITS_SQL}, neighbours AS (
    SELECT src, room_id AS from_room, lead(room_id) OVER route AS to_room,
        (epoch_us(lead(visit_start) OVER route) - epoch_us(visit_end)) / 1e6 AS gap
    FROM visits WINDOW route AS (PARTITION BY src ORDER BY visit_start, room_id)
)
SELECT from_room, to_room, count(*) AS moves, count(DISTINCT src) AS addresses,
    avg(gap) AS avg_gap_seconds
FROM neighbours WHERE from_room <> to_room AND gap BETWEEN 0 AND 3600 GROUP BY ALL
"""


def link_addresses_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link addresses into devices transitively through shared fingerprints."""
    return linking.link_devices_by_fingerprint(
        load_fingerprinted_records(spark, data_dir)
    )


def link_addresses_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link randomized addresses into devices by sequence number continuity."""
    return linking.link_devices_by_sequence(
        load_clean_records(spark, data_dir, sifted=True)
    )


def resolve_physical_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve physical devices per room window, even with random addresses and sequence numbers."""
    return resolution.physical_devices(load_clean_records(spark, data_dir))


def estimate_devices_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's devices per person without labels, and derive people per window."""
    return resolution.estimate_people_from_devices(
        load_clean_records(spark, data_dir, sifted=True)
    )


def dense_devices_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate devices per person and people per window in `dense_probes`, where phones are trackable."""
    probes = read_table(spark, data_dir, "dense_probes")
    records = clean(probes, load_cleaning_rules(spark, data_dir), sifted=True)
    return resolution.estimate_people_from_devices(records)
