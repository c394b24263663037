"""Data quality checks for raw captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from roomtally.operators import quality
from roomtally.operators.cleaning import filter_valid_times
from roomtally.plans.inputs import (
    CLEANING_SQL,
    PARSED_SQL,
    load_clean_records,
    load_cleaning_rules,
)
from roomtally.sources.captures import CAPTURE_FIELDS
from roomtally.sources.commits import publish_table
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_scratch_folder


def quarantine_rejected_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rejected probes and their reasons to a quarantine table, then read it back."""
    rejected = quality.rejected(
        read_table(spark, data_dir, "probes"), load_cleaning_rules(spark, data_dir)
    )
    return publish_table(
        rejected, create_scratch_folder(spark, "quarantine")
    ).selectExpr(
        *("file_name", "line_no", "room_id", "datetime", "src", "reason"),
        *("first_file_name AS first_file", "first_line_no AS first_line"),
    )


QUARANTINE_REJECTED_PROBES_SQL = f"""{CLEANING_SQL}
SELECT p.file_name, p.line_no, p.room_id, probes.datetime, p.src,
    CASE WHEN p.datetime IS NULL THEN 'bad_time'
        WHEN f.line_no IS NOT NULL THEN 'duplicate'
        WHEN p.rssi IS NULL THEN 'rssi_missing'
        WHEN p.rssi NOT BETWEEN -90 AND 0 THEN 'rssi_out_of_range'
        WHEN p.src IN (SELECT mac FROM blocked_macs) THEN 'blocked' END AS reason,
    f.file_name AS first_file, f.line_no AS first_line
FROM parsed p JOIN probes USING (file_name, line_no)
LEFT JOIN firsts f ON f.datetime = p.datetime AND f.src IS NOT DISTINCT FROM p.src
    AND (f.file_name, f.line_no) <> (p.file_name, p.line_no)
WHERE reason IS NOT NULL
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the probes remaining after each cleaning rule, per room and arrival day."""
    probes = read_table(spark, data_dir, "probes")
    dated_probes = probes.withColumn("arrival_day", to_date("arrived_at"))
    return quality.compute_cleaning_funnel(
        dated_probes, ["room_id", "arrival_day"], load_cleaning_rules(spark, data_dir)
    )


CLEANING_FUNNEL_SQL = f"""{CLEANING_SQL}
SELECT p.room_id, p.arrived_at::DATE AS arrival_day, count(*) AS raw_rows,
    count(p.datetime) AS valid_time, count(firsts.datetime) AS first_copies,
    count(normalized.datetime) AS in_range, count(cleaned.datetime) AS clean_rows
FROM parsed p LEFT JOIN firsts USING (file_name, line_no)
LEFT JOIN normalized USING (file_name, line_no) LEFT JOIN cleaned USING (file_name, line_no)
GROUP BY ALL
"""


def probe_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw capture column for missing values, cardinality, skew and maximum length."""
    return quality.profile_columns(
        read_table(spark, data_dir, "probes"), list(CAPTURE_FIELDS)
    )


_COLUMN_PROFILE_SQL = """
SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing, count(value) AS n_distinct,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count, max({length})::BIGINT AS max_length
FROM (SELECT {value} AS value, count(*) AS n FROM probes GROUP BY ALL)
"""
PROBE_COLUMN_PROFILE_SQL = "UNION ALL".join(
    _COLUMN_PROFILE_SQL.format(
        name=name,
        value=f"if(isnan({name}), NULL, {name})" if field.kind == "double" else name,
        length="length(value)" if field.kind == "string" else "NULL",
    )
    for name, field in CAPTURE_FIELDS.items()
)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicate probes and flag those where deduplication loses a valid RSSI."""
    return quality.find_conflicting_duplicates(read_table(spark, data_dir, "probes"))


DUPLICATE_CONFLICTS_SQL = f"""{PARSED_SQL}, repeated AS (
    SELECT src, datetime, count(*) AS copies, count(DISTINCT file_name) AS files,
        first(rssi ORDER BY file_name, line_no) AS first_rssi,
        count(DISTINCT [rssi]) > 1 AS rssi_differs,
        count(DISTINCT [occupancy]) > 1 AS label_differs,
        count(*) FILTER (rssi BETWEEN -90 AND 0) AS usable
    FROM timed GROUP BY src, datetime
)
SELECT * EXCLUDE (usable),
    usable > 0 AND coalesce(first_rssi NOT BETWEEN -90 AND 0, true) AS reading_lost
FROM repeated WHERE rssi_differs OR label_differs
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that redeliver earlier records, with the count and share of duplicate rows."""
    return quality.find_redelivered_files(read_table(spark, data_dir, "probes"))


RESENT_FILES_SQL = f"""{PARSED_SQL}, traced AS (
    SELECT file_name, first(file_name) OVER (
        PARTITION BY src, datetime ORDER BY arrived_at, file_name) AS original_file
    FROM timed
)
SELECT file_name, original_file, count(*) AS repeated_rows, count(*) / size AS repeated_share
FROM traced JOIN (SELECT file_name, count(*) AS size FROM timed GROUP BY ALL) USING (file_name)
WHERE original_file <> file_name GROUP BY file_name, original_file, size
"""


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files affected by sniffer clock skew by comparing capture and arrival times."""
    return quality.find_implausible_times(
        filter_valid_times(read_table(spark, data_dir, "probes"))
    )


CLOCK_FAULTS_SQL = f"""{PARSED_SQL}, judged AS (
    SELECT *, datetime > arrived_at + INTERVAL 5 MINUTE AS future,
        datetime < arrived_at - INTERVAL 14 DAY AS stale
    FROM timed
)
SELECT room_id, file_name, arrived_at, count(*) AS timed_rows,
    count(*) FILTER (future) AS future_rows, count(*) FILTER (stale) AS stale_rows,
    min(datetime) FILTER (future OR stale) AS first_suspect,
    max(datetime) FILTER (future OR stale) AS last_suspect
FROM judged GROUP BY ALL HAVING future_rows + stale_rows > 0
"""


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in which a sniffer logged no probes."""
    return quality.find_capture_gaps(
        filter_valid_times(read_table(spark, data_dir, "probes"))
    )


CAPTURE_GAPS_SQL = f"""{PARSED_SQL}
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT room_id, lag(datetime) OVER (PARTITION BY room_id ORDER BY datetime) AS gap_start,
        datetime AS gap_end
    FROM timed)
WHERE gap_seconds > 3600
"""


def frame_loss_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sniffer's daily frame loss rate from gaps in sequence numbers."""
    return quality.estimate_frame_loss(load_clean_records(spark, data_dir))


FRAME_LOSS_ESTIMATE_SQL = f"""{CLEANING_SQL}, pairs AS (
    SELECT room_id, datetime::DATE AS day,
        ((seq_num - lag(seq_num) OVER sender) % 4096 + 4096) % 4096 AS step,
        epoch_us(datetime) - epoch_us(lag(datetime) OVER sender) AS micros
    FROM cleaned WHERE src IS NOT NULL AND seq_num IS NOT NULL
    WINDOW sender AS (PARTITION BY room_id, src ORDER BY datetime)
)
SELECT room_id, day, count(*) FILTER (step = 0) AS retries, count(*) FILTER (step > 0) AS advances,
    sum(greatest(step - 1, 0))::BIGINT AS missed_frames,
    missed_frames / nullif(missed_frames + advances, 0) AS loss_rate
FROM pairs WHERE micros <= 1000000 AND step <= 16 GROUP BY room_id, day
"""
