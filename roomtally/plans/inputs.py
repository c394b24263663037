"""Input loaders, transformations and SQL fragments shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.functions.fingerprint import FIELDS
from roomtally.ml.features import OCCUPANCY_TASK, fill_missing
from roomtally.ml.model import Model
from roomtally.ml.moments import Moments, compute_moments
from roomtally.operators.cleaning import CleaningRules, clean, clean_and_fingerprint
from roomtally.operators.windows import window_features
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_scratch_folder


def load_cleaning_rules(spark: SparkSession, data_dir: str) -> CleaningRules:
    """Return the default cleaning rules, with the `blocked_macs` table as the blocklist."""
    return CleaningRules(blocklist=read_table(spark, data_dir, "blocked_macs"))


def load_clean_records(
    spark: SparkSession, data_dir: str, *, sifted: bool = False
) -> DataFrame:
    """Read and clean the `probes` table."""
    return clean(
        read_table(spark, data_dir, "probes"),
        load_cleaning_rules(spark, data_dir),
        sifted=sifted,
    )


def load_fingerprinted_records(
    spark: SparkSession, data_dir: str, *, sifted: bool = False
) -> DataFrame:
    """Read and clean the `probes` table, and add fingerprints."""
    probes = read_table(spark, data_dir, "probes")
    return clean_and_fingerprint(
        probes, load_cleaning_rules(spark, data_dir), sifted=sifted
    )


def room_windows(
    spark: SparkSession, data_dir: str, *, sifted: bool = False
) -> DataFrame:
    """Compute 10-minute window features per room."""
    return window_features(
        load_fingerprinted_records(spark, data_dir, sifted=sifted), by=["room_id"]
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `training_rows` table of raw, labelled records."""
    return read_table(spark, data_dir, "training_rows")


def compute_training_moments(spark: SparkSession, data_dir: str) -> Moments:
    """Compute the sufficient statistics for a linear model over all imputed training rows."""
    return compute_moments(
        fill_missing(training_rows(spark, data_dir)), OCCUPANCY_TASK.columns
    )


def save_to_scratch(spark: SparkSession, model: Model) -> str:
    """Save a model to a new scratch folder and return its path."""
    model_dir = create_scratch_folder(spark, "model")
    model.save(spark, model_dir)
    return model_dir


def stripped_sql(name: str) -> str:
    """Build a DuckDB expression that casts a column to a string and trims its whitespace."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({name}::VARCHAR, '^{whitespace}|{whitespace}$', '', 'g')"


def fingerprint_sql(fields: tuple[str, ...] = FIELDS) -> str:
    """Build a DuckDB expression for the fingerprint of the given fields."""
    return f"left(sha256(concat_ws('_', {', '.join(map(stripped_sql, fields))})), 16)"


PARSED_SQL = r"""
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(
            datetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) AND datetime NOT LIKE '0000%' THEN try_cast(datetime AS TIMESTAMP) END AS datetime,
        CASE WHEN NOT isnan(rssi) THEN rssi END AS rssi,
        CASE WHEN NOT isnan(occupancy) THEN occupancy END AS occupancy)
    FROM probes
), timed AS (
    SELECT * FROM parsed WHERE datetime IS NOT NULL
)"""

MEASURES_SQL = """
    count(DISTINCT fingerprint) AS unique_devices, count(*) AS total_requests,
    avg(rssi) AS avg_rssi, stddev_samp(rssi) AS std_rssi, avg(occupancy) AS occupancy"""

_STAGES_SQL = """, firsts AS (
    SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY src, datetime ORDER BY {order}) = 1
), normalized AS (
    SELECT *, (rssi - avg(rssi) OVER ()) / nullif(stddev_samp(rssi) OVER (), 0) AS rssi_norm
    FROM firsts WHERE rssi BETWEEN -90 AND 0
), cleaned AS (
    SELECT * FROM normalized WHERE NOT EXISTS (SELECT 1 FROM blocked_macs WHERE mac = src)
), records AS (
    SELECT *, {fingerprint} AS fingerprint,
        time_bucket(INTERVAL 10 MINUTE, datetime) AS window_start
    FROM cleaned
), room_windows AS (
    SELECT room_id, window_start, {measures} FROM records GROUP BY ALL
)"""

# Both define the CTEs `parsed`, `timed`, `firsts`, `normalized`, `cleaned`, `records` and
# `room_windows`. Deduplication keeps the first record by read order or arrival time, respectively.
CLEANING_SQL = PARSED_SQL + _STAGES_SQL.format(
    order="file_name, line_no", fingerprint=fingerprint_sql(), measures=MEASURES_SQL
)
ARRIVAL_CLEANING_SQL = PARSED_SQL + _STAGES_SQL.format(
    order="arrived_at, file_name, line_no",
    fingerprint=fingerprint_sql(),
    measures=MEASURES_SQL,
)

# Additional CTEs to append to CLEANING_SQL or ARRIVAL_CLEANING_SQL.
VISITS_SQL = """, visit_openings AS (
    SELECT *, coalesce(datetime > lag(datetime) OVER sender + INTERVAL 30 MINUTE, true) AS opens
    FROM cleaned WHERE src IS NOT NULL
    WINDOW sender AS (PARTITION BY room_id, src ORDER BY datetime)
), visits AS (
    SELECT room_id, src, min(datetime) AS visit_start, max(datetime) AS visit_end,
        (epoch_us(max(datetime)) - epoch_us(min(datetime))) / 1e6 AS dwell_seconds,
        count(*) AS requests, max(rssi) AS max_rssi
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY room_id, src ORDER BY datetime) AS visit_no
        FROM visit_openings)
    GROUP BY room_id, src, visit_no
)"""

VALID_COUNTS_SQL = """, counts AS (
    SELECT * FROM headcounts WHERE counted_at IS NOT NULL AND people IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY room_id, counted_at ORDER BY entered_at DESC, count_id DESC) = 1
)"""

FILLED_SQL = """
WITH filled AS (
    SELECT * REPLACE (
        coalesce(n_devices, 0)::DOUBLE AS n_devices,
        CASE WHEN NOT isnan(rssi) THEN rssi ELSE 0 END AS rssi,
        coalesce(ch_freq, 0)::DOUBLE AS ch_freq,
        coalesce(idx, 0)::DOUBLE AS idx,
        coalesce(seq_num, 0)::DOUBLE AS seq_num,
        CASE WHEN NOT isnan(occupancy) THEN occupancy ELSE 0 END AS occupancy)
    FROM training_rows
)"""
