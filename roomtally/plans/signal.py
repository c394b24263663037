"""Signal strength (RSSI) analysis and sensitivity of device counts to the counting method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import signal, tuning
from roomtally.plans.inputs import (
    CLEANING_SQL,
    load_clean_records,
    fingerprint_sql,
    load_fingerprinted_records,
)

_CORRELATION_SQL = """
    CASE WHEN min(devices) < max(devices) AND min(occupancy) < max(occupancy)
        THEN corr(devices, occupancy) END AS correlation"""


def rssi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSSI histogram of the cleaned records with 50 equal-width bins."""
    return signal.compute_histogram(
        signal.count_by_rssi(load_clean_records(spark, data_dir))
    )


RSSI_HISTOGRAM_SQL = f"""{CLEANING_SQL}, ranged AS (
    SELECT rssi, if(min(rssi) OVER () = max(rssi) OVER (), 0.5, 0) AS margin,
        min(rssi) OVER () AS lowest, max(rssi) OVER () AS highest
    FROM cleaned
), binned AS (
    SELECT lowest - margin AS lo, highest + margin AS hi,
        least(floor(50 * (rssi - lo) / (hi - lo)) + 1, 50) AS own_bin
    FROM ranged
), bins AS (
    SELECT lo, hi, unnest(range(1, 51))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM binned)
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_start, lo + bin * (hi - lo) / 50 AS bin_end,
    (SELECT count(*) FROM binned WHERE own_bin = bin) AS frequency
FROM bins
"""


def rssi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate of RSSI to overlay on the histogram."""
    return signal.density(signal.count_by_rssi(load_clean_records(spark, data_dir)))


RSSI_DENSITY_SQL = f"""{CLEANING_SQL}, levels AS (
    SELECT x, lo, hi, n, s * pow(n, -0.2) AS h, count(*) AS weight
    FROM (
        SELECT rssi AS x, min(rssi) OVER () AS lo, max(rssi) OVER () AS hi,
            count(*) OVER () AS n, stddev_samp(rssi) OVER () AS s
        FROM cleaned)
    WHERE lo < hi GROUP BY ALL
), kernels AS (
    SELECT *, lo + (point - 1) * (hi - lo) / 199 AS g,
        weight * exp(-pow((g - x) / h, 2) / 2) / (n * h * sqrt(2 * pi())) AS part
    FROM (SELECT *, unnest(range(1, 201))::INT AS point FROM levels)
)
SELECT point, g AS rssi, sum(part) AS density, sum(part * n * (hi - lo) / 50) AS scaled_frequency
FROM kernels GROUP BY ALL
"""


def channel_signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and RSSI statistics per room and radio channel."""
    return signal.get_channel_signal_profile(load_clean_records(spark, data_dir))


CHANNEL_SIGNAL_PROFILE_SQL = f"""{CLEANING_SQL}
SELECT room_id, ch_freq, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY room_id) AS room_share,
    avg(rssi) AS avg_rssi, stddev_samp(rssi) AS std_rssi, quantile_cont(rssi, 0.1) AS p10_rssi,
    quantile_cont(rssi, 0.5) AS median_rssi, quantile_cont(rssi, 0.9) AS p90_rssi
FROM cleaned GROUP BY room_id, ch_freq
"""


def rssi_near_far_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component RSSI mixture per room: near (likely inside), far (likely passers-by)."""
    return signal.fit_near_far_mixture(load_clean_records(spark, data_dir))


def rssi_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate device counts with occupancy for each room and minimum RSSI threshold."""
    return tuning.sweep_rssi_thresholds(load_fingerprinted_records(spark, data_dir))


RSSI_THRESHOLD_SWEEP_SQL = f"""{CLEANING_SQL}, counted AS (
    SELECT room_id, window_start, min_rssi, avg(occupancy) AS occupancy,
        count(DISTINCT fingerprint) FILTER (rssi >= min_rssi) AS devices
    FROM (SELECT *, unnest(range(-90, -45, 5))::INT AS min_rssi FROM records) GROUP BY ALL
)
SELECT room_id, min_rssi, count(*) AS n_windows, avg(devices) AS avg_devices, {_CORRELATION_SQL}
FROM counted WHERE occupancy IS NOT NULL GROUP BY room_id, min_rssi
"""


def fingerprint_field_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fingerprint field sets by devices per person and correlation with occupancy."""
    return tuning.compare_recipes(load_clean_records(spark, data_dir, sifted=True))


FINGERPRINT_FIELD_COMPARISON_SQL = f"""{CLEANING_SQL}, variants AS (
    SELECT *, unnest({[*tuning.RECIPES, "address"]}) AS variant,
        unnest([{", ".join(map(fingerprint_sql, tuning.RECIPES.values()))}, src]) AS value
    FROM records
), counted AS (
    SELECT room_id, window_start, variant, avg(occupancy) AS occupancy,
        count(DISTINCT value) AS devices
    FROM variants GROUP BY ALL
)
SELECT variant, count(*) AS n_windows, avg(devices) AS avg_devices,
    sum(devices) / nullif(sum(occupancy), 0) AS devices_per_person, {_CORRELATION_SQL}
FROM counted WHERE occupancy IS NOT NULL GROUP BY variant
"""


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints shared by distinct physical devices, which cause window undercounts."""
    return tuning.find_fingerprint_collisions(
        load_fingerprinted_records(spark, data_dir)
    )


FINGERPRINT_COLLISIONS_SQL = f"""{CLEANING_SQL}
SELECT room_id, window_start, fingerprint, count(DISTINCT src) AS addresses,
    count(*) AS requests, min(src) AS first_src
FROM records WHERE randomized = 0 AND src IS NOT NULL GROUP BY ALL HAVING addresses >= 2
"""
