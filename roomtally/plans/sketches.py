"""Low-cost approximate aggregations with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import sketches
from roomtally.operators.blocklist import flag_blocked
from roomtally.operators.cleaning import filter_valid_times
from roomtally.plans.inputs import load_fingerprinted_records
from roomtally.sources.commits import publish_table
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_scratch_folder


def approx_hourly_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and addresses per hour in bounded memory."""
    return sketches.estimate_hourly_counts(load_fingerprinted_records(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day distinct devices per room using only stored daily sketches."""
    daily_sketches = sketches.build_daily_sketches(
        load_fingerprinted_records(spark, data_dir)
    )
    return sketches.estimate_rolling_reach(
        publish_table(daily_sketches, create_scratch_folder(spark, "sketches"))
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag per room, to help choose the allowed lateness of streaming jobs."""
    return sketches.estimate_arrival_lag(
        filter_valid_times(read_table(spark, data_dir, "probes"))
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that send about 0.2% or more of the raw probes and flag blocklisted ones."""
    heavy_hitters = sketches.find_heavy_hitters(read_table(spark, data_dir, "probes"))
    return flag_blocked(heavy_hitters, read_table(spark, data_dir, "blocked_macs"))
