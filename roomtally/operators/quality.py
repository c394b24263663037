"""Data quality checks for raw captures and reports on the effect of the cleaning rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnan,
    isnull,
    length,
    lit,
    min_by,
    pmod,
    struct,
    to_date,
    when,
)

from roomtally.functions.columns import (
    FLOATING_TYPES,
    evaluate_once,
    nan_to_null,
    quoted,
    require_columns,
)
from roomtally.functions.stats import has_variation
from roomtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    seconds_between,
    window_start,
)
from roomtally.operators.blocklist import flag_blocked
from roomtally.operators.cleaning import (
    DEDUP_KEY,
    DEFAULT_RULES,
    REQUIRED_COLUMNS,
    CleaningRules,
    parse_capture_time,
    first_copies,
    parse_times,
    filter_valid_times,
)
from roomtally.operators.joins import lookup_join
from roomtally.operators.sieve import BloomFilter
from roomtally.sources.workspace import materialize, create_literal_df

# 802.11 sequence numbers have 12 bits.
SEQUENCE_MODULUS = 4096


def rejected(probes: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows that cleaning drops, with the first failed rule as `reason`.

    Duplicates also identify their first occurrence, with one `first_<column>` for each column in
    `rules.order`.
    """
    require_columns(probes, [*REQUIRED_COLUMNS, *rules.order])
    parsed_df = probes.withColumn(
        "_time", evaluate_once(parse_capture_time(probes, rules))
    )
    first_aliases = {name: f"first_{name}" for name in rules.order}
    bloom_filter = BloomFilter(
        parsed_df.filter("_time IS NOT NULL"), ["_time", "src"], repeated=True
    )
    candidates_df, unique_df = bloom_filter.split(parsed_df)
    candidates_df = materialize(candidates_df)
    duplicate_keys_df = (
        candidates_df.filter("_time IS NOT NULL")
        .groupBy("_time", "src")
        .agg(F.min(struct(*rules.order)).alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
        .select("_time", "src", "first.*")
        .withColumnsRenamed(first_aliases)
    )
    is_duplicate = " OR ".join(
        f"{quoted(name)} <> {quoted(alias)}" for name, alias in first_aliases.items()
    )
    flagged_df = lookup_join(
        candidates_df, duplicate_keys_df, ["_time", "src"], where=is_duplicate
    )
    flagged_df = flagged_df.unionByName(unique_df, allowMissingColumns=True)
    reason = (
        when(isnull("_time"), "bad_time")
        .when(expr(is_duplicate), "duplicate")
        .when(isnull("rssi") | isnan("rssi"), "rssi_missing")
        .when(~rules.in_range(), "rssi_out_of_range")
        .when(col("is_blocked"), "blocked")
    )
    return (
        flag_blocked(flagged_df, rules.blocklist)
        .select(
            *map(quoted, probes.columns),
            reason.alias("reason"),
            *first_aliases.values(),
        )
        .filter("reason IS NOT NULL")
    )


def compute_cleaning_funnel(
    probes: DataFrame, group_cols: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows left in each group after each rule. Deduplication applies across groups."""
    parsed_df = parse_times(probes, rules)
    deduped_df = first_copies(parsed_df.filter("datetime IS NOT NULL"), rules.order)
    pre_dedup_df = parsed_df.groupBy(*group_cols).agg(
        count("*").alias("raw_rows"), count("datetime").alias("valid_time")
    )
    post_dedup_df = (
        flag_blocked(deduped_df, rules.blocklist)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("first_copies"),
            count_if(rules.in_range()).alias("in_range"),
            count_if(rules.in_range() & ~col("is_blocked")).alias("clean_rows"),
        )
    )
    stages_df = pre_dedup_df.unionByName(post_dedup_df, allowMissingColumns=True)
    counts = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in stages_df.columns[len(group_cols) :]
    ]
    return stages_df.groupBy(*group_cols).agg(*counts)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact missing counts, cardinality, skew and string length per column in one scan."""
    require_columns(df, columns)
    dtypes = dict(df.dtypes)

    def build_stack_row(index: int, name: str) -> str:
        values_by_type = {"string": "NULL", "bigint": "NULL", "double": "NULL"}
        dtype = "double" if dtypes[name] in FLOATING_TYPES else dtypes[name]
        values_by_type[dtype if dtype in values_by_type else "string"] = quoted(name)
        return ", ".join(
            [
                str(index),
                *(f"CAST({v} AS {sql_type})" for sql_type, v in values_by_type.items()),
            ]
        )

    stack_args = ", ".join(
        build_stack_row(index, name) for index, name in enumerate(columns)
    )
    has_value = expr("text IS NOT NULL OR whole IS NOT NULL OR fractional IS NOT NULL")
    profile_df = (
        nan_to_null(df)
        .selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_no, text, whole, fractional)"
        )
        .groupBy("column_no", "text", "whole", "fractional")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(~has_value, col("count"))).alias("n_missing"),
            count_if(has_value).alias("n_distinct"),
            F.max(when(has_value, col("count"))).alias("top_count"),
            F.max(length("text")).cast("long").alias("max_length"),
        )
    )
    metadata_df = create_literal_df(
        df.sparkSession,
        [(index, name, dtypes[name] == "string") for index, name in enumerate(columns)],
        "column_no int, column_name string, is_text boolean",
    )
    return (
        metadata_df.join(profile_df, "column_no", "left")
        .fillna(0, ["n_rows", "n_missing", "n_distinct", "top_count"])
        .withColumn("max_length", expr("IF(is_text, max_length, NULL)"))
        .drop("column_no", "is_text")
    )


def find_conflicting_duplicates(
    probes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate records that disagree on RSSI or label, treating null as a distinct value.

    `reading_lost` flags those where keeping the first occurrence discards a valid RSSI reading.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return coalesce(has_variation(name), lit(False)) | is_partly_null

    return (
        filter_valid_times(probes, rules)
        .groupBy(*DEDUP_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("file_name").alias("files"),
            min_by("rssi", struct(*rules.order)).alias("first_rssi"),
            has_conflict("rssi").alias("rssi_differs"),
            has_conflict("occupancy").alias("label_differs"),
            bool_or(rules.in_range()).alias("any_usable"),
        )
        .filter("rssi_differs OR label_differs")
        .select(
            *(
                "src",
                "datetime",
                "copies",
                "files",
                "first_rssi",
                "rssi_differs",
                "label_differs",
            ),
            (col("any_usable") & ~rules.in_range("first_rssi")).alias("reading_lost"),
        )
    )


def find_redelivered_files(
    probes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the count and share of each file's records already delivered in an `original_file`.

    Only rows with a valid timestamp can be matched, so only those count toward the numerator and
    denominator of the share. Ties in arrival time are broken by file name. Each duplicate is
    matched only to the earliest file, so a record in many files yields one row per later file.
    """
    valid_df = materialize(
        filter_valid_times(probes.select("file_name", "arrived_at", *DEDUP_KEY), rules)
    )
    originals_df = (
        valid_df.groupBy(*DEDUP_KEY)
        .agg(
            F.min(struct("arrived_at", "file_name"))["file_name"].alias(
                "original_file"
            ),
            (F.min("file_name") < F.max("file_name")).alias("resent"),
        )
        .filter("resent")
    )
    duplicate_counts_df = (
        lookup_join(
            valid_df, originals_df, DEDUP_KEY, "inner", "file_name <> original_file"
        )
        .groupBy("file_name", "original_file")
        .agg(count("*").alias("repeated_rows"))
    )
    with_totals_df = lookup_join(
        duplicate_counts_df, valid_df.groupBy("file_name").count(), ["file_name"]
    )
    return with_totals_df.withColumn(
        "repeated_share", expr("repeated_rows / count")
    ).drop("count")


def find_implausible_times(
    parsed_df: DataFrame,
    max_ahead: timedelta = 5 * MINUTE,
    max_behind: timedelta = 14 * DAY,
) -> DataFrame:
    """Find deliveries with event times too far ahead of or behind their arrival time.

    These timestamps are well formed, so cleaning keeps them, but they put records in the wrong
    windows. The usual cause is a sniffer whose clock reset after a power loss.
    """
    lag = col("arrived_at") - col("datetime")
    suspect_time = when((lag < -max_ahead) | (lag > max_behind), col("datetime"))
    return (
        parsed_df.groupBy("room_id", "file_name", "arrived_at")
        .agg(
            count("*").alias("timed_rows"),
            count_if(lag < -max_ahead).alias("future_rows"),
            count_if(lag > max_behind).alias("stale_rows"),
            F.min(suspect_time).alias("first_suspect"),
            F.max(suspect_time).alias("last_suspect"),
        )
        .filter("first_suspect IS NOT NULL")
    )


def find_capture_gaps(
    parsed_df: DataFrame, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than `gap_threshold` between consecutive records in each room.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    timestamps are compared. The per-room sort therefore scales with the time range rather than
    the row count.
    """
    buckets_df = parsed_df.groupBy(
        "room_id", window_start("datetime", gap_threshold)
    ).agg(F.min("datetime").alias("gap_end"), F.max("datetime").alias("last"))
    prev_time = F.lag("last").over(Window.partitionBy("room_id").orderBy("last"))
    return (
        buckets_df.select("room_id", prev_time.alias("gap_start"), "gap_end")
        .filter(col("gap_end") - col("gap_start") > gap_threshold)
        .withColumn("gap_seconds", seconds_between(col("gap_start"), col("gap_end")))
    )


def estimate_frame_loss(
    records: DataFrame, max_gap: timedelta = SECOND, max_step: int = 16
) -> DataFrame:
    """Estimate the frame loss rate per room and day from gaps in each sender's sequence numbers.

    Two consecutive frames count if they are at most `max_gap` apart and their sequence numbers
    advance by at most `max_step`. Frames are partitioned into buckets of one minute (or `max_gap`,
    if longer), with those near the end of a bucket replicated into the next, so a continuously
    active sender is still spread over many tasks.
    """
    bucket_size = max(MINUTE, max_gap)
    bucket = col("slot")
    event_time = col("datetime")
    next_bucket = bucket + bucket_size
    buckets = when(
        event_time + max_gap >= next_bucket, array(bucket, next_bucket)
    ).otherwise(array(bucket))
    sender_window = Window.partitionBy("slot", "src", "room_id").orderBy("datetime")
    seq_delta = pmod(
        col("number") - F.lag("number").over(sender_window), SEQUENCE_MODULUS
    )
    pairs_df = (
        records.filter("src IS NOT NULL AND seq_num IS NOT NULL")
        .withColumn("number", pmod("seq_num", SEQUENCE_MODULUS))
        .withColumn("slot", window_start("datetime", bucket_size))
        .withColumn("slot", explode(buckets))
        .withColumns(
            {
                "step": seq_delta,
                "pause": event_time - F.lag("datetime").over(sender_window),
            }
        )
        .filter(
            (event_time >= bucket)
            & (col("pause") <= max_gap)
            & (col("step") <= max_step)
        )
    )
    return (
        pairs_df.groupBy("room_id", to_date("datetime").alias("day"))
        .agg(
            expr("count_if(step = 0) AS retries"),
            expr("count_if(step > 0) AS advances"),
            expr("sum(greatest(step - 1, 0)) AS missed_frames"),
        )
        .withColumn(
            "loss_rate", expr("try_divide(missed_frames, missed_frames + advances)")
        )
    )
